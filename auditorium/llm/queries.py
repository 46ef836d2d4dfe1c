"""Corpus jobs over the stored tables: each takes the session and the folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditorium.llm.alignment import align_tokenizers
from auditorium.llm.contamination import benchmark_overlap, covered_words
from auditorium.llm.importance import resample
from auditorium.llm.jaccard import similar_documents
from auditorium.llm.licenses import license_notices
from auditorium.llm.lines import drop_repeated_lines
from auditorium.llm.mixing import mix_sources
from auditorium.llm.quality import quality_rules
from auditorium.llm.repeats import drop_repeated_passages
from auditorium.llm.secret_scan import PATTERNS, find_secrets, span_list
from auditorium.llm.tokens import section_token_counts
from auditorium.llm.url_filter import filter_urls
from auditorium.llm.warc import read_archives, sha1_base32, write_archives
from auditorium.session import shared_dir
from auditorium.tables import read_table

# The training mix: the source of open crawls against all curated ones, then languages within each.
CRAWL = "src0"
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"crawl": 1.0, "curated": 3.0, "crawl/en": 3.0, "curated/en": 3.0}

# Sites whose pages are taken or left whatever their address looks like; the longest fitting rule holds.
SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol and repetition measures of every document, and whether it reads like its language."""
    return quality_rules(read_table(spark, tables_dir, "documents"))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in every line of every document, each document encoded as a whole."""
    return section_token_counts(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document, with their likeness to the usual wording."""
    return license_notices(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of each fixed pattern, and where all findings lie."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(span_list(by_pattern), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, of which items, and how many words they cover."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", covered_words(F.col("spans")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def with_mix_levels(docs: DataFrame) -> DataFrame:
    """Documents with their domain and number of words, without their texts."""
    return docs.select("doc_id", "lang", "source", F.when(F.col("source") == CRAWL, "crawl").otherwise("curated").alias("domain"),
                       F.regexp_count("text", F.lit(r"\S+")).alias("n_tokens"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, with the number of times each is read, that give languages and sources their target weights."""
    docs = with_mix_levels(read_table(spark, tables_dir, "documents"))
    return mix_sources(docs, levels=MIX_LEVELS, weights=MIX_WEIGHTS)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what each page's record holds or refers to."""
    path = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), path)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"(-?\d+)>$", 1).try_cast("long")

    stored = F.when(F.col("type") == "revisit", F.substring_index("digest", ":", -1)).otherwise(sha1_base32(F.col("payload")))
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), F.col("full_bytes").alias("payload_bytes"), stored.alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word sequences."""
    found = similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of any document."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    found = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to take by their address: site rules first, then likeness to unwanted addresses."""
    return filter_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents whose words best resemble the benchmark's, in order of their scores."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"))
