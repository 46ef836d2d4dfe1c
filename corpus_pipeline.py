"""From collected documents to a training mix, one written table per stage.

Each stage reads all that the one before it kept, as a table with the columns
of ``documents``. The first stage drops documents without a doc_id, as later
ones could not tell them apart, and keeps one row of each doc_id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditorium.llm.contamination import benchmark_overlap
from auditorium.llm.jaccard import similar_documents
from auditorium.llm.lines import VISIBLE, drop_repeated_lines
from auditorium.llm.mixing import mix_sources
from auditorium.llm.quality import quality_rules
from auditorium.llm.queries import MIX_LEVELS, MIX_WEIGHTS, with_mix_levels
from auditorium.session import shared_dir
from auditorium.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_ITEM_WORDS = 10  # the length of a benchmark passage


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a doc_id that the quality rules accept, each once."""
    docs = docs.filter("doc_id is not null")
    good = quality_rules(docs).filter("kept").select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without lines that repeat earlier ones; documents of which only white space is left go."""
    left = drop_repeated_lines(docs).filter(F.col("text").rlike(VISIBLE))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id."""
    first = similar_documents(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; items shorter than a passage are too common to tell."""
    items = read_table(spark, tables_dir, "benchmark").filter(F.regexp_count("text", F.lit(r"\S+")) >= MIN_ITEM_WORDS)
    found = benchmark_overlap(docs, items).filter(F.size("spans") > 0)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the training mix, and in how many epochs each is read."""
    chosen = mix_sources(with_mix_levels(docs), levels=MIX_LEVELS, weights=MIX_WEIGHTS)
    return docs.join(chosen.select("doc_id", "copies"), "doc_id").select(*COLUMNS, "copies")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir``; each result is written before the next stage reads it."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
