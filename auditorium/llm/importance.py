"""Drawing documents that resemble a target corpus, by importance resampling.

Word n-grams are hashed into buckets. A bucket's gain says how much more
frequent it is in the target than in the source corpus, and a document's
weight is the mean gain of its n-grams. Noise made from the doc_id is added to
the weights, so that taking the highest scores is a weighted draw without
replacement that comes out alike every time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditorium.llm.text import byte_rows
from auditorium.session import materialize, ship_package

# Letters, digits and all beyond ASCII make up words, A-Z count as a-z, and everything else separates.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
STEPS = 1000  # gains, weights and scores are whole thousandths


def plain_words(text: bytes) -> bytes:
    """The words of a text, parted by single spaces."""
    return b" ".join(text.translate(WORD_BYTES).split())


def ngram_patterns(max_size: int) -> list[regex.Pattern]:
    """One pattern for each n-gram size, matching from the start of a word to the end of one."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % more) for more in range(max_size)]


def ngram_buckets(words: bytes, patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """Bucket of every n-gram in a text of plain words, repeats included."""
    found = [crc32(match[0]) % buckets for pattern in patterns for match in pattern.finditer(words, overlapped=True)]
    return np.array(found, np.uint32)


def hashed_ngrams(texts: DataFrame, *, max_size: int, buckets: int, key: str | None = None) -> DataFrame:
    """n_words and the ``ngrams`` of every row's text as packed 32-bit bucket numbers, beside its ``key``."""
    patterns = ngram_patterns(max_size)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, ngrams = [], []
            for text in byte_rows(batch, "text"):
                words = plain_words(text or b"")
                n_words.append(words.count(b" ") + 1 if words else 0)
                ngrams.append(ngram_buckets(words, patterns, buckets).tobytes())
            keys = {key: batch.column(key)} if key else {}
            yield pa.RecordBatch.from_pydict(keys | {
                "n_words": pa.array(n_words, pa.int64()), "ngrams": pa.array(ngrams, pa.binary())})

    names = [key] if key else []
    kept = "".join(f"`{name}` {texts.schema[name].dataType.simpleString()}, " for name in names)
    return texts.select(*names, F.col("text").cast("binary").alias("text")).mapInArrow(
        read, f"{kept}n_words long, ngrams binary")


def bucket_counts(ngrams: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows; tasks send one table of ``buckets`` counts each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in byte_rows(batch, "ngrams"):
                total += np.bincount(np.frombuffer(packed, np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    for row in ngrams.select("ngrams").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's frequency in the target to that in the source, one added to every count."""
    n, in_source, in_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(STEPS * math.log((t + 1) * (in_source + n) / ((s + 1) * (in_target + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(ngrams: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight: the mean gain of a document's n-grams, 0 without any."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(packed, np.uint32) for packed in byte_rows(batch, "ngrams")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"),
                "n_features": pa.array([len(f) for f in found], pa.int64()),
                "weight": pa.array([int(gains[f].sum()) // max(len(f), 1) for f in found], pa.int64())})

    id_type = ngrams.schema["doc_id"].dataType.simpleString()
    return ngrams.mapInArrow(read, f"doc_id {id_type}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 10, min_words: int = 20, max_size: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` percent of the documents of at least ``min_words`` words that best resemble ``target``.

    ``docs`` holds doc_id and text, ``target`` text. N-grams have 1 to
    ``max_size`` words. Returns every document's doc_id, n_words, n_features
    (n-grams), weight, score and rank: 1, 2, 3 and so on from the highest score
    of those drawn, ties to the smaller doc_id, and null for the others.

    A null or empty text has no n-grams and weight 0; it isn't drawn. Equal
    texts weigh the same but are drawn apart from each other. A row without
    doc_id has no score and isn't drawn; rows that repeat a doc_id are drawn
    one by one in any order. Other columns are left out, an empty table gives
    no rows, and an empty target prefers rare n-grams.
    """
    ship_package(docs.sparkSession)
    options = {"max_size": max_size, "buckets": buckets}
    ngrams = materialize(hashed_ngrams(docs, key="doc_id", **options), "hashed-ngrams")
    gains = bucket_gains(bucket_counts(ngrams, buckets), bucket_counts(hashed_ngrams(target, **options), buckets))

    drawn_number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-STEPS * F.ln(-F.ln((drawn_number.cast("double") + 0.5) / 2**32)))
    scored = materialize(weigh(ngrams, gains).withColumn("score", F.col("weight") + noise), "resampling-scores")

    # Scores are whole numbers in a narrow range, so the table of how many lie above each stays small at any size.
    can_be_drawn = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    by_score = scored.filter(can_be_drawn).groupBy("score").agg(F.count("*").alias("n"))
    above = by_score.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"),
                            F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("draws"))
    among_equals = F.row_number().over(Window.partitionBy("score", can_be_drawn).orderBy("doc_id"))
    return scored.withColumn("place", among_equals).join(F.broadcast(above), "score", "left").select(
        "doc_id", "n_words", "n_features", "weight", "score",
        F.when(can_be_drawn & (F.col("above") + F.col("place") <= F.col("draws")), F.col("above") + F.col("place")).alias("rank"))
