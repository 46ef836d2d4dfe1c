"""Finding benchmark passages in training texts by winnowed fingerprints.

Of every few neighbouring word n-grams, the one with the least hash is kept.
A passage of the full window length therefore always has one kept n-gram in
common with each of its copies, wherever they stand. Texts that share a
fingerprint with the benchmark are then compared word by word around the hit.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditorium.llm.columns import let

# Digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PLACE = (1 << 31) - 1  # low bits of a fingerprint tell where its n-gram stands


def lower_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; other letters keep their case."""
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def fingerprints(words: Column, length: int) -> Column:
    """Least n-gram hash of every window of ``length`` words, each with its place in the low bits."""
    size = (length + 1) // 2
    reach = length - size + 1  # n-grams in a window

    def hashed(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(
            *(h[i + j] for j in range(size))).bitwiseAND(~_PLACE).bitwiseOR(i.cast("long")))

    def least(grams: Column) -> Column:
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(grams) - reach + 1),
                                            lambda i: F.array_min(F.slice(grams, i, reach))))

    return F.when(F.size(words) >= length, let(let(F.transform(words, lambda w: F.xxhash64(w)), hashed), least))


def _marks(words: Column, length: int) -> Column:
    return F.coalesce(F.transform(fingerprints(words, length), lambda f: F.struct(
        F.lit(length).alias("length"), f.bitwiseAND(~_PLACE).alias("mark"),
        f.bitwiseAND(_PLACE).cast("int").alias("place"))), F.array())


def windows(words: Column, length: int) -> Column:
    """Every run of ``length`` words as one string; a shorter text is one window."""
    return F.when(F.size(words) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1))),
        lambda i: F.concat_ws(" ", F.slice(words, i, length))))


def _around(words: Column, hits: Column) -> Column:
    """Windows that hold the n-gram of a hit: start, length, passage."""
    def near(hit: Column) -> Column:
        reach = F.floor(hit["length"] / 2) + 1
        starts = F.sequence(F.greatest(hit["place"] - reach + 1, F.lit(0)),
                            F.least(hit["place"], F.size(words) - hit["length"]))
        return F.transform(starts, lambda s: F.struct(s.alias("start"), hit["length"].alias("length")))

    return F.transform(F.array_distinct(F.flatten(F.transform(hits, near))), lambda w: F.struct(
        w["start"], w["length"], F.concat_ws(" ", F.slice(words, w["start"] + 1, w["length"])).alias("passage")))


def covered_words(spans: Column) -> Column:
    """Number of words inside any of the spans (start, length)."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(spans), zero, lambda state, span: F.struct(
        (state["n"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(state["end"], span["start"])))
        .cast("long").alias("n"),
        F.greatest(state["end"], span["start"] + span["length"]).cast("long").alias("end")), lambda state: state["n"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, *, length: int = 10) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) inside the texts of ``docs`` (doc_id, text).

    A passage is a run of ``length`` words of an item, or the whole item when
    it is shorter. Returns one row per row of ``docs``: doc_id, n_words,
    ``spans`` (start and length in words of every occurrence) and ``items``
    (ids of the items found), both arrays empty where nothing was found.

    Null and empty texts have no words and match nothing, on either side.
    Items with equal passages are all reported. Repeated rows get equal
    results, and other columns are left out.
    """
    item_words = benchmark.select("item_id", lower_words(F.col("text")).alias("words"))
    passages = item_words.select("item_id", F.explode(windows(F.col("words"), length)).alias("passage"))
    by_passage = passages.groupBy("passage").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    words = F.split("passage", " ")
    lengths = sorted(r[0] for r in passages.select(F.size(words)).distinct().collect())  # at most ``length`` values

    def marks(words: Column) -> Column:
        return F.concat(*(_marks(words, n) for n in lengths))

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    if not lengths:
        none = F.array()
        return docs.select("doc_id", F.size(lower_words(F.coalesce("text", F.lit("")))).cast("long").alias("n_words"),
                           none.cast("array<struct<start:int,length:int>>").alias("spans"),
                           none.cast(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>").alias("items"))
    known = passages.select(F.explode(F.filter(marks(words), lambda m: m["length"] == F.size(words))).alias("m")).select(
        "m.length", "m.mark").distinct()
    hits = texts.select("doc_id", "text_hash", F.inline(let(lower_words(F.col("text")), marks))).join(
        known, ["length", "mark"], "left_semi")
    by_doc = hits.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("length", "place")).alias("hits"))
    same = ["doc_id", "text_hash"]
    d, h = texts.alias("d"), by_doc.alias("h")
    near = d.join(h, [F.col(f"d.{c}").eqNullSafe(F.col(f"h.{c}")) for c in same]).select(
        "d.doc_id", "d.text_hash", F.inline(let(lower_words(F.col("text")), lambda w: _around(w, F.col("hits")))))
    found = near.distinct().join(by_passage, "passage").groupBy(*same).agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")).alias("f")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words")).alias("c")
    return counted.join(found, [F.col(f"c.{c}").eqNullSafe(F.col(f"f.{c}")) for c in same], "left").select(
        "c.doc_id", "n_words", *(F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c)
                                 for c in ("spans", "items")))
