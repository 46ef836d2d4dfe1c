"""Linking documents whose sets of word n-grams are nearly equal.

Two sets of high Jaccard similarity share one of their rarest n-grams: with
all n-grams in one order from rare to frequent, a prefix of each set is
enough to find every partner. If each prefix is a few n-grams longer, partners
share as many more, so documents that share fewer with all others together
drop out. The rest, connected through shared prefix n-grams, are brought
together in groups of bounded size, where length, positional and suffix
filters leave few pairs to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditorium.llm.components import linked_groups
from auditorium.llm.text import byte_rows, ngram_set
from auditorium.session import materialize, shared_dir, ship_package

COUNTERS = 1 << 24  # shared by all n-grams; the table of frequencies has this many bytes
UNIT_NGRAMS = 2_000_000  # n-grams compared in one place
_PART = 1 << 16
_RANGES = 16


def ngram_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """Level from 0 (rare) to 255 of how many documents hold the n-grams of each counter.

    Every document counts. N-grams that meet in a counter add up, which only
    makes them look more frequent.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for text in byte_rows(batch, "text"):
                counts[ngram_set(text, size) % np.uint64(COUNTERS)] += 1
        yield _parts({i: counts[i * _PART:(i + 1) * _PART] for i in range(COUNTERS // _PART)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                found = np.frombuffer(counts.as_py(), _width(len(counts.as_py())))
                sums[part] = sums.get(part, 0) + found.astype(np.uint64)
        yield _parts({part: np.minimum(255, 8 * np.log2(1 + n.astype(float))).astype(np.uint8) for part, n in sums.items()})

    schema = "part int, counts binary"
    levels = np.zeros(COUNTERS, np.uint8)
    summed = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, schema).repartition("part")
    for row in summed.mapInArrow(add, schema).toLocalIterator():
        levels[row.part * _PART:(row.part + 1) * _PART] = np.frombuffer(row.counts, np.uint8)
    return levels


def _width(size: int) -> type:
    return {_PART: np.uint8, 2 * _PART: np.uint16}.get(size, np.uint32)


def _parts(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    """One row per part, in the narrowest numbers that hold its counts."""
    fit = [c.astype(np.uint8 if c.max() < 1 << 8 else np.uint16 if c.max() < 1 << 16 else np.uint32) for c in counts.values()]
    return pa.RecordBatch.from_arrays([pa.array(counts, pa.int32()), pa.array([c.tobytes() for c in fit], pa.binary())],
                                      names=["part", "counts"])


def rare_first(ngrams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """N-grams as numbers that sort from rare to frequent, in the same order for every document."""
    level = levels[ngrams % np.uint64(COUNTERS)].astype(np.uint64)
    return np.sort(level << np.uint64(56) | ngrams >> np.uint64(8))


def least_overlap(size: int, percent: int) -> int:
    """N-grams that a set shares at least with any partner."""
    return -(-percent * size // 100)


def prefix_length(size: int, percent: int) -> int:
    """N-grams in rare-first order among which every partner has one."""
    return size - least_overlap(size, percent) + 1 if size else 0


def extra_length(size: int, percent: int) -> int:
    """N-grams by which the prefix grows, and that partners then share at least."""
    return max(1, prefix_length(size, percent) // 4)


def compare(docs: list[tuple[int, int, np.ndarray]], percent: int, across: bool = False) -> list[tuple[int, int]]:
    """Links between documents (id, side, n-grams in rare-first order) that connect all who are similar.

    A pair is left out when links found before connect it. With ``across``
    only documents of different sides are compared.
    """
    docs = sorted((d for d in docs if len(d[2])), key=lambda d: len(d[2]))
    if len(docs) < 2:
        return []
    sizes = np.array([len(d[2]) for d in docs])
    sides = np.array([d[1] for d in docs])
    prefix = sizes - -(-percent * sizes // 100) + 1
    owner = np.repeat(np.arange(len(docs)), sizes)
    place = np.concatenate([np.arange(n) for n in sizes])
    flat = np.concatenate([d[2] for d in docs])
    spread = np.zeros((len(docs), _RANGES), np.int64)
    np.add.at(spread, (owner, (flat % np.uint64(_RANGES)).astype(np.int64)), 1)
    _, number, times = np.unique(flat, return_inverse=True, return_counts=True)
    held = np.argsort(number, kind="stable")  # owners of each n-gram, by size
    ends = np.cumsum(times)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group, links = np.arange(len(docs)), []

    def holders(ngrams: np.ndarray) -> np.ndarray:
        """Entries of all documents for the given n-grams, one n-gram after another."""
        n = times[ngrams]
        first = np.repeat(ends[ngrams] - n - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
        return held[first + np.arange(n.sum())]

    for x in range(1, len(docs)):
        own = number[starts[x]:starts[x + 1]]
        own_prefix = own[:prefix[x]]
        if not (times[own_prefix] > 1).any():
            continue
        found = holders(own_prefix)
        at = np.repeat(np.arange(len(own_prefix)), times[own_prefix])
        y = owner[found]
        usable = (y < x) & (place[found] < prefix[y]) & (100 * sizes[y] >= percent * sizes[x])
        usable &= (sides[y] != sides[x]) if across else True
        y, first = np.unique(y[usable], return_index=True)  # the rarest n-gram they share
        if not len(y):
            continue
        needed = -(-percent * (sizes[x] + sizes[y]) // (100 + percent))
        rest = np.minimum(sizes[x] - at[usable][first], sizes[y] - place[found][usable][first])
        near = (rest >= needed) & (np.minimum(spread[x], spread[y]).sum(axis=1) >= needed) & (group[y] != group[x])
        if not near.any():
            continue
        y, needed = y[near], needed[near]
        if len(y) < 4:
            shared = np.array([len(np.intersect1d(docs[x][2], docs[i][2], assume_unique=True)) for i in y])
        else:
            shared = np.bincount(owner[holders(own)], minlength=len(docs))[y]
        for i in y[shared >= needed]:
            if group[i] != group[x]:
                links.append((docs[x][0], docs[i][0]))
                group[group == group[i]] = group[x]
    return links


def _shared_ngrams(entries: DataFrame) -> DataFrame:
    """N-grams that several documents hold, with the smallest of these documents."""
    found = entries.groupBy("ngram").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    return found.filter("head != last").select("ngram", "head")


def similar_documents(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents of ``docs`` (doc_id, text) by the Jaccard similarity of their word n-grams.

    Words are lower-cased in A-Z and end at white space. Two documents link
    when the n-grams that both hold are at least ``percent`` percent of those
    that either holds. Returns one row per row of ``docs``: doc_id, n_ngrams
    and ``component_id``, the smallest doc_id that a chain of links reaches.

    A text with fewer words than ``size`` is one n-gram; null, empty and blank
    texts have none and link with nothing. Rows without doc_id keep a null
    component unless they equal another text. Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)  # checkpoints need it
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    levels = spark.sparkContext.broadcast(ngram_frequencies(texts, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in byte_rows(batch, "text"):
                ngrams = rare_first(ngram_set(text, size), levels.value)
                n = len(ngrams)
                key = xxhash.xxh3_128_digest(ngrams.tobytes()) if n else None
                base = prefix_length(n, percent)
                rows.append((n, key, base, extra_length(least_overlap(n, percent), percent),
                             ngrams[:base + extra_length(n, percent) - 1 if n else 0].view(np.int64)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", "n_ngrams", "set_key", "base", "asked", "prefix"])

    sets = materialize(texts.mapInArrow(
        describe, "doc_id long, n_ngrams long, set_key binary, base long, asked long, prefix array<long>"), "ngram-sets")
    equal = sets.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    entries = sets.join(equal.select("set_key", F.col("first_id").alias("doc_id")), ["set_key", "doc_id"], "left_semi").select(
        "doc_id", "n_ngrams", "base", "asked", F.posexplode("prefix").alias("place", "ngram"))
    for _ in range(2):  # what drops out takes partners from others
        shared = materialize(_shared_ngrams(entries), "shared-ngrams")
        partnered = materialize(entries.join(shared, "ngram", "left_semi").groupBy("doc_id", "asked").count().filter(
            "count >= asked").select("doc_id"), "partnered")
        entries = entries.join(partnered, "doc_id", "left_semi")
    entries = materialize(entries.filter("place < base").select("doc_id", "n_ngrams", "ngram"), "prefix-ngrams")
    shared = _shared_ngrams(entries)
    groups = linked_groups(entries.join(shared, "ngram").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    members = groups.join(entries.select(F.col("doc_id").alias("node"), "n_ngrams").distinct(), "node")
    weights = members.groupBy("component").agg(F.ceil(F.sum("n_ngrams") / UNIT_NGRAMS).cast("int").alias("sides"))
    placed = members.join(weights, "component").withColumn("side", F.pmod(F.xxhash64("node"), "sides").cast("int"))
    # a group over the limit is cut into sides, and every two of them meet once
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))).select(
        F.col("node").alias("doc_id"), "component", "side", F.least("side", "other").alias("low"),
        F.greatest("side", "other").alias("high"))
    unit = ["component", "low", "high"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_now, held = None, []

        def links() -> pa.RecordBatch:
            found = compare(held, percent, across=unit_now is not None and unit_now[1] != unit_now[2])
            return pa.RecordBatch.from_arrays([pa.array([link[i] for link in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in [*unit, "doc_id", "side"]), strict=True)
            for (*key, doc, side), text in zip(keys, byte_rows(batch, "text"), strict=True):
                if key != unit_now:
                    yield links()
                    unit_now, held = key, []
                held.append((doc, side, rare_first(ngram_set(text, size), levels.value)))
        yield links()

    near = texts.join(placed, "doc_id").repartition(*unit).sortWithinPartitions(*unit).mapInArrow(verify, "a long, b long")
    linked = linked_groups(near).withColumnRenamed("node", "first_id")
    named = equal.join(linked, "first_id", "left").select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(named, "set_key", "left").select(
        "doc_id", "n_ngrams", F.coalesce("component_id", "doc_id").alias("component_id"))
