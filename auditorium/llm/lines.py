"""Removing lines that repeat an earlier line, exactly or with a few edits.

If two lines differ by at most k edits, then of k + 1 segments of the shorter
one at least one stands unchanged in the longer, near its old place. Lines
meet where a segment equals a substring at a place it can have moved to, and
only these are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditorium.session import materialize, ship_package

UNIT_LINES = 2_000  # lines with a common segment that are compared in one place
VISIBLE = r"(?U)\S"  # found in every text that is not blank
_BINS = 64


def edits_within(a: str, b: str, limit: int) -> bool:
    """Whether at most ``limit`` characters inserted, deleted or replaced turn ``a`` into ``b``.

    Equal ends are cut off first. A column of the distance table is then held
    in two bit vectors, of steps up and steps down, of which only the band
    around the diagonal is kept; outside it every path is over the limit.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    if not a or not b:
        return max(len(a), len(b)) <= limit
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last, score = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = full, 0
    for j, c in enumerate(b):
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        if score - (len(b) - 1 - j) > limit:
            return False
        right_up = (right_up << 1 | 1) & full
        up, down = (right_down << 1 | ~(diagonal | right_up)) & full, right_up & diagonal
    return score <= limit


def segment_keys(line: Column, edits: int) -> Column:
    """Hashes of a line's segments, and of its substrings where a shorter line's segments can stand."""
    n, parts, keys = F.length(line), edits + 1, []
    for less in range(edits + 1):
        size = n - less  # length of the line whose segments are looked for
        for i in range(parts):
            begin, end = F.floor(size * i / parts), F.floor(size * (i + 1) / parts)
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                keys.append(F.when((begin + shift >= 0) & (end + shift <= n), F.xxhash64(
                    size, F.lit(i), F.substring(line, begin.cast("int") + shift + 1, (end - begin).cast("int")))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def repeated_in_unit(lines: list[tuple[int, int, str]], edits: int, across: bool) -> list[int]:
    """Ids of lines (id, side, text), in order of occurrence, that are near an earlier one."""
    counts = np.zeros((len(lines), _BINS), np.int32)
    for i, (_, _, text) in enumerate(lines):
        counts[i] = np.bincount(np.frombuffer(text.encode("utf-32-le"), np.uint32) % _BINS, minlength=_BINS)
    sides, found = np.array([side for _, side, _ in lines]), []
    for i in range(1, len(lines)):
        near = np.abs(counts[:i] - counts[i]).sum(axis=1) <= 2 * edits
        if across:
            near &= sides[:i] != sides[i]
        if any(edits_within(lines[j][2], lines[i][2], edits) for j in np.flatnonzero(near)):
            found.append(lines[i][0])
    return found


def drop_repeated_lines(docs: DataFrame, *, edits: int = 1, min_chars: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) without lines that repeat an earlier line with at most ``edits`` edits.

    Lines are ordered by doc_id and their place in the text, and compared as
    the input has them, so a line also goes if the one it repeats goes too.
    Lines under ``min_chars`` characters go only if they repeat one exactly,
    and blank lines stay. All columns are kept, and ``n_lines`` and
    ``n_removed`` are added.

    Null texts stay null with 0 lines. Rows that share a doc_id are taken as
    one document, whose equal lines at one place don't repeat each other.
    """
    ship_package(docs.sparkSession)
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).filter(
        F.col("line").rlike(VISIBLE)).withColumn("line_id", F.xxhash64("line"))
    firsts = materialize(lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "place")).alias("first")), "first-lines")
    keys = materialize(lines.filter(F.length("line") >= min_chars).select(
        "line_id", segment_keys(F.col("line"), edits).alias("keys")).distinct(), "line-segments")
    keys = keys.select("line_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select(
        "key", F.ceil(F.col("n") / UNIT_LINES).cast("int").alias("sides"))
    placed = keys.join(shared, "key").withColumn("side", F.pmod(F.xxhash64("line_id"), "sides").cast("int"))
    # more lines than are compared in one place are cut into sides, and every two of them meet once
    placed = materialize(placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))).select(
        "line_id", "key", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")), "line-units")
    first = firsts.select("line_id", "first.*").join(placed.select("line_id").distinct(), "line_id", "left_semi")
    texts = lines.join(first.withColumnRenamed("doc_id", "first_doc"), ["line_id", "place"]).filter(
        F.col("doc_id").eqNullSafe(F.col("first_doc"))).select("line_id", "doc_id", "place", "line")
    unit = ["key", "low", "high"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_now, held = None, {}

        def found() -> pa.RecordBatch:
            across = unit_now is not None and unit_now[1] != unit_now[2]
            ids = repeated_in_unit([(i, *rest) for i, rest in held.items()], edits, across)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64())], names=["line_id"])

        for batch in batches:
            for *key, line_id, side, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != unit_now:
                    yield found()
                    unit_now, held = key, {}
                held[line_id] = (side, line)
        yield found()

    near = texts.join(placed, "line_id").repartition(*unit).sortWithinPartitions(*unit, "doc_id", "place").select(
        *unit, "line_id", "side", "line").mapInArrow(verify, "line_id long").distinct().withColumn("near", F.lit(True))
    repeats = lines.select("doc_id", "place", "line_id").join(firsts, "line_id").join(near, "line_id", "left").filter(
        F.col("near") | ~F.struct("doc_id", "place").eqNullSafe(F.col("first")))
    gone = repeats.groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set("place").alias("gone"))
    every = F.split("text", "\n")
    kept = F.filter(every, lambda line, i: ~F.array_contains("gone", i))
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")), "left").select(
        *(F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text"
          else F.col(c) for c in docs.columns),
        F.coalesce(F.size(every), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
