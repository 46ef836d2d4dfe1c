"""Removing long passages that an earlier document holds byte for byte.

Each passage of the full length is marked by the least hash of the shorter
byte n-grams in it. Neighbouring passages mostly share their mark, so a text
is a row of runs, each described by its mark and a hash of all its bytes. Runs
that an earlier document holds as a whole are settled at once. Where runs of
one mark differ, their passages are marked anew by longer n-grams, until the
n-grams are whole passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditorium.llm.text import byte_rows
from auditorium.session import materialize, ship_package

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFF)
PIECE = 1 << 13  # passages hashed at a time
ROWS = 1 << 20  # runs compared inside a task before they are sent on


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit over the value, in place."""
    values *= _ODD
    values ^= values >> np.uint64(32)
    return values


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    other = left >> np.uint64(31)
    other += right
    other ^= left * _ODD
    return _mixed(other)


def prefix_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes that start at each place."""
    n = len(text) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    size = 8 if length >= 8 else 1
    found = _mixed(np.ndarray(len(text) - size + 1, "<u8" if size == 8 else "u1", text, strides=(1,)).astype(np.uint64))
    while size < length:
        step = min(size, length - size)  # the two halves may overlap
        found, size = _joined(found[:-step], found[step:]), size + step
    return found


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class Runs(NamedTuple):
    """Neighbouring passages of one mark: where the first starts, how many there are, the mark, and a hash of all bytes."""

    start: np.ndarray
    count: np.ndarray
    mark: np.ndarray
    key: np.ndarray


def passage_runs(piece: bytes, passages: np.ndarray, gram: int, length: int) -> Runs:
    """Runs of the passages of ``length`` bytes in ``piece``, of which ``passages`` are the hashes, marked by n-grams of ``gram`` bytes."""
    if gram == length:
        return Runs(np.arange(len(passages)), np.ones(len(passages), np.int64), passages, passages)
    marks = least_in_windows(prefix_hashes(piece, gram), length - gram + 1)
    border = np.flatnonzero(marks[1:] != marks[:-1]) + 1
    start, end = np.concatenate([[0], border]), np.concatenate([border, [len(marks)]])
    count = end - start
    if count.max() > length:  # the first and the last passage would not cover all bytes
        parts = -(-count // length)
        start = np.repeat(start, parts) + length * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        count = np.concatenate([start[1:], [len(marks)]]) - start
    return Runs(start, count, marks[start], _joined(passages[start], passages[start + count - 1] + count.astype(np.uint64)))


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Overlapping pieces that hold every passage once, and where they start."""
    for start in range(0, len(text) - length + 1, PIECE):
        yield start, text[start:start + PIECE + length - 1]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values, all of them hashes, are in ``known``, which is sorted and not empty."""
    low_bits = np.zeros(1 << 16, bool)
    low_bits[known & _LOW] = True
    found = low_bits[values & _LOW]
    likely = np.flatnonzero(found)
    found[likely] = known[np.minimum(np.searchsorted(known, values[likely]), len(known) - 1)] == values[likely]
    return found


def _keys(batch: pa.RecordBatch, column: str, row: int) -> np.ndarray:
    found = batch.column(column)[row].values
    return np.sort(found.to_numpy().view(np.uint64)) if found is not None else np.empty(0, np.uint64)


def _first_rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Runs of several documents, each once a document; those that an earlier one of them holds are marked as repeated."""
    mark, key, doc = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((doc, key))
    mark, key, doc = mark[order], key[order], doc[order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    once = new_key | np.concatenate([[True], doc[1:] != doc[:-1]])
    # A repeated run needs no further comparison: any mark will do, and one of its own spreads frequent runs.
    mark = np.where(new_key, mark, _joined(key, doc.view(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(mark[once].view(np.int64)), pa.array(key[once].view(np.int64)), pa.array(doc[once]), pa.array(~new_key[once])],
        names=["mark", "key", "doc_id", "repeated"])


def _repeated_runs(texts: DataFrame, gram: int, length: int, coarse: int | None) -> DataFrame:
    """Runs (doc_id, key) that an earlier document holds (``repeated``) or of which it may hold a part.

    With ``coarse``, only passages in the runs ``open`` of that n-gram length count.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for batch in batches:
            for i, text in enumerate(byte_rows(batch, "text")):
                doc, known = batch.column("doc_id")[i].as_py(), _keys(batch, "open", i) if coarse else None
                for _, piece in _pieces(text, length):
                    passages = prefix_hashes(piece, length)
                    runs = passage_runs(piece, passages, gram, length)
                    mark, key = runs.mark, runs.key
                    if coarse:
                        wide = passage_runs(piece, passages, coarse, length)
                        inside = np.logical_or.reduceat(np.repeat(_among(wide.key, known), wide.count), runs.start)
                        mark, key = mark[inside], key[inside]
                    found.append((mark, key, np.full(len(key), doc, np.int64)))
                    rows += len(key)
                    if rows >= ROWS:
                        yield _first_rows(found)
                        found, rows = [], 0
        if found:
            yield _first_rows(found)

    by_mark = Window.partitionBy("mark").orderBy("key", "doc_id")
    whole = by_mark.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    again = (F.lag("key").over(by_mark) == F.col("key")) & (F.lag("doc_id").over(by_mark) < F.col("doc_id"))
    rows = texts.mapInArrow(choose, "mark long, key long, doc_id long, repeated boolean")
    return rows.select("doc_id", "key", (F.col("repeated") | F.coalesce(again, F.lit(False))).alias("repeated"),
                       (F.min("key").over(whole) != F.max("key").over(whole)).alias("differs")).filter("repeated or differs")


def drop_repeated_passages(docs: DataFrame, *, length: int = 50) -> DataFrame:
    """Remove each byte of ``docs`` (doc_id, text) inside ``length`` bytes that also start in a document of smaller id.

    Returns one row per row of ``docs``: doc_id, n_bytes, ``spans`` (start and
    end of each removed run in bytes) and ``kept`` (the remaining bytes, which
    may end inside a character). Passages are judged on the input, so a
    document's own repetitions stay and removed passages still count.

    A null text counts as empty. Rows that share a doc_id are one document for
    this, and rows without doc_id are left as they are. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    grams = sorted({max(1, length // 3), max(1, length * 3 // 4), length})
    searched, coarse, repeated = texts.filter("doc_id is not null"), None, None
    for gram in grams:
        found = materialize(_repeated_runs(searched, gram, length, coarse), "passage-runs")
        settled = found.filter("repeated").select("doc_id", "key", F.lit(gram).alias("gram"))
        repeated = repeated.union(settled) if repeated else settled
        unsettled = found.filter("differs and not repeated").groupBy("doc_id").agg(F.collect_set("key").alias("open"))
        searched, coarse = texts.join(unsettled, "doc_id"), gram
    keys = repeated.groupBy("doc_id").agg(*[F.collect_set(F.when(F.col("gram") == g, F.col("key"))).alias(f"keys{g}") for g in grams])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(byte_rows(batch, "text")):
                known = {g: k for g in grams if len(k := _keys(batch, f"keys{g}", i))}
                edges = np.zeros(len(text) + 2, np.int32)  # passages that begin, less those that end, one place later
                for start, piece in _pieces(text, length) if known else ():
                    passages = prefix_hashes(piece, length)
                    for gram, keys in known.items():
                        runs = passage_runs(piece, passages, gram, length)
                        gone = _among(runs.key, keys)
                        first, last = start + runs.start[gone], start + (runs.start + runs.count)[gone] - 1
                        edges[first + 1] += 1  # no place twice
                        edges[last + length + 1] -= 1
                inside = np.cumsum(edges) > 0
                borders = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
                kept = np.frombuffer(text, np.uint8)[~inside[1:len(text) + 1]].tobytes()
                spans = [{"start": int(a), "end": int(b)} for a, b in borders]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, 1), pa.array([len(text)], pa.int64()), pa.array([spans], span), pa.array([kept], pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"])

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return texts.join(keys, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
