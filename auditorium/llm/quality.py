"""Quality rules: how far a document's histograms lie from those of its language.

A document is compared with its language twice, by the classes of its
characters and by how often it uses the language's most common words, which
are learnt from the same corpus. The measure is the Jensen-Shannon distance
(0: alike, 1: nothing in common). References are summed over every document of
the language. Short texts give rough histograms, so texts below a guard length
skip the comparison.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditorium.llm.text import byte_rows, window_hashes, word_hashes
from auditorium.session import ship_package

N_COMMON = 20  # common words of each language
FLUSH_WORDS = 500_000  # counts that a task holds before it hands them on

SPACES = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes after the first of a UTF-8 character
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_CLASSES = 8


def _byte_classes() -> np.ndarray:
    """Lower case, upper case, digit, space, common mark, other mark, beyond ASCII; continuation bytes last."""
    classes = np.full(256, 5, np.uint8)
    for members, number in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1),
                            (b"0123456789", 2), (SPACES, 3), (b".,;:!?'\"()-", 4),
                            (bytes(range(0xC0, 0x100)), 6), (CONTINUATION, 7)):
        classes[list(members)] = number
    return classes


BYTE_CLASSES = _byte_classes()


def histograms(text: bytes, words: list[bytes], common: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of character classes, and of each common word with all other words last."""
    chars = np.bincount(BYTE_CLASSES[np.frombuffer(text, np.uint8)], minlength=_CLASSES)[:_CLASSES - 1]
    counts = Counter(words)
    used = [counts[w] for w in common]
    return chars, np.array([*used, len(words) - sum(used)])


def js_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms; 0 when either is empty."""
    if not a.sum() or not b.sum():
        return 0.0
    p, q = a / a.sum(), b / b.sum()
    mean = (p + q) / 2
    parts = [np.sum(x[x > 0] * np.log2(x[x > 0] / mean[x > 0])) for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text."""
    hashes = window_hashes(word_hashes(words), window)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def base_measures(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, SPACES + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


@dataclass
class Reference:
    """Histograms of a language: its character classes, and its common words with all others last."""

    common: list[bytes]
    chars: np.ndarray
    words: np.ndarray

    def distances(self, text: bytes, words: list[bytes]) -> tuple[float, float]:
        chars, used = histograms(text, words, self.common)
        return js_distance(chars, self.chars), js_distance(used, self.words)


def language_references(docs: DataFrame, n_common: int = N_COMMON, min_words: int = 1_000) -> dict[str, Reference]:
    """References of every language with at least ``min_words`` words, summed over all its documents.

    Words are counted over the whole corpus, and each language keeps its
    ``n_common`` most common ones (ties: byte order). Only these counts reach
    the driver, some thirty a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()  # (lang, part, word or class): times; part 0 holds all words of a language together

        def batch_of_counts() -> pa.RecordBatch:
            langs, parts, values = zip(*counts, strict=True) if counts else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(parts, pa.int32()), pa.array(values, pa.binary()),
                 pa.array(counts.values(), pa.int64())], names=["lang", "part", "value", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), byte_rows(batch, "text"), strict=True):
                words = (text or b"").lower().split()
                counts[lang, 0, b""] += len(words)
                for word, n in Counter(words).items():
                    counts[lang, 1, word] += n
                for number, n in enumerate(histograms(text or b"", [], [])[0].tolist()):
                    counts[lang, 2, bytes([number])] += n
                if len(counts) > FLUSH_WORDS:
                    yield batch_of_counts()
                    counts.clear()
        yield batch_of_counts()

    counted = docs.filter("lang is not null").select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "lang string, part int, value binary, n long").groupBy("lang", "part", "value").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "part").orderBy(F.desc("n"), "value"))
    found: dict[str, dict] = defaultdict(lambda: {0: {}, 1: {}, 2: {}})
    for row in counted.withColumn("place", place).filter(F.col("place") <= max(n_common, _CLASSES)).collect():
        if row.part != 1 or row.place <= n_common:
            found[row.lang][row.part][bytes(row.value)] = row.n
    return {lang: Reference([*parts[1]], np.array([parts[2].get(bytes([i]), 0) for i in range(_CLASSES - 1)]),
                            np.array([*parts[1].values(), parts[0][b""] - sum(parts[1].values())]))
            for lang, parts in found.items() if parts[0][b""] >= min_words}


def quality_rules(docs: DataFrame, *, n_common: int = N_COMMON, min_reference_words: int = 1_000,
                  max_char_distance: float = 0.3, max_word_distance: float = 0.4, guard_words: int = 80,
                  min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """Measure every document of ``docs`` (doc_id, text, lang) and decide whether to keep it.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeated_percent`` percent of them in repeated passages. Other
    texts of at least ``guard_words`` words are dropped when their character
    or common-word histogram is farther from that of their language, as found
    in ``docs``, than allowed.

    A null text counts as empty and fails. A text without a language is
    compared with the nearest one. In a language of fewer than
    ``min_reference_words`` words there is nothing to compare with, so its
    texts pass. Repeated rows are judged one by one, other columns are left
    out, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    references = language_references(docs, n_common, min_reference_words)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column("lang").to_pylist(), byte_rows(batch, "text"), strict=True):
                text = text or b""
                words = text.split()
                measures = base_measures(text, words)
                near = [references[lang]] if lang in references else references.values() if lang is None else []
                lower = text.lower().split()
                by_chars, by_words = min((r.distances(text, lower) for r in near), key=sum, default=(0.0, 0.0))
                failed = len(words) < min_words or 100 * measures[-1] > max_repeated_percent * len(words)
                far = len(words) >= guard_words and (by_chars > max_char_distance or by_words > max_word_distance)
                rows.append((*measures, by_chars, by_words, failed, not failed and not far))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [
                pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "char_distance", "word_distance", "base_failed", "kept"]
    types = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text")).mapInArrow(
        judge, f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, char_distance double, word_distance double, base_failed boolean, kept boolean")
