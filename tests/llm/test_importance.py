"""Importance resampling against a plain reading of its definition."""

import hashlib
import math
import random
import re
from zlib import crc32

import pytest

from auditorium.llm.importance import resample


def _features(text, max_size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, max_size + 1) for i in range(len(words) - n + 1)]


def _expected(docs, target, percent, min_words, max_size, buckets):
    def bucket(feature):
        return crc32(feature.encode()) % buckets

    source, wanted = [0] * buckets, [0] * buckets
    for texts, counts in ((docs.values(), source), (target, wanted)):
        for text in texts:
            for feature in _features(text, max_size)[1]:
                counts[bucket(feature)] += 1
    rows, eligible = {}, []
    for doc_id, text in docs.items():
        words, features = _features(text, max_size)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (sum(source) + buckets) / ((source[b] + 1) * (sum(wanted) + buckets))))
                 for b in map(bucket, features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [doc_id, len(words), len(features), weight, score, None]
        if len(words) >= min_words:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[:percent * len(eligible) // 100], 1):
        rows[doc_id][-1] = rank
    return [tuple(r) for _, r in sorted(rows.items())]


@pytest.mark.parametrize(("max_size", "buckets", "percent", "min_words"), [(1, 10_000, 10, 20), (3, 50, 37, 0)])
def test_matches_definition(spark, max_size, buckets, percent, min_words):
    rng = random.Random(max_size)
    parts = ["The", "the", "OF", "x1", "é", "ÉTÉ", "中文", "a_b", "--", "\n\t", "😀", "don't", "9", "\x00", "\x7f", "K"]
    texts = ["".join(w + rng.choice([" ", "", "  ", ". "]) for w in rng.choices(parts, k=rng.randrange(80))) for _ in range(400)]
    docs = dict(enumerate([*texts, None, "", "   ", texts[0], texts[0], "of " * 30_000]))
    target = [" ".join(rng.choices(parts[:5], k=12)) for _ in range(30)] + [None, ""]
    options = {"percent": percent, "min_words": min_words, "max_size": max_size, "buckets": buckets}
    found = resample(spark.createDataFrame(list(docs.items()), "doc_id long, text string").selectExpr("*", "1 as score", "2 as n"),
                     spark.createDataFrame([(t,) for t in target], "text string"), **options)
    assert sorted(map(tuple, found.collect())) == _expected(docs, target, **options)


def test_empty_tables_and_rows_without_id(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert resample(none, none).collect() == []
    found = resample(docs, none, percent=100, min_words=1).collect()
    assert sorted((r.doc_id is None, r.rank or 0) for r in found) == [(False, 1), (False, 2), (True, 0)]
