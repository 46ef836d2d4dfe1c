"""Benchmark overlap against a direct search for every window."""

import random
import re

from pyspark.sql import functions as F

from auditorium.llm.contamination import benchmark_overlap, covered_words

DOCS, ITEMS = "doc_id long, text string, items string", "item_id long, text string, doc_id long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _slow(docs, items, length):
    windows = []
    for item, text in items:
        w = _words(text)
        windows += [(item, w[i:i + length]) for i in range(max(1, len(w) - length + 1)) if w]
    out = []
    for doc, text in docs:
        w, hit, found = _words(text), set(), set()
        for item, run in windows:
            for i in range(len(w) - len(run) + 1):
                if w[i:i + len(run)] == run:
                    hit.update(range(i, i + len(run)))
                    found.add(item)
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def _got(spark, docs, items, length):
    found = benchmark_overlap(spark.createDataFrame([(*d, "x") for d in docs], DOCS),
                              spark.createDataFrame([(*i, 7) for i in items], ITEMS), length=length)
    return sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in found.withColumn(
        "n_hit", covered_words(F.col("spans"))).collect()), key=str)


def test_matches_brute_force(spark):
    rng = random.Random(2)
    for length in (10, 4):
        items = [(i, " ".join(rng.choices("a b É é 7".split(), k=rng.choice([0, 1, 2, 3, 5, 9, 10, 11, 15]))))
                 for i in range(8)] + [(90, None), (91, "A-b, C!"), (92, "a b c")]
        docs = [(i, " ".join(rng.choices("a b É é 7 c".split(), k=rng.randrange(0, 60)))) for i in range(60)]
        docs += [(100 + i, "x y " + items[i % 8][1].upper() + " z") for i in range(16)]
        docs += [(None, "A b c"), (None, "A b c"), (200, None), (201, ""), (1, "a b c"), (202, "é " * 3_000)]
        assert _got(spark, docs, items, length) == _slow(docs, items, length)


def test_empty_tables(spark):
    assert _got(spark, [], [(1, "a b")], 10) == []
    assert _got(spark, [(1, "a b"), (2, None)], [], 10) == [(1, 2, 0, []), (2, 0, 0, [])]
