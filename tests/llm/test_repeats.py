"""Removed passages against a direct search in all earlier documents."""

import random

import numpy as np
import pytest

from auditorium.llm.repeats import drop_repeated_passages, least_in_windows

SCHEMA = "doc_id long, text string, kept string"


def _slow(docs, length):
    out = []
    for doc, text in docs:
        raw = (text or "").encode()
        earlier = [(t or "").encode() for d, t in docs if None not in (d, doc) and d < doc]
        gone = {i + k for i in range(len(raw) - length + 1) if any(raw[i:i + length] in e for e in earlier) for k in range(length)}
        spans = sum(i - 1 not in gone for i in gone)
        out.append((doc, len(raw), spans, bytes(b for i, b in enumerate(raw) if i not in gone)))
    return sorted(out, key=str)


def test_least_in_windows():
    values = np.array([5, 3, 8, 1, 9, 9, 9, 2])
    for width in range(1, 9):
        assert least_in_windows(values, width).tolist() == [min(values[i:i + width]) for i in range(9 - width)]


@pytest.mark.parametrize("length", [7, 50])
def test_matches_direct_search(spark, length):
    rng = random.Random(length)
    passages = ["".join(rng.choices("abcdé ", k=rng.choice([length - 1, length, 2 * length]))) for _ in range(12)]
    docs = [(i, "".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcxyz", k=9))
                        for _ in range(rng.randrange(0, 8)))) for i in range(50)]
    docs += [(90, None), (91, ""), (92, passages[2]), (92, passages[2]), (None, passages[2]), (93, "ab" * 40_000), (94, "ab" * 500)]
    got = drop_repeated_passages(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA), length=length).collect()
    assert sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in got), key=str) == _slow(docs, length)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
