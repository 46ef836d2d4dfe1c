"""Similar documents against a comparison of all pairs."""

import random

import pytest

from auditorium.llm import jaccard
from auditorium.llm.components import linked_groups

SCHEMA = "doc_id long, text string, component_id string"


def _groups(nodes, links):
    group = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def _slow(docs, size, percent):
    sets = {}
    for i, text in docs:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = _groups(sets, links)
    return {i: (len(s), found[i]) for i, s in sets.items()}


def _texts(rng):
    bases = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randrange(1, 4) for _ in range(n)] for n in (3, 20, 60, 150)]
    for i in range(220):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(["X", "é", "É", "new"])
        yield i, " ".join(words)
    yield from [(500, None), (501, ""), (502, " \n"), (503, "One"), (504, "one"), (505, "one two"), (506, "É"), (507, "é")]


@pytest.mark.parametrize("size, percent, limit", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 90, 4_000)])
def test_matches_all_pairs(spark, monkeypatch, size, percent, limit):
    monkeypatch.setattr(jaccard, "UNIT_NGRAMS", limit)
    docs = list(_texts(random.Random(size)))
    rows = spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)
    got = jaccard.similar_documents(rows, size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_ngrams, r.component_id) for r in got} == _slow(docs, size, percent)


def test_odd_tables(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (None, "a b c", "x"), (None, "z", "x"), (9, "w " * 100_000, "x")]
    got = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 1, 1), (1, 1, 1), (None, 1, 1), (None, 1, None), (9, 1, 9)], key=str)


def test_groups_of_long_chains(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(300)] + [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    nodes = {n for link in links for n in link if link[0] != link[1]}
    got = linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == _groups(nodes, [x for x in links if x[0] != x[1]])
