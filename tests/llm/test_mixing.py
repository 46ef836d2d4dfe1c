"""Source mixing against a recursive split of the budget."""

import random
from collections import defaultdict

import pytest

from auditorium.llm.mixing import mix_sources

SCHEMA = "doc_id long, domain string, lang string, source string, n_tokens long, copies string"
LEVELS = ["domain", "lang", "source"]


def _split(leaves, weights, budget, prefix=()):
    """Budget of each leaf path, filling children in turn until none overflows."""
    if prefix in leaves:
        return {prefix: min(budget, leaves[prefix])}
    children = {p[:len(prefix) + 1] for p in leaves if p[:len(prefix)] == prefix}
    size = {c: sum(n for p, n in leaves.items() if p[:len(c)] == c) for c in children}
    weight = {c: weights.get("/".join(c), 1) for c in children}
    given, open_, left = {}, set(children), budget
    while open_:
        unit = left / sum(weight[c] for c in open_)
        full = {c for c in open_ if size[c] <= unit * weight[c]}
        for c in full or open_:
            given[c] = size[c] if full else unit * weight[c]
        left -= sum(given[c] for c in full)
        open_ -= full or open_
    return {leaf: n for c in children for leaf, n in _split(leaves, weights, given[c], c).items()}


@pytest.mark.parametrize("share", [0.3, 1.0, 2.5, 9])
def test_budgets_match_a_recursive_split(spark, share):
    rng = random.Random(4)
    rows = [(i, rng.choice("ab"), rng.choice(["en", "de", "fr"]), rng.choice("xyz" if i % 3 else "x"),
             rng.randrange(1, 9), None) for i in range(3000)]
    weights = {"a": 3, "a/en": 5, "b/de/x": 4, "b/fr": 0.5}
    held = defaultdict(int)
    for _, *path, n, _ in rows:
        held[tuple(path)] += n
    budget = int(sum(held.values()) * share)
    expected = _split({p: 4 * n for p, n in held.items()}, weights, budget)
    docs = spark.createDataFrame(rows + rows[:50], SCHEMA)
    got = mix_sources(docs, levels=LEVELS, weights=weights, budget=budget).collect()
    used = defaultdict(int)
    for r in got:
        used[r.domain, r.lang, r.source] += r.copies * r.n_tokens
    assert len({r.doc_id for r in got}) == len(got)
    for leaf, n in expected.items():
        assert n - 9 < used[leaf] <= n + 1e-6
    again = mix_sources(docs.repartition(3), levels=LEVELS, weights=weights, budget=budget)
    assert sorted(map(tuple, got)) == sorted(map(tuple, again.collect()))


def test_odd_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), levels=LEVELS, weights={}).collect() == []
    rows = [(None, None, None, None, 5, "x"), (1, "a", None, "s", None, "x"), (2, "a", "en", "s", 0, "x"), (3, "b", "en", "s", 5, "x")]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), levels=LEVELS, weights={"b": 0}, budget=20).collect()
    assert [(r.doc_id, r.copies) for r in got] == [(None, 4)]
