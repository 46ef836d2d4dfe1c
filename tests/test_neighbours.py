"""Common neighbours, likely cities and invitations against plain loops over small graphs."""

import random

import pytest

from auditorium.operators import neighbours


def _graph(n, links, hub, seed):
    """Random edges among ``n`` nodes; node 0 is linked to ``hub`` others."""
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample(range(n), 2))) for _ in range(links)}
    return pairs | {(0, i) for i in range(1, hub + 1)}


def _suggested(pairs, k):
    around = {}
    for a, b in pairs:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    rows = []
    for node, near in around.items():
        shared = sorted((-len(near & others), other) for other, others in around.items()
                        if other != node and other not in near and near & others)
        rows += [(node, rank, other, -n) for rank, (n, other) in enumerate(shared[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("piece_size", [3, 7, 1000])
def test_suggestions_with_a_hub(spark, piece_size):
    pairs = _graph(60, 120, 40, piece_size)
    edges = spark.createDataFrame([*pairs, (5, 5)], "src long, dst long")
    found = neighbours.friend_suggestions(edges, 4, piece_size)
    assert sorted(map(tuple, found.collect())) == _suggested(pairs, 4)


def test_hub_is_dealt_over_rows(spark):
    edges = spark.createDataFrame([(0, i) for i in range(1, 2001)], "src long, dst long")
    hub = [len(r.others) for r in neighbours.neighbour_pieces(edges, 100).filter("id = 0").collect()]
    assert sum(hub) == 2000 and len(hub) == 20 and max(hub) < 150


def test_suggestions_of_an_empty_graph(spark):
    assert neighbours.friend_suggestions(spark.createDataFrame([], "src long, dst long")).collect() == []


def test_city_guesses(spark):
    members = spark.createDataFrame([(1, None), (2, "Перово"), (3, "Омск"), (4, None), (5, "Омск"), (6, None), (7, "Перово")],
                                    "id long, city string")
    links = [(1, 2), (2, 1), (1, 3), (5, 1), (1, 1), (1, 4),  # two votes for Омск, one for Перово
             (4, 2), (3, 4), (3, 4), (4, 1),  # one each: the smaller name
             (6, 4), (99, 6)]  # friends without a city, and one who is no member
    found = neighbours.city_guesses(members, spark.createDataFrame(links, "user_id long, friend_id long"))
    assert sorted(map(tuple, found.collect())) == [(1, "Омск", 2, 3, 2 / 3), (4, "Омск", 1, 2, 0.5), (6, None, 0, 0, None)]


def test_invitations(spark):
    rng = random.Random(4)
    memberships = {(g, rng.randrange(30)) for g in "ab" for _ in range(20)}
    links = [(rng.randrange(40), rng.randrange(40)) for _ in range(250)]
    gone = {3, 31}
    friends = {frozenset(link) for link in links if link[0] != link[1]}
    want = []
    for group in "ab":
        inside = {i for g, i in memberships if g == group}
        counts = {i: sum(frozenset((i, m)) in friends for m in inside) for i in range(40) if i not in inside | gone}
        best = sorted((-n, i) for i, n in counts.items() if n)[:5]
        want += [(group, rank, i, -n, sum((g, i) in memberships for g in "ab")) for rank, (n, i) in enumerate(best, 1)]
    found = neighbours.invite_candidates(
        spark.createDataFrame(list(memberships), "group_id string, id long"), spark.createDataFrame(links, "user_id long, friend_id long"),
        spark.createDataFrame([(i,) for i in gone], "id long"), 5)
    assert sorted(map(tuple, found.collect())) == want


def test_links_are_dealt_over_the_given_tasks(spark):
    members = spark.createDataFrame([("a", i) for i in range(1, 41)], "group_id string, id long")
    # 100 has every member as a friend, named from both sides; 101 has one.
    links = spark.createDataFrame([(i, 100) for i in range(1, 41)] + [(100, 7), (101, 7)], "user_id long, friend_id long")
    found = neighbours.invite_candidates(members, links, spark.createDataFrame([], "id long"), parts=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 5), REPARTITION_BY_NUM") == 3  # before links are compared, counted in shares and added up
    assert sorted((r["rank"], r["id"], r["friends"]) for r in found.collect()) == [(1, 100, 40), (2, 101, 1)]
