"""Property checks on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from auditorium.operators import audience as aud
from auditorium.operators import graph

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

pieces = st.sampled_from(["I", "IV", "XL", "MCMXCIV", "IIII", "Mix", "éV", "x", " ", ".", "_", "9", "Глава",
                          "​", "😀", "MMM", "CM", "V"])
texts = st.lists(pieces, max_size=12).map("".join)


links = st.lists(st.tuples(st.integers(1, 8), st.integers(1, 8)), max_size=30, unique=True)


@SETTINGS
@given(links)
def test_undirected_edges_are_idempotent(spark, pairs):
    df = spark.createDataFrame(pairs or [(1, 1)], "user_id long, friend_id long")
    once = graph.undirected_edges(df)
    again = graph.undirected_edges(once.select(F.col("src").alias("user_id"), F.col("dst").alias("friend_id")))
    assert sorted((r["src"], r["dst"]) for r in once.collect()) == sorted((r["src"], r["dst"]) for r in again.collect())
    want = {(min(a, b), max(a, b)): ((b, a) in set(pairs or [(1, 1)])) or a == b for a, b in (pairs or [(1, 1)])}
    assert {(r["src"], r["dst"]): r["mutual"] for r in once.collect()} == want


members = st.lists(st.tuples(st.sampled_from(["A", "B", "both"]), st.integers(1, 50),
                             st.sampled_from([None, "North", "South", "Other", "East", "West", "Up", "Down"])),
                   max_size=40)


@SETTINGS
@given(members)
def test_city_share_sums_to_cohort_size(spark, rows):
    df = spark.createDataFrame(rows, "cohort string, id long, city_title string")
    shares = aud.city_share(df, 5).collect()
    sizes = {c: sum(1 for r in rows if r[0] == c) for c in ("A", "B", "both")}
    for cohort, size in sizes.items():
        assert sum(r["members"] for r in shares if r["cohort"] == cohort) == size
        assert sum(1 for r in shares if r["cohort"] == cohort and r["is_other"]) == 1
