"""Approximate reports stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from auditorium.operators import audience as aud
from auditorium.plans import audience as A


def test_group_sizes_within_two_percent(spark, tables_dir):
    exact = {r["group_id"]: r["n"] for r in A.load_members(spark, tables_dir).groupBy("group_id")
             .agg(F.count_distinct("id").alias("n")).collect()}
    approx = {r["group_id"]: r["members_approx"] for r in A.approx_group_sizes(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[g] - exact[g]) <= 0.02 * exact[g] for g in exact)


def test_overlap_within_bounds(spark, tables_dir):
    exact = {(r["group_a"], r["group_b"]): r for r in A.audience_overlap_all_pairs(spark, tables_dir).collect()}
    approx = {(r["group_a"], r["group_b"]): r for r in A.approx_audience_overlap(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        assert abs(approx[k]["jaccard_approx"] - e["jaccard"]) <= 0.02
        assert abs(approx[k]["overlap_approx"] - e["overlap"]) <= 0.02 * min(e["size_a"], e["size_b"])


def test_age_quantiles_within_one_percent_of_rank(spark, tables_dir):
    rows = aud.with_attributes(A.load_cohorts(spark, tables_dir), A.AS_OF).filter(F.col("age").isNotNull())
    ages = {}
    for r in rows.select("cohort", "age").collect():
        ages.setdefault(r["cohort"], []).append(r["age"])
    got = {(r["cohort"], r["q"]): r["age"] for r in A.approx_age_quantiles(spark, tables_dir).collect()}
    assert {c for c, _ in got} == set(ages)
    for (cohort, q), age in got.items():
        values = sorted(ages[cohort])
        n = len(values)
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == age]
        assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_frequent_cities_rules(spark, tables_dir):
    members = A.load_members(spark, tables_dir)
    sizes = {r["group_id"]: r["n"] for r in members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {(r["group_id"], r["city_title"]): r["n"] for r in members.filter(F.col("city_title").isNotNull())
              .groupBy("group_id", "city_title").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r["group_id"], r["city"]): r["members_approx"] for r in A.approx_top_cities(spark, tables_dir).collect()}
    for (g, c), n in counts.items():
        share = n / sizes[g]
        if share >= 0.05:
            assert (g, c) in got
        if share < 0.04:
            assert (g, c) not in got
    assert all(abs(v - counts[k]) <= 0.01 * sizes[k[0]] for k, v in got.items())
