"""Overlap of member sets across all groups, exact and sketched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.people import bdate_form


def membership_combinations(members: DataFrame) -> DataFrame:
    """Count ids per exact set of groups they belong to.

    Each id contributes one sorted array of its groups; ids sharing the same
    set collapse into one row, so later pair arithmetic runs on a table whose
    size depends on how groups combine, not on the number of members.
    """
    per_id = (members.select("group_id", "id").distinct()
              .groupBy("id").agg(F.array_sort(F.collect_set("group_id")).alias("groups")))
    return per_id.groupBy("groups").agg(F.count(F.lit(1)).alias("ids"))


def _group_pairs(groups: DataFrame) -> DataFrame:
    """Every unordered pair of present groups, ``group_a < group_b``.

    The output is all pairs by definition; the inputs are the distinct group
    names only.
    """
    a = groups.select(F.col("group_id").alias("group_a"))
    b = groups.select(F.col("group_id").alias("group_b"))
    return a.join(b, F.col("group_a") < F.col("group_b"), "inner")


def overlap_all_pairs(members: DataFrame) -> DataFrame:
    """Exact overlap and Jaccard similarity for every pair of groups."""
    combos = membership_combinations(members)
    pairs = F.expr("""flatten(transform(groups, (x, i) ->
                        transform(slice(groups, i + 2, size(groups)), y -> named_struct('a', x, 'b', y))))""")
    overlaps = (combos.select("ids", F.explode(pairs).alias("p"))
                .groupBy(F.col("p.a").alias("group_a"), F.col("p.b").alias("group_b"))
                .agg(F.sum("ids").alias("overlap")))
    sizes = (combos.select("ids", F.explode("groups").alias("group_id"))
             .groupBy("group_id").agg(F.sum("ids").alias("size")))
    sa = sizes.select(F.col("group_id").alias("group_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("group_id").alias("group_b"), F.col("size").alias("size_b"))
    out = (_group_pairs(sizes.select("group_id"))
           .join(sa, "group_a").join(sb, "group_b")
           .join(overlaps, ["group_a", "group_b"], "left")
           .withColumn("overlap", F.coalesce("overlap", F.lit(0)).cast("bigint")))
    return out.select(
        "group_a", "group_b", F.col("size_a").cast("bigint").alias("size_a"),
        F.col("size_b").cast("bigint").alias("size_b"), "overlap",
        (F.col("overlap") / (F.col("size_a") + F.col("size_b") - F.col("overlap"))).alias("jaccard"))


def members_group_count(members: DataFrame) -> DataFrame:
    """How many distinct ids belong to exactly 1, 2, 3, ... groups."""
    per_id = members.groupBy("id").agg(F.count_distinct("group_id").alias("groups_joined"))
    return (per_id.groupBy("groups_joined").agg(F.count(F.lit(1)).alias("members"))
            .select(F.col("groups_joined").cast("int"), F.col("members").cast("bigint")))


def bdate_quality(members: DataFrame) -> DataFrame:
    """Rows per (group, birth-date form)."""
    return (members.groupBy("group_id", bdate_form(F.col("bdate")).alias("form"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("members")))


def approx_group_sizes(items: DataFrame, relative_sd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per group over all valid items.

    The sketch is built map-side, so repeated pages and a dominant group add
    no shuffle volume; repeats do not change the estimate.
    """
    return (items.groupBy("group_id")
            .agg(F.approx_count_distinct("id", relative_sd).cast("double").alias("members_approx")))


def approx_overlap_all_pairs(members: DataFrame) -> DataFrame:
    """Overlap and Jaccard for every pair of groups, within a share of the smaller group.

    The error of a sketch of fixed size follows the larger group, so a small
    group beside a large one would leave that bound. Counts per combination
    of groups keep it at any size, with one shuffle of the memberships.
    """
    return overlap_all_pairs(members).select(
        "group_a", "group_b", F.col("overlap").cast("double").alias("overlap_approx"),
        F.col("jaccard").alias("jaccard_approx"))


def approx_age_quantiles(cohort_rows_with_age: DataFrame,
                         quantiles: tuple[float, ...] = (0.25, 0.5, 0.75),
                         accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of known ages per cohort (rank error about 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = (cohort_rows_with_age.filter(F.col("age").isNotNull())
           .groupBy("cohort").agg(F.percentile_approx("age", qs, accuracy).alias("v")))
    return est.select("cohort", F.posexplode("v").alias("i", "age")).select(
        "cohort", F.element_at(qs, F.col("i") + 1).alias("q"), F.col("age").cast("int"))


def frequent_cities(members: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Cities holding at least ``min_share`` of a group's members.

    A hash aggregate over (group, city) is the one-pass summary: it combines
    map-side, so its shuffle holds at most one row per city per task, and
    the counts it gives are exact.
    """
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    counts = (members.filter(F.col("city_title").isNotNull())
              .groupBy("group_id", "city_title").agg(F.count(F.lit(1)).alias("n")))
    return (counts.join(sizes, "group_id")
            .filter(F.col("n") >= F.col("size") * min_share)
            .select("group_id", F.col("city_title").alias("city"),
                    F.col("n").cast("double").alias("members_approx")))
