"""Audience comparison of two groups and their overlap.

Every profile is computed for three cohorts at once: ``A`` (first group),
``B`` (second group) and ``both`` (rows of A whose id is also in B). They
are stacked in one frame with a ``cohort`` column so each report is a single
aggregation instead of three.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.people import age_years, sex_label

COHORTS = ("A", "B", "both")
DEFAULT_AS_OF = dt.date(2023, 2, 1)


def cohort_names(df: DataFrame) -> DataFrame:
    """The three cohort names as a tiny frame, so empty cohorts still report."""
    names = F.array(*[F.lit(c) for c in COHORTS])
    return df.sparkSession.range(1).select(F.explode(names).alias("cohort"))


def audience_intersection(members: DataFrame, group_a: str, group_b: str) -> DataFrame:
    """Members of ``group_a`` whose id also occurs in ``group_b``, with A's values.

    A semi-join keeps exactly one row per A member however often the id
    repeats on the B side.
    """
    a = members.filter(F.col("group_id") == group_a)
    b_ids = members.filter(F.col("group_id") == group_b).select("id")
    return a.join(b_ids, "id", "left_semi")


def cohorts(members: DataFrame, group_a: str, group_b: str) -> DataFrame:
    """Stack A, B and their overlap with a ``cohort`` column.

    Members of both groups are read in one pass; a window over each id (at
    most two rows) tells whether an A member is also in B, and each A row is
    emitted once more as ``both`` when it is. No group-sized partition forms.
    """
    two = members.filter(F.col("group_id").isin(group_a, group_b))
    in_b = F.max(F.col("group_id") == group_b).over(Window.partitionBy("id"))
    names = (F.when(F.col("group_id") == group_b, F.array(F.lit("B")))
             .when(F.col("_in_b"), F.array(F.lit("A"), F.lit("both")))
             .otherwise(F.array(F.lit("A"))))
    return (two.withColumn("_in_b", in_b)
            .withColumn("cohort", F.explode(names))
            .drop("_in_b"))


def with_attributes(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Add ``city``, ``sex_label`` and ``age`` to member rows."""
    return (df.withColumn("city", F.col("city_title"))
            .withColumn("sex_label", sex_label(F.col("sex")))
            .withColumn("age", age_years(F.col("bdate"), as_of)))


def member_attributes(members: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct id: its membership row with the latest ``fetched_at``
    (ties: smaller group_id), with derived city, sex label and age.

    The window is partitioned by member id, whose rows are bounded by the
    number of groups, so no partition grows with a large group.
    """
    w = Window.partitionBy("id").orderBy(F.desc("fetched_at"), F.asc("group_id"))
    chosen = members.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return (with_attributes(chosen, as_of)
            .select("id", "city", "sex_label", "age"))


def _pct(part: Column, whole: Column, digits: int) -> Column:
    return F.bround(F.try_divide(part * 100.0, whole), digits)


def cohort_sizes(cohort_rows: DataFrame) -> DataFrame:
    counts = cohort_rows.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"))
    return (cohort_names(cohort_rows).join(counts, "cohort", "left")
            .select("cohort", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")))


def _sex_counts(cohort_rows: DataFrame) -> DataFrame:
    return cohort_rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("sex") == 1).alias("female"),
        F.count_if(F.col("sex") == 2).alias("male"))


def sex_split(cohort_rows: DataFrame) -> DataFrame:
    """Female, not-female (members minus female), male and unknown counts with
    half-even percentages to 3 decimals."""
    c = cohort_names(cohort_rows).join(_sex_counts(cohort_rows), "cohort", "left").na.fill(
        0, ["members", "female", "male"])
    members = F.col("members").cast("bigint")
    female = F.col("female").cast("bigint")
    not_female = members - female
    return c.select(
        "cohort", members.alias("members"), female.alias("female"),
        not_female.alias("not_female"), F.col("male").cast("bigint").alias("male"),
        (members - female - F.col("male")).cast("bigint").alias("unknown"),
        _pct(female, members, 3).alias("female_pct"),
        _pct(not_female, members, 3).alias("not_female_pct"))


def audience_comparison(cohort_rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per cohort: sizes, sex split, known city and age counts."""
    rows = with_attributes(cohort_rows, as_of)
    agg = rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("sex") == 1).alias("female"),
        F.count_if(F.col("sex") == 2).alias("male"),
        F.count("city_title").alias("with_city"),
        F.count("age").alias("with_age"),
        F.count_distinct("city_title").alias("distinct_cities"))
    c = cohort_names(cohort_rows).join(agg, "cohort", "left").na.fill(
        0, ["members", "female", "male", "with_city", "with_age", "distinct_cities"])
    members = F.col("members").cast("bigint")
    female = F.col("female").cast("bigint")
    male = F.col("male").cast("bigint")
    return c.select(
        "cohort", members.alias("members"), female.alias("female"), male.alias("male"),
        (members - female - male).alias("unknown_sex"),
        (members - female).alias("not_female"),
        _pct(female, members, 3).alias("female_pct"),
        _pct(members - female, members, 3).alias("not_female_pct"),
        F.col("with_city").cast("bigint").alias("with_city"),
        F.col("with_age").cast("bigint").alias("with_age"),
        F.col("distinct_cities").cast("bigint").alias("distinct_cities"))


def sex_distribution(cohort_rows: DataFrame) -> DataFrame:
    """Member count per (cohort, sex label) with a whole-percent share."""
    counts = (with_attributes(cohort_rows).groupBy("cohort", "sex_label")
              .agg(F.count(F.lit(1)).alias("members")))
    total = F.sum("members").over(Window.partitionBy("cohort"))
    return counts.select("cohort", "sex_label", F.col("members").cast("bigint").alias("members"),
                         _pct(F.col("members"), total, 0).cast("double").alias("share_pct"))


def _top_k_then_drop_unknown(counts: DataFrame, key: str, k: int, out_key: str) -> DataFrame:
    """Rank (cohort, key) counts, keep the top k with unknown taking part,
    then drop the unknown group. Ranking runs on the small pre-aggregated
    counts, not on member rows."""
    w = Window.partitionBy("cohort").orderBy(F.desc("members"), F.asc_nulls_first(key))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter((F.col("rank") <= k) & F.col(key).isNotNull())
            .select("cohort", F.col("rank").cast("int").alias("rank"),
                    F.col(key).alias(out_key), F.col("members").cast("bigint").alias("members")))


def top_cities(cohort_rows: DataFrame, k: int = 6) -> DataFrame:
    counts = cohort_rows.groupBy("cohort", "city_title").agg(F.count(F.lit(1)).alias("members"))
    return _top_k_then_drop_unknown(counts, "city_title", k, "city")


def top_ages(cohort_rows: DataFrame, k: int = 6, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    counts = (with_attributes(cohort_rows, as_of).groupBy("cohort", "age")
              .agg(F.count(F.lit(1)).alias("members")))
    return _top_k_then_drop_unknown(counts, "age", k, "age")


def city_share(cohort_rows: DataFrame, k: int = 5) -> DataFrame:
    """The k largest known cities of each cohort plus one ``Other`` row holding
    everyone else (unknown city included), with whole-percent shares."""
    sizes = cohort_sizes(cohort_rows)
    counts = (cohort_rows.filter(F.col("city_title").isNotNull())
              .groupBy("cohort", "city_title").agg(F.count(F.lit(1)).alias("members")))
    w = Window.partitionBy("cohort").orderBy(F.desc("members"), F.asc("city_title"))
    top = (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
           .select("cohort", F.col("city_title").alias("city"), F.lit(False).alias("is_other"),
                   F.col("members").cast("bigint").alias("members")))
    top_total = top.groupBy("cohort").agg(F.sum("members").alias("top_members"))
    other = (sizes.join(top_total, "cohort", "left")
             .select("cohort", F.lit("Other").alias("city"), F.lit(True).alias("is_other"),
                     (F.col("members") - F.coalesce("top_members", F.lit(0))).cast("bigint")
                     .alias("members")))
    rows = top.unionByName(other).join(sizes.withColumnRenamed("members", "size"), "cohort")
    return rows.select("cohort", "city", "is_other", "members",
                       _pct(F.col("members"), F.col("size"), 0).cast("double").alias("share_pct"))


def age_histogram(cohort_rows: DataFrame, bins: int = 25,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Equal-width age histogram per (cohort, sex label), each over its own range.

    Member rows are first reduced to counts per (cohort, sex label, age), a
    table bounded by the number of distinct ages, so the range, binning and
    the fill-in of empty bins all run on a small frame.
    """
    by_age = (with_attributes(cohort_rows, as_of).filter(F.col("age").isNotNull())
              .groupBy("cohort", "sex_label", "age").agg(F.count(F.lit(1)).alias("n")))
    g = Window.partitionBy("cohort", "sex_label")
    ranged = by_age.withColumn("lo", F.min("age").over(g)).withColumn("hi", F.max("age").over(g))
    width = F.col("hi") - F.col("lo")
    idx = F.when(width == 0, F.lit(bins // 2)).otherwise(
        F.least(F.floor((F.col("age") - F.col("lo")) * bins / width), F.lit(bins - 1)))
    counted = (ranged.withColumn("bin", idx.cast("int"))
               .groupBy("cohort", "sex_label", "bin").agg(F.sum("n").alias("members")))
    frames = (ranged.select("cohort", "sex_label", "lo", "hi").distinct()
              .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))))
    lo = F.col("lo").cast("double")
    step = (F.col("hi") - F.col("lo")).cast("double") / bins
    # members whose sex is not given are a group of their own
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("cohort", "sex_label", "bin")]
    return (frames.alias("f").join(counted.alias("c"), same, "left").select("f.*", "c.members")
            .select("cohort", "sex_label", F.col("bin").cast("int").alias("bin"),
                    (lo + F.col("bin") * step).alias("bin_lo"),
                    (lo + (F.col("bin") + 1) * step).alias("bin_hi"),
                    F.coalesce("members", F.lit(0)).cast("bigint").alias("members")))


def member_preview(members: DataFrame, group_id: str, n: int = 5) -> DataFrame:
    """The ``n`` largest ids of one group, rank 1 for the largest (a top-k report)."""
    top = (members.filter(F.col("group_id") == group_id)
           .orderBy(F.desc("id")).limit(n))
    w = Window.orderBy(F.desc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "id", "sex", "bdate", "city_title")
