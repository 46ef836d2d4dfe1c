"""Exact quantiles of a column without gathering its values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quantiles(rows: DataFrame, column: str, at: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 50_000) -> DataFrame:
    """One row with the exact quantiles ``q0``, ``q1`` and so on, interpolated between neighbouring values.

    A first pass over ``rows`` estimates a narrow range around each quantile.
    A second counts the values inside it one by one and those on either side
    as a whole, which gives every value in the range its place in the order.
    A range holds about one in ``accuracy / 4`` of all values, so no task
    sorts more. Nulls are left out; without any value the quantiles are null.
    """
    values = rows.select(F.col(column).cast("double").alias("x")).filter("x is not null")
    margin = 2 / accuracy
    ends = [min(max(q + side, 0.0), 1.0) for q in at for side in (-margin, margin)]
    near = values.agg(F.percentile_approx("x", ends, accuracy).alias("near"))
    ranges = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(float(q)).alias("q"), F.get("near", F.lit(2 * i)).alias("low"),
                                F.get("near", F.lit(2 * i + 1)).alias("high")) for i, q in enumerate(at)))
    side = F.when(F.col("x") < F.col("low"), -1).when(F.col("x") > F.col("high"), 1).otherwise(0)
    counted = values.crossJoin(F.broadcast(near)).select("x", F.inline(ranges)).groupBy(
        "i", "q", side.alias("side"), F.when(side == 0, F.col("x")).alias("inside")).agg(
        F.count("*").alias("n"), F.max("x").alias("last"), F.min("x").alias("first"))

    # Of the values below a range only the last can be asked for, and of those above only the first.
    by_value = Window.partitionBy("i").orderBy("side", "inside")
    placed = counted.select("i", F.when(F.col("side") < 0, F.col("last")).otherwise(F.col("first")).alias("x"),
                            F.sum("n").over(by_value).alias("until"),
                            ((F.sum("n").over(Window.partitionBy("i")) - 1) * F.col("q")).alias("place"))
    below = F.floor("place")
    found = placed.groupBy("i", "place").agg(F.min(F.when(F.col("until") > below, F.col("x"))).alias("lower"),
                                             F.min(F.when(F.col("until") > F.ceil("place"), F.col("x"))).alias("upper"))
    part = F.col("place") - below
    value = F.when(part == 0, F.col("lower")).otherwise(F.col("lower") * (1 - part) + F.col("upper") * part)
    return found.agg(*(F.max(F.when(F.col("i") == i, value)).alias(f"q{i}") for i in range(len(at))))
