"""Requests of the collectors: what was planned, what was stored, and what is still to be fetched."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST = ["source", "target", "page"]


def planned(source: str, plan: DataFrame, target: Column, page: Column) -> DataFrame:
    """Requests that a plan asks for."""
    return plan.select(F.lit(source).alias("source"), target.cast("string").alias("target"), page.cast("bigint").alias("page"),
                       F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(False).alias("usable"))


def stored(source: str, responses: DataFrame, target: Column, page: Column, usable: Column) -> DataFrame:
    """Requests that were made, with whether each response can be used."""
    return responses.select(F.lit(source).alias("source"), target.cast("string").alias("target"), page.cast("bigint").alias("page"),
                            F.col("fetched_at").cast("timestamp_ntz"), F.coalesce(usable, F.lit(False)).alias("usable"))


def due_requests(requests: list[DataFrame]) -> DataFrame:
    """Requests without any usable response, and how many times each was tried.

    Planned and stored ones meet in one aggregation over all sources, so no
    plan is joined with its responses and repeated rows change nothing.
    """
    return reduce(DataFrame.unionByName, requests).groupBy(*REQUEST).agg(
        F.max("usable").alias("done"), F.count_distinct("fetched_at").alias("tries")).filter("not done").drop("done")
