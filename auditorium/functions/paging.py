"""Expanding declared item totals into page requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = ("ceil", "floor_plus_one")


def page_count(total: Column, page_size: int, rule: str = "ceil") -> Column:
    """Pages needed for ``total`` items.

    ``ceil`` asks for exactly enough pages. ``floor_plus_one`` follows the
    original collectors, which ask for ``total div size + 1`` pages and so
    request one empty page at exact multiples (and one page for 0 items).
    """
    if rule == "ceil":
        return F.ceil(total / F.lit(page_size)).cast("int")
    if rule == "floor_plus_one":
        return (F.floor(total / F.lit(page_size)) + 1).cast("int")
    raise ValueError(f"rule must be one of {RULES}")


def expand_pages(df: DataFrame, pages: Column, page_size: int, first: int = 0,
                 index_name: str = "page_index") -> DataFrame:
    """One row per page; rows needing no page give nothing.

    ``sequence(a, a - 1)`` counts down rather than being empty, so zero-page
    rows are filtered first.
    """
    n = pages.cast("int")
    return (df.filter(n > 0)
            .withColumn(index_name, F.explode(F.sequence(F.lit(first), n + (first - 1))))
            .withColumn("request_offset", ((F.col(index_name) - first) * page_size).cast("bigint"))
            .withColumn("page_size", F.lit(page_size)))
