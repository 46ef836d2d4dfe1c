"""Groups of linked documents, found without gathering any group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditorium.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """Group of every node in ``links`` (a, b): node, component.

    Each round points every node to the neighbour, or itself, that comes first
    in a random order, and goes on with the links between the nodes pointed
    to. A new order each round keeps the number of rounds logarithmic also for
    long chains. The component is the smallest node of the group. Nulls and
    links of a node to itself are left out.
    """
    links = materialize(links.filter("a != b").select("a", "b").distinct(), "links")
    maps = []
    while not links.isEmpty():
        order = F.xxhash64(F.lit(len(maps)), "b")
        both = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
        first = materialize(both.groupBy("a").agg(F.min(F.struct(order, "b"))["b"].alias("to")), "first-neighbours")
        maps.append(first)
        moved = links.join(first.select("a", F.col("to").alias("x")), "a").select("b", "x").join(
            first.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
        links = materialize(moved.filter("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not maps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = maps.pop()
    while maps:
        found = maps.pop().join(found.select(F.col("a").alias("to"), F.col("to").alias("root")), "to", "left").select(
            "a", F.coalesce("root", "to").alias("to"))
    found = materialize(found, "group-roots")
    least = found.groupBy("to").agg(F.min("a").alias("component"))
    return found.join(least, "to").select(F.col("a").alias("node"), "component")
