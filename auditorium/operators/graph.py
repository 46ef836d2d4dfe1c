"""Friendship graph of a member cohort, and whole-graph statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def cohort_links(links: DataFrame, cohort_ids: DataFrame) -> DataFrame:
    """Links with both ends in the cohort (an induced subgraph), direction kept.

    Two semi-joins; a popular friend id is a skewed key on the second one,
    which adaptive execution splits.
    """
    ids = cohort_ids.select(F.col("id"))
    return (links.join(ids.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
            .join(ids.withColumnRenamed("id", "friend_id"), "friend_id", "left_semi")
            .select("user_id", "friend_id"))


def undirected_edges(links: DataFrame) -> DataFrame:
    """One row per unordered pair, ``src <= dst``; ``mutual`` when both
    directions were listed (always for a self-link). Links must be distinct."""
    src = F.least("user_id", "friend_id")
    dst = F.greatest("user_id", "friend_id")
    return (links.groupBy(src.alias("src"), dst.alias("dst"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("src", "dst", ((F.col("n") >= 2) | (F.col("src") == F.col("dst"))).alias("mutual")))


def _edge_ends(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as (id, other)."""
    return (edges.select(F.col("src").alias("id"), F.col("dst").alias("other"))
            .unionByName(edges.select(F.col("dst").alias("id"), F.col("src").alias("other"))))


def isolated_members(cohort_ids: DataFrame, edges: DataFrame, readable_users: DataFrame) -> DataFrame:
    """Cohort ids with no edge to a different id, and whether their own list was readable."""
    linked = _edge_ends(edges.filter(F.col("src") != F.col("dst"))).select("id")
    readable = readable_users.select(F.col("user_id").alias("id"), F.lit(True).alias("readable"))
    return (cohort_ids.select("id").join(linked, "id", "left_anti")
            .join(readable, "id", "left")
            .select("id", F.coalesce("readable", F.lit(False)).alias("readable")))


def graph_nodes(cohort_ids: DataFrame, links: DataFrame, readable_users: DataFrame) -> DataFrame:
    """Cohort members with a readable list plus every id named in a kept link."""
    readable = (readable_users.select(F.col("user_id").alias("id"))
                .join(cohort_ids.select("id"), "id", "left_semi")
                .select("id", F.lit(True).alias("readable"), F.lit(False).alias("named")))
    named = (links.select(F.col("user_id").alias("id"))
             .unionByName(links.select(F.col("friend_id").alias("id")))
             .select("id", F.lit(False).alias("readable"), F.lit(True).alias("named")))
    return (readable.unionByName(named).groupBy("id")
            .agg(F.max("readable").alias("readable"), F.max("named").alias("named")))


def graph_adjacency(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Ascending distinct neighbours and degree of every node; 0 and [] when isolated."""
    adj = (_edge_ends(edges).groupBy("id")
           .agg(F.array_sort(F.collect_set("other")).alias("neighbours")))
    out = nodes.select("id").join(adj, "id", "left")
    neighbours = F.coalesce("neighbours", F.array().cast("array<bigint>"))
    return out.select("id", neighbours.alias("neighbours"),
                      F.size(neighbours).cast("int").alias("degree"))


def node_labels(adjacency: DataFrame) -> DataFrame:
    """Hover label: the id, ' Neighbors:<br>', then the neighbours joined by '<br>'."""
    label = F.concat(F.col("id").cast("string"), F.lit(" Neighbors:<br>"),
                     F.array_join(F.transform("neighbours", lambda x: x.cast("string")), "<br>"))
    return adjacency.select("id", label.alias("label"), F.col("degree").alias("value"))


def link_reciprocity(links: DataFrame, readable_users: DataFrame) -> DataFrame:
    """Classify every unordered pair listed at least one way: mutual, one-way
    where the silent side's list is readable, or one-way where it is not."""
    pairs = (links.filter(F.col("user_id") != F.col("friend_id"))
             .groupBy(F.least("user_id", "friend_id").alias("a"),
                      F.greatest("user_id", "friend_id").alias("b"))
             .agg(F.count(F.lit(1)).alias("n"), F.first("user_id").alias("lister")))
    one_way = pairs.filter(F.col("n") == 1).withColumn(
        "silent", F.when(F.col("lister") == F.col("a"), F.col("b")).otherwise(F.col("a")))
    readable = readable_users.select(F.col("user_id").alias("silent"), F.lit(True).alias("silent_readable"))
    one_way_kind = (one_way.join(readable, "silent", "left")
                    .select(F.when(F.col("silent_readable"), "one_way_readable")
                            .otherwise("one_way_unreadable").alias("kind")))
    mutual = pairs.filter(F.col("n") >= 2).select(F.lit("mutual").alias("kind"))
    return (mutual.unionByName(one_way_kind).groupBy("kind")
            .agg(F.count(F.lit(1)).cast("bigint").alias("pairs")))


def listed_by_top(links: DataFrame, k: int = 20) -> DataFrame:
    """The k ids named in the most lists (ties: smaller id); a top-k report.

    Counting runs as a partial aggregate, so a very popular id is combined
    map-side before its single reducer sees it.
    """
    counts = (links.filter(F.col("user_id") != F.col("friend_id"))
              .groupBy(F.col("friend_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("listed_by")))
    top = counts.orderBy(F.desc("listed_by"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("listed_by"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id",
                      F.col("listed_by").cast("bigint"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest id and size of the connected component of every node: id, component_id, size.

    Each round points every node to the neighbour that comes first in a new
    random order, and on to where that one points. It goes on with the nodes
    pointed to, at most half of those before, whatever the shape of the graph.
    Smallest ids and sizes are added up on the way, and at the end
    each node takes them from the one it pointed to. Components are thus put
    together from many small groups, and no step joins a whole one by its id.
    Each round is written once, so a lost executor repeats no earlier one.
    """
    links = materialize(edges.filter("src != dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "links")
    groups = nodes.select("id", F.col("id").alias("least"), F.lit(1).cast("bigint").alias("size"))
    rounds = []
    while not links.isEmpty():
        def order(node: str, number: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(F.lit(number), node), node)

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
        back = first.join(first.toDF("b", "c"), "b")
        # Two nodes that point to each other are where pointers end; the earlier one stays.
        stays = (F.col("a") == F.col("c")) & (order("a") < order("b"))
        to = back.select("a", F.when(stays, F.col("a")).otherwise(F.col("b")).alias("b"))
        further = to.toDF("id", "via").join(to.toDF("via", "to"), "via").select("id", "to")
        pointed = materialize(groups.join(further, "id", "left"), "pointed-groups")
        rounds.append(pointed)
        groups = pointed.filter("to is not null").groupBy(F.col("to").alias("id")).agg(
            F.min("least").alias("least"), F.sum("size").alias("size"))
        ends = pointed.filter("to is not null").select("id", "to")
        moved = links.join(ends.toDF("a", "x"), "a").join(ends.toDF("b", "y"), "b")
        links = materialize(moved.filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
                            "links")
    while rounds:
        pointed = rounds.pop()
        groups = pointed.filter("to is null").drop("to").unionByName(
            pointed.filter("to is not null").select("id", "to").join(groups.withColumnRenamed("id", "to"), "to").drop("to"))
    return groups.select("id", F.col("least").alias("component_id"), "size")
