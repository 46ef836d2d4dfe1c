"""What friends have in common: suggestions, likely cities and people to invite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

PIECE_SIZE = 1000
SHARES = 16


def both_ways(links: DataFrame) -> DataFrame:
    """Every link from either end, as (id, friend_id); links to oneself are left out."""
    ends = F.array(F.struct(F.col("user_id").alias("id"), "friend_id"),
                   F.struct(F.col("friend_id").alias("id"), F.col("user_id").alias("friend_id")))
    return links.filter("user_id != friend_id").select(F.inline(ends))


def neighbour_pieces(edges: DataFrame, piece_size: int = PIECE_SIZE) -> DataFrame:
    """The neighbours of every node of ``edges`` (src, dst) as rows (id, pieces, piece, others).

    A node with more than ``piece_size`` neighbours has them dealt over
    several rows by hash, so none holds many more than that.
    """
    ends = both_ways(edges.toDF("user_id", "friend_id")).toDF("id", "other")
    hubs = ends.groupBy("id").count().filter(F.col("count") > piece_size).select(
        "id", F.ceil(F.col("count") / piece_size).alias("pieces"))
    dealt = ends.join(hubs, "id", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    return dealt.groupBy("id", "pieces", F.pmod(F.xxhash64("other"), "pieces").alias("piece")).agg(
        F.collect_list("other").alias("others"))


def common_neighbours(edges: DataFrame, piece_size: int = PIECE_SIZE) -> DataFrame:
    """Pairs of nodes that aren't linked but share neighbours: a, b (a < b), common.

    ``edges`` (src, dst) holds each undirected edge once. Every node makes
    pairs of its neighbours. Those of a hub are made piece by piece, each two
    pieces in a row of their own, so that many tasks share them. The edges
    join the same aggregation to mark the pairs that are linked already. Edges
    and pieces are written once, as several steps read them.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    pieces = materialize(neighbour_pieces(edges, piece_size), "neighbour-pieces")
    within = pieces.select(F.explode("others").alias("a"), "others").select("a", F.explode("others").alias("b")).filter("a < b")
    split = pieces.filter("pieces > 1")
    left = split.filter("piece < pieces - 1").select("id", F.col("piece").alias("i"), F.explode(
        F.sequence(F.col("piece") + 1, F.col("pieces") - 1)).alias("j"), F.col("others").alias("some"))
    right = split.filter("piece > 0").select("id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("piece") - 1)).alias("i"),
                                             F.col("piece").alias("j"), "others")
    across = left.join(right, ["id", "i", "j"]).select(F.explode("some").alias("x"), "others").select(
        "x", F.explode("others").alias("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    linked = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), F.lit(0).alias("n"))
    pairs = within.unionByName(across).withColumn("n", F.lit(1)).unionByName(linked)
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("common"), F.min("n").alias("least")).filter("least > 0").drop("least")


def ranked(rows: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each key with their ``rank``; tasks drop what can't be among them before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", place.cast("int")).filter(F.col("rank") <= k)


def friend_suggestions(edges: DataFrame, k: int = 10, piece_size: int = PIECE_SIZE) -> DataFrame:
    """For every node the ``k`` others it shares most neighbours with but isn't linked to (ties: smaller id)."""
    shared = common_neighbours(edges, piece_size)
    both = shared.select(F.col("a").alias("id"), F.col("b").alias("suggested_id"), "common").unionByName(
        shared.select(F.col("b").alias("id"), F.col("a").alias("suggested_id"), "common"))
    return ranked(both, ["id"], [F.desc("common"), F.asc("suggested_id")], k).select("id", "rank", "suggested_id", "common")


def city_guesses(members: DataFrame, links: DataFrame) -> DataFrame:
    """The city that most friends give, for every member of ``members`` (id, city) without one.

    Friends are linked either way and count once. Links are narrowed to those
    between a member without and one with a city before they are compared.
    """
    unknown, known = members.filter("city is null").select("id"), members.filter("city is not null")
    friends = both_ways(links).join(unknown, "id", "left_semi").join(
        known.select(F.col("id").alias("friend_id"), "city"), "friend_id").groupBy("id", "friend_id").agg(F.first("city").alias("city"))
    votes = friends.groupBy("id", "city").agg(F.count("*").alias("votes"))
    best = votes.groupBy("id").agg(F.min(F.struct((-F.col("votes")).alias("less"), "city")).alias("best"),
                                   F.sum("votes").alias("friends_with_city"))
    given = F.coalesce(-F.col("best.less"), F.lit(0))
    return unknown.join(best, "id", "left").select(
        "id", F.col("best.city").alias("city_guess"), given.alias("votes"),
        F.coalesce("friends_with_city", F.lit(0)).alias("friends_with_city"), (given / F.col("friends_with_city")).alias("share"))


def invite_candidates(memberships: DataFrame, links: DataFrame, gone: DataFrame, k: int = 100, parts: int = 16) -> DataFrame:
    """Each group's ``k`` outsiders with the most friends among its members (ties: smaller id).

    ``memberships`` holds distinct (group_id, id); accounts in ``gone`` (id)
    are never proposed. Links are dealt over ``parts`` tasks before they are
    compared and again before they are counted, so a task's memory depends on
    that number. The friends of one person in a group are counted by up to
    ``SHARES`` tasks, and memberships join the counts, so no group meets in one task.
    """
    friends = both_ways(links).repartition(parts, "id", "friend_id").distinct()
    share = F.pmod(F.xxhash64("id"), F.lit(SHARES))
    counted = (friends.join(memberships, "id").select("group_id", F.col("friend_id").alias("id"), share.alias("share"))
               .repartition(parts, "group_id", "id", "share").groupBy("group_id", "id", "share").agg(F.count("*").alias("friends")))
    inside = memberships.select("group_id", "id", F.lit(None).cast("bigint").alias("friends"))
    outsiders = counted.drop("share").unionByName(inside).repartition(parts, "group_id", "id").groupBy("group_id", "id").agg(
        F.sum("friends").alias("friends"), F.bool_and(F.col("friends").isNotNull()).alias("outside")).filter("outside").drop("outside")
    first = ranked(outsiders.join(gone, "id", "left_anti"), ["group_id"], [F.desc("friends"), F.asc("id")], k)
    joined = memberships.groupBy("id").agg(F.count("*").alias("other_groups"))
    return first.join(joined, "id", "left").select(
        "group_id", "rank", "id", "friends", F.coalesce("other_groups", F.lit(0)).alias("other_groups"))
