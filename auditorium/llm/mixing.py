"""Choosing documents so that a training mix meets target weights.

Weights are set on a tree, for instance of domains, languages and sources. A
token budget runs down it: a node whose documents, repeated as often as
allowed, can't fill its share leaves the rest to its siblings, and only what
all siblings together lack goes to the siblings of their parent. Each leaf
then reads its documents in seeded order, epoch after epoch, until its budget
is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditorium.session import shared_dir

_SLICES = 1024  # parts of an epoch; only the one in which the budget ends is sorted


def _fill(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget over its children (parent, node, weight, capacity, budget).

    The water level is the budget a unit of weight gets. Taking children in
    the order in which they fill up, it is the largest level that any of them
    would see if all before it were full.
    """
    order = Window.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = nodes.withColumn("level", level)
    return levels.withColumn("level", F.max("level").over(Window.partitionBy("parent"))).select(
        "node", F.least("capacity", F.col("level") * F.col("weight")).alias("budget"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float], budget: float) -> DataFrame:
    """Budget of each leaf (the ``levels``, capacity) of the tree.

    ``weights`` names nodes by their values from the root, joined by ``/``; a
    node without a weight has 1, and one of weight 0 gets nothing.
    """
    def path(depth: int) -> Column:
        return F.to_json(F.array(*(F.col(c).cast("string") for c in levels[:depth])))

    def weight(depth: int) -> Column:
        name = F.concat_ws("/", *levels[:depth])
        chosen = F.lit(1.0)
        for key, value in weights.items():
            chosen = F.when(name == key, F.lit(float(value))).otherwise(chosen)
        return chosen

    found = leaves.select("*", *(path(d).alias(f"path{d}") for d in range(len(levels) + 1)),
                          *(weight(d).alias(f"weight{d}") for d in range(1, len(levels) + 1)))
    for d in range(1, len(levels) + 1):
        found = found.filter(F.col(f"weight{d}") > 0)
    budgets = found.select(F.col("path0").alias("parent"), F.lit(float(budget)).alias("budget")).distinct()
    for d in range(1, len(levels) + 1):
        nodes = found.groupBy(F.col(f"path{d - 1}").alias("parent"), F.col(f"path{d}").alias("node"),
                              F.col(f"weight{d}").alias("weight")).agg(F.sum("capacity").alias("capacity"))
        budgets = _fill(nodes.join(budgets, "parent")).withColumnRenamed("node", "parent")
    return budgets.withColumnRenamed("parent", "leaf")


def mix_sources(docs: DataFrame, *, levels: list[str], weights: dict[str, float], budget: int | None = None,
                max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Choose documents of ``docs`` (doc_id, n_tokens and the columns ``levels``) for a token budget.

    Returns one row per chosen document: doc_id, the levels, n_tokens and
    ``copies``, the number of epochs that read it. A leaf's last epoch ends
    before the document that would exceed its budget. Without ``budget`` the
    mix is as large as the input.

    Rows that share a doc_id count as one document. A null level is a branch
    of its own, null token counts are 0, and documents without tokens are read
    in each full epoch. An empty table gives no rows; other columns are left out.
    """
    shared_dir(docs.sparkSession)  # checkpoints need it
    leaf = F.to_json(F.array(*(F.col(c).cast("string") for c in levels)))
    narrow = docs.select("doc_id", *levels, F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")
                         ).dropDuplicates(["doc_id"]).withColumn("leaf", leaf).checkpoint()
    leaves = narrow.groupBy("leaf", *levels).agg(F.sum("n_tokens").alias("held")).withColumn(
        "capacity", F.col("held") * max_epochs)
    if budget is None:
        budget = narrow.agg(F.sum("n_tokens")).first()[0] or 0
    given = leaf_budgets(leaves, levels, weights, budget).join(leaves.select("leaf", "held"), "leaf").select(
        "leaf", F.floor(F.coalesce(F.try_divide("budget", "held"), F.lit(0)) + 1e-9).alias("full"), "budget", "held")
    given = given.select("leaf", "full", (F.col("budget") - F.col("full") * F.col("held")).alias("rest")).checkpoint()
    drawn = narrow.join(given, "leaf").withColumn("draw", F.xxhash64(F.lit(seed), "full", "doc_id")).withColumn(
        "slice", F.shiftright("draw", 64 - (_SLICES - 1).bit_length()))
    through = Window.partitionBy("leaf").orderBy("slice")
    slices = drawn.groupBy("leaf", "slice").agg(F.sum("n_tokens").alias("size")).select(
        "leaf", "slice", F.sum("size").over(through).alias("to"), (F.sum("size").over(through) - F.col("size")).alias("from"))
    placed = drawn.join(slices, ["leaf", "slice"])
    inside = Window.partitionBy("leaf", "slice").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = placed.filter((F.col("from") <= F.col("rest")) & (F.col("to") > F.col("rest"))).withColumn(
        "taken", F.col("from") + F.sum("n_tokens").over(inside) <= F.col("rest"))
    whole = placed.filter((F.col("from") > F.col("rest")) | (F.col("to") <= F.col("rest"))).withColumn(
        "taken", F.col("to") <= F.col("rest"))
    return whole.unionByName(cut).select(
        "doc_id", *levels, "n_tokens", (F.col("full") + F.when(F.col("taken") & (F.col("rest") > 0), 1).otherwise(0))
        .cast("int").alias("copies")).filter("copies > 0")
