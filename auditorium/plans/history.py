"""Incremental merges: member sightings day by day, friend lists as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import job_dir, materialize
from ..sources import friends as fsrc
from ..sources import members as msrc
from ..sources.json_body import is_object
from ..tables import read_table, spread
from .audience import MEMBER_ITEMS_SQL
from .standing import StandingTable

MEMBER_STATE = T.StructType([
    T.StructField("group_id", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("first_seen", T.TimestampNTZType()), T.StructField("last_seen", T.TimestampNTZType()),
    T.StructField("sex", T.IntegerType()), T.StructField("bdate", T.StringType()),
    T.StructField("city_title", T.StringType()),
    T.StructField("best", T.StructType([
        T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("page_offset", T.LongType()),
        T.StructField("pos", T.IntegerType())])),
])
MEMBER_COLUMNS = ["group_id", "id", "first_seen", "last_seen", "sex", "bdate", "city_title", "batches_seen"]


def _batches(rows: DataFrame, period) -> dict[str, object]:
    """Collection periods in order, by a key that also holds how many rows a period has.

    Rows that arrive late give their period a new key, so it is merged again.
    """
    counts = rows.groupBy(period.alias("p")).count().orderBy("p").collect()
    return {f"{r['p']}_{r['count']}": r["p"] for r in counts}


def _fetched_between(first: dt.date, end: dt.date) -> Column:
    """Rows fetched from the first day until before the last one; the Parquet scan skips others."""
    def midnight(day: dt.date) -> Column:
        # from text, so the bound does not depend on any time zone setting
        return F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    return (F.col("fetched_at") >= midnight(first)) & (F.col("fetched_at") < midnight(end))


def _days_filter(days: list[dt.date]) -> Column:
    """Rows fetched on one of ``days``."""
    return _fetched_between(min(days), max(days) + dt.timedelta(days=1)) & F.to_date("fetched_at").isin(*days)


def member_batch(pages: DataFrame, days: list[dt.date]) -> DataFrame:
    """Memberships listed by the valid pages of the given days, in the state
    layout: one row per membership and day."""
    items = msrc.member_items(pages.filter(_days_filter(days))).filter(F.col("id").isNotNull())
    order = F.struct("fetched_at", "page_offset", F.col("pos").cast("int").alias("pos"))
    return items.groupBy("group_id", "id", F.to_date("fetched_at").alias("day")).agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.max_by(F.struct("sex", "bdate", msrc.clean_city(F.col("city_title")).alias("city_title")),
                 order).alias("attrs"),
        F.max(order).alias("best")).select(
        "group_id", "id", "day", "first_seen", "last_seen", "attrs.sex", "attrs.bdate", "attrs.city_title", "best")


def merge_members(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the sightings on (group_id, id, day).

    Times combine by min and max and attributes follow the latest sighting,
    so a day can be merged again; no membership is ever deleted.
    """
    both = state.select(*MEMBER_STATE.fieldNames()).unionByName(batch)
    return both.groupBy("group_id", "id", "day").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.max_by(F.struct("sex", "bdate", "city_title"), "best").alias("attrs"),
        F.max("best").alias("best")).select(
        "group_id", "id", "day", "first_seen", "last_seen", "attrs.sex", "attrs.bdate", "attrs.city_title", "best")


def memberships(state: DataFrame) -> DataFrame:
    """One row per membership from its daily sightings."""
    return state.groupBy("group_id", "id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.max_by(F.struct("sex", "bdate", "city_title"), "best").alias("attrs"),
        F.count("*").cast("int").alias("batches_seen")).select(
        "group_id", "id", "first_seen", "last_seen", "attrs.*", "batches_seen")


def merge_member_days(spark: SparkSession, pages: DataFrame, root: str,
                      days_per_commit: int = 31) -> DataFrame:
    """Merge every day that is new or got more pages, in date order, and return the table.

    Days are upserted in date order, up to ``days_per_commit`` of them per
    written version; every day is logged on its own, so a stopped run resumes
    at the first day not logged. Only buckets with members of these days are
    read and written.
    ``days_per_commit=1`` writes one version per day.
    """
    table = StandingTable(spark, root, "id")
    pending = [(key, day) for key, day in _batches(pages, F.to_date("fetched_at")).items() if key not in table.merged]
    for i in range(0, len(pending), days_per_commit):
        keys, days = zip(*pending[i:i + days_per_commit], strict=True)
        batch = materialize(member_batch(pages, list(days)), "member-batch")
        touched = table.touched(batch)
        table.commit(list(keys), touched, {"members": merge_members(table.read("members", MEMBER_STATE, touched), batch)})
    return memberships(table.read("members", MEMBER_STATE)).select(*MEMBER_COLUMNS)


def member_snapshot_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or job_dir(spark, "member_snapshot", tables_dir)
    return merge_member_days(spark, spread(read_table(spark, tables_dir, "member_pages")), root)


def departures(members: DataFrame, recrawls: DataFrame) -> DataFrame:
    """Memberships missing from a fetch of their group although the fetch before it lists them.

    ``members`` is the first fetch. A later fetch counts only if each of its
    pages was read at least once, since a lost page is not a departure.
    """
    items = F.when(is_object(F.col("body")), F.from_json("body", "items array<bigint>")["items"])
    pages = recrawls.select("group_id", "crawl_no", "page_offset", "fetched_at", items.alias("items"))
    fetches = (pages.groupBy("group_id", "crawl_no", "page_offset").agg(F.max(F.col("items").isNotNull()).alias("read"))
               .groupBy("group_id", "crawl_no").agg(F.min("read").alias("complete")).filter("complete")
               .select("group_id", "crawl_no", F.row_number().over(
                   Window.partitionBy("group_id").orderBy("crawl_no")).alias("fetch")))
    later = (pages.join(fetches, ["group_id", "crawl_no"]).select("group_id", "fetch", "fetched_at", F.explode("items").alias("id"))
             .groupBy("group_id", "id", "fetch").agg(F.max("fetched_at").alias("last_seen")))
    seen = members.select("group_id", "id", F.lit(0).alias("fetch"), "last_seen").unionByName(later)
    following = F.lead("fetch").over(Window.partitionBy("group_id", "id").orderBy("fetch"))
    gone = (seen.withColumn("next", following).filter("next is null or next > fetch + 1")
            .select("group_id", "id", (F.col("fetch") + 1).alias("fetch"), "last_seen", F.col("next").isNotNull().alias("returned")))
    return gone.join(fetches, ["group_id", "fetch"]).select(
        "group_id", "id", F.col("crawl_no").cast("int").alias("gone_in"), "last_seen", "returned")


def member_churn(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Departures between successive fetches, starting from the standing members table."""
    return departures(member_snapshot_merge(spark, tables_dir, out_dir), read_table(spark, tables_dir, "member_recrawls"))


LIST_STATE = T.StructType([T.StructField("user_id", T.LongType()),
                           T.StructField("fetched_at", T.TimestampNTZType()),
                           T.StructField("request_id", T.LongType())])
LINK_STATE = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("friend_id", T.LongType()),
                           T.StructField("list_fetched_at", T.TimestampNTZType())])


def merge_friend_lists(lists: DataFrame | None, links: DataFrame | None,
                       batch_lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of readable lists: a user's newer list (by fetched_at,
    then request_id) replaces all of that user's links; an older or equal
    list, or a user absent from the batch, keeps the standing links."""
    incoming = batch_lists.select("user_id", "fetched_at", "request_id", F.lit(True).alias("incoming"))
    if lists is None:
        candidates = incoming
    else:
        candidates = lists.select("user_id", "fetched_at", "request_id",
                                  F.lit(False).alias("incoming")).unionByName(incoming)
    order = F.struct("fetched_at", "request_id", (~F.col("incoming")).alias("standing_first"))
    chosen = candidates.groupBy("user_id").agg(F.max_by(F.struct("fetched_at", "request_id", "incoming"),
                                                        order).alias("c")).select("user_id", "c.*")
    replaced = chosen.filter("incoming").select("user_id")
    new_links = (fsrc.friend_links(batch_lists.join(replaced, "user_id", "left_semi"))
                 .select("user_id", "friend_id", F.col("fetched_at").alias("list_fetched_at")))
    if links is not None:
        new_links = links.join(replaced, "user_id", "left_anti").unionByName(new_links)
    return chosen.select("user_id", "fetched_at", "request_id"), new_links


def merge_friend_months(spark: SparkSession, responses: DataFrame, root: str, months_per_commit: int = 12) -> DataFrame:
    """Apply the responses of every month that is new or got more of them; errors never delete links.

    A user's newest list counts in whatever order lists are applied. So late
    months leave newer lists as they are, and a backlog takes up to
    ``months_per_commit`` months at once.
    """
    table = StandingTable(spark, root, "user_id")
    month_of = F.trunc("fetched_at", "month")
    pending = [(key, month) for key, month in _batches(responses, month_of).items() if key not in table.merged]
    for i in range(0, len(pending), months_per_commit):
        keys, months = zip(*pending[i:i + months_per_commit], strict=True)
        after = (max(months) + dt.timedelta(days=31)).replace(day=1)
        rows = responses.filter(_fetched_between(min(months), after) & month_of.isin(*months))
        batch = materialize(fsrc.latest_lists(rows), "friend-lists")
        touched = table.touched(batch)
        lists, links = merge_friend_lists(table.read("lists", LIST_STATE, touched), table.read("links", LINK_STATE, touched), batch)
        table.commit(list(keys), touched, {"lists": lists, "links": links})
    return table.read("links", LINK_STATE).select("user_id", "friend_id", "list_fetched_at")


def friend_links_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or job_dir(spark, "friend_links", tables_dir)
    return merge_friend_months(spark, spread(read_table(spark, tables_dir, "friend_responses")), root)


# DuckDB statement for the final standing members table.
MEMBER_SNAPSHOT_SQL = f"""
WITH items AS (SELECT * FROM ({MEMBER_ITEMS_SQL}) WHERE id IS NOT NULL),
spans AS (SELECT group_id, id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
                 CAST(count(DISTINCT CAST(fetched_at AS DATE)) AS INTEGER) AS batches_seen
          FROM items GROUP BY group_id, id),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, id
                                                        ORDER BY fetched_at DESC, page_offset DESC, pos DESC) AS rn
                          FROM items) WHERE rn = 1)
SELECT s.group_id, s.id, s.first_seen, s.last_seen, l.sex, l.bdate, nullif(l.city_title, '') AS city_title,
       s.batches_seen
FROM spans s JOIN latest l USING (group_id, id)
"""
