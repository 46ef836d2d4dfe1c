"""Friend-list responses: readable lists, directed links and lookup status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .json_body import is_object
from .schemas import FRIEND_LIST, SERVICE_ERROR

FRIEND_LIMIT = 10000
WHOLE_LIST = 2**31 - 1
PRIVATE_CODE = 30
DELETED_CODE = 18


def parse_friend_responses(responses: DataFrame) -> DataFrame:
    """Attach ``items``, ``declared``, ``error_code`` and a ``readable`` flag.

    A response is readable when it carries no error and its body is one
    complete JSON object with an ``items`` array. Parsing happens before any
    shuffle, so only the id arrays travel, not the raw text.
    """
    body = F.from_json("body", FRIEND_LIST)
    err = F.from_json("error", SERVICE_ERROR)
    readable = F.col("error").isNull() & is_object(F.col("body")) & body.items.isNotNull()
    return responses.select(
        "request_id", "user_id", "fetched_at",
        F.when(readable, body.items).alias("items"),
        F.when(readable, body["count"]).alias("declared"),
        err.error_code.alias("error_code"),
        F.coalesce(readable, F.lit(False)).alias("readable"))


def latest_lists(responses: DataFrame) -> DataFrame:
    """Each user's latest readable list (ties: larger request_id).

    Partitioned by user: a user has only a handful of responses, so no
    window partition grows with the data. Users whose list is readable but
    empty are kept; they are readable with no links.
    """
    parsed = parse_friend_responses(responses).filter("readable")
    w = Window.partitionBy("user_id").orderBy(F.desc("fetched_at"), F.desc("request_id"))
    return (parsed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("user_id", "request_id", "fetched_at", "items", "declared"))


def friend_links(lists: DataFrame, limit: int = FRIEND_LIMIT) -> DataFrame:
    """Directed links from the first ``limit`` items of each list, one row per
    distinct (user_id, friend_id); a listed own id gives a self-link.

    Duplicates are removed inside each list with ``array_distinct``, so the
    links need no further shuffle.
    """
    ids = F.array_distinct(F.slice("items", 1, limit))
    return (lists.select("user_id", "fetched_at", F.explode(ids).alias("friend_id"))
            .filter(F.col("friend_id").isNotNull()))


def friend_scan(responses: DataFrame, limit: int = FRIEND_LIMIT) -> DataFrame:
    return friend_links(latest_lists(responses), limit).select("user_id", "friend_id")


def lookup_status(responses: DataFrame) -> DataFrame:
    """One row per looked-up user: readable, private, deleted or failed, with
    list statistics for readable users. A failed lookup never stops the job."""
    parsed = parse_friend_responses(responses)
    order = F.when(F.col("readable"), F.struct("fetched_at", "request_id"))
    per_user = parsed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max("readable").alias("any_readable"),
        F.max(F.col("error_code") == PRIVATE_CODE).alias("any_private"),
        F.max(F.col("error_code") == DELETED_CODE).alias("any_deleted"),
        F.max_by(F.struct("items", "declared"), order).alias("list"))
    status = (F.when(F.col("any_readable"), "readable")
              .when(F.coalesce("any_private", F.lit(False)), "private")
              .when(F.coalesce("any_deleted", F.lit(False)), "deleted")
              .otherwise("failed"))
    items = F.col("list.items")
    others = F.size(F.array_distinct(F.filter(items, lambda x: x.isNotNull() & (x != F.col("user_id")))))
    readable = F.col("any_readable")
    return per_user.select(
        "user_id", status.alias("status"),
        F.when(readable, others).cast("bigint").alias("friends"),
        F.when(readable, F.col("list.declared")).cast("bigint").alias("declared"),
        F.when(readable, F.col("list.declared") > F.size(items)).alias("truncated"),
        F.col("responses").cast("bigint").alias("responses"))
