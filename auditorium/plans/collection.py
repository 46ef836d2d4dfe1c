"""State of the whole collection: what the collectors still have to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import requests as rq
from ..operators import reviews as rv
from ..sources.friends import DELETED_CODE, PRIVATE_CODE, parse_friend_responses
from ..sources.members import parse_member_pages
from ..sources.photos import parse_photo_pages
from ..tables import read_table, spread
from .audience import MEMBER_PAGE_PLAN_SQL, member_page_plan, member_pages
from .friends import COHORT_IDS_SQL, RESPONSES_SQL, cohort_ids, responses
from .media import PHOTO_PAGE_PLAN_SQL, photo_page_plan
from .reviews import films, parse_pages


def member_requests(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Pages of group listings; a usable one lists items."""
    pages = parse_member_pages(member_pages(spark, tables_dir))
    return [rq.planned("members", member_page_plan(spark, tables_dir), F.col("group_id"), F.col("request_offset")),
            rq.stored("members", pages, F.col("group_id"), F.col("page_offset"), F.col("valid"))]


def friend_requests(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Friend lists of the people in both compared groups; asking again opens no private or deleted profile."""
    answers = parse_friend_responses(responses(spark, tables_dir))
    settled = F.col("readable") | F.coalesce(F.col("error_code").isin(PRIVATE_CODE, DELETED_CODE), F.lit(False))
    return [rq.planned("friends", cohort_ids(spark, tables_dir), F.col("id"), F.lit(0)),
            rq.stored("friends", answers, F.col("user_id"), F.lit(0), settled)]


def photo_requests(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Pages of album listings; a usable one lists items, none at all included."""
    album = F.concat_ws("_", "owner_id", "album_id")
    pages = parse_photo_pages(spread(read_table(spark, tables_dir, "photo_pages")))
    return [rq.planned("photos", photo_page_plan(spark, tables_dir), album, F.col("request_offset")),
            rq.stored("photos", pages, album, F.col("page_offset"), F.col("valid"))]


def review_requests(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Pages of review lists; a usable one holds a review."""
    pages = parse_pages(spark, tables_dir)
    plan = rv.review_page_plan(rv.latest_totals(pages), films(spark, tables_dir))
    return [rq.planned("reviews", plan, F.col("film_id"), F.col("page_no")),
            rq.stored("reviews", pages, F.col("film_id"), F.col("page_no"), F.size("blocks") > 0)]


def collection_refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request to make or repeat before members, friend lists, photos and reviews are complete."""
    sources = [member_requests, friend_requests, photo_requests, review_requests]
    return rq.due_requests([rows for source in sources for rows in source(spark, tables_dir)])


# DuckDB statement for all sources but reviews, whose pages take an HTML parser to read.
REFETCH_WITHOUT_REVIEWS_SQL = f"""
WITH requests AS (
  SELECT 'members' AS source, group_id AS target, request_offset AS page, NULL AS fetched_at, false AS usable
  FROM ({MEMBER_PAGE_PLAN_SQL})
  UNION ALL SELECT 'members', group_id, page_offset, fetched_at,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY' END
  FROM member_pages
  UNION ALL SELECT 'photos', owner_id || '_' || album_id, request_offset, NULL, false FROM ({PHOTO_PAGE_PLAN_SQL})
  UNION ALL SELECT 'photos', owner_id || '_' || album_id, page_offset, fetched_at,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY' END
  FROM photo_pages
  UNION ALL SELECT 'friends', CAST(id AS VARCHAR), 0, NULL, false FROM ({COHORT_IDS_SQL})
  UNION ALL SELECT 'friends', CAST(user_id AS VARCHAR), 0, fetched_at, readable OR coalesce(
         json_extract_string(CASE WHEN json_valid(error) THEN error END, '$.error_code') IN ('18', '30'), false)
  FROM ({RESPONSES_SQL}))
SELECT source, target, page, count(DISTINCT fetched_at) AS tries
FROM requests GROUP BY ALL HAVING NOT bool_or(coalesce(usable, false))
"""
