"""Group-member listings: flatten stored pages, deduplicate, quarantine bad pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .json_body import is_json, is_object
from .schemas import MEMBER_PAGE


def parse_member_pages(pages: DataFrame, with_reasons: bool = False) -> DataFrame:
    """Attach the parsed body as ``page`` and a ``valid`` flag.

    A page is valid when its body is one complete JSON object holding an
    ``items`` array; error objects and cut-off bodies are not. With
    ``with_reasons`` the flags needed to explain a rejected page
    (``is_json``, ``has_error``) are added too, so the raw body can be
    dropped afterwards.
    """
    page = F.from_json("body", MEMBER_PAGE)
    parsed = (pages.withColumn("page", page)
              .withColumn("valid", is_object(F.col("body")) & F.col("page.items").isNotNull()))
    if with_reasons:
        has_error = F.array_contains(F.json_object_keys("body"), "error")  # also an error of null
        parsed = (parsed.withColumn("is_json", is_json(F.col("body")))
                  .withColumn("has_error", is_object(F.col("body")) & F.coalesce(has_error, F.lit(False))))
    return parsed


def items_of(parsed: DataFrame) -> DataFrame:
    """One row per item of every valid parsed page, repeats kept, with its 0-based ``pos``."""
    valid = parsed.filter("valid")
    return (valid
            .select("group_id", "page_offset", "fetched_at",
                    F.col("page.count").alias("declared_count"),
                    F.posexplode("page.items").alias("pos", "item"))
            .select("group_id", "page_offset", "fetched_at", "pos", "declared_count",
                    F.col("item.id").alias("id"),
                    F.col("item.sex").alias("sex"),
                    F.col("item.bdate").alias("bdate"),
                    F.col("item.city.title").alias("city_title"),
                    F.col("item.deactivated").alias("deactivated"),
                    F.col("item.is_closed").alias("is_closed")))


def member_items(pages: DataFrame) -> DataFrame:
    """One row per item of every valid page, repeats kept, with its 0-based ``pos``."""
    return items_of(parse_member_pages(pages))


def member_scan(pages: DataFrame) -> DataFrame:
    """Every item of every valid page as one row, with no deduplication."""
    return member_items(pages).select(
        "group_id", "page_offset", "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        "declared_count", "id", "sex", "bdate", "city_title", "deactivated")


def clean_city(title) -> F.Column:
    """City title, NULL when absent or empty; other text kept byte for byte."""
    return F.nullif(title, F.lit(""))


def members(pages: DataFrame) -> DataFrame:
    """One row per (group_id, id) over all valid pages.

    Values come from the sighting with the latest ``fetched_at`` (ties: larger
    page offset, then the later item). The result does not depend on how
    often a page was stored. Grouping is on the membership key, so a group
    holding a large share of all rows still spreads over many tasks, and the
    partial aggregate runs before the shuffle.
    """
    return members_of_items(member_items(pages))


def members_of_items(items: DataFrame) -> DataFrame:
    """Deduplicate flattened items into one row per (group_id, id)."""
    items = items.filter(F.col("id").isNotNull())
    latest = F.max_by(
        F.struct("sex", "bdate", clean_city(F.col("city_title")).alias("city_title"),
                 F.col("deactivated").isNotNull().alias("deactivated"),
                 "is_closed", "fetched_at"),
        F.struct("fetched_at", "page_offset", "pos"))
    return (items.groupBy("group_id", "id").agg(latest.alias("m"))
            .select("group_id", "id", "m.sex", "m.bdate", "m.city_title",
                    "m.deactivated", "m.is_closed", "m.fetched_at"))


def member_page_rejects(pages: DataFrame) -> DataFrame:
    """Stored pages that are not usable listings, with the reason and whether
    a later valid fetch of the same page exists."""
    return rejects_of(parse_member_pages(pages, with_reasons=True))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejected pages of a frame parsed ``with_reasons``."""
    latest_valid = (parsed.filter("valid")
                    .groupBy("group_id", "page_offset")
                    .agg(F.max("fetched_at").alias("valid_fetched_at")))
    reason = (F.when(~F.col("is_json"), "unparsable")
              .when(F.col("has_error"), "service_error")
              .otherwise("no_items"))
    bad = (parsed.filter(~F.col("valid"))
           .withColumn("reason", reason)
           .withColumn("error_code", F.when(F.col("reason") == "service_error",
                                            F.col("page.error.error_code"))))
    return (bad.join(latest_valid, ["group_id", "page_offset"], "left")
            .select("group_id", "page_offset", "fetched_at", "reason",
                    F.col("error_code").cast("int").alias("error_code"),
                    F.coalesce(F.col("valid_fetched_at") > F.col("fetched_at"), F.lit(False))
                    .alias("refetched")))
