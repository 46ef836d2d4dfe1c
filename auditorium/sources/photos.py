"""Photo listings and album tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .json_body import is_object
from .schemas import PHOTO_PAGE

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def latest_albums(albums: DataFrame) -> DataFrame:
    """One row per (owner_id, album_id): the latest fetch (ties: larger size)."""
    w = Window.partitionBy("owner_id", "album_id").orderBy(F.desc("fetched_at"), F.desc("size"))
    return (albums.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .drop("_rn"))


def parse_photo_pages(pages: DataFrame) -> DataFrame:
    """Attach the parsed body as ``page`` and whether it is one complete JSON object with items as ``valid``."""
    return pages.withColumn("page", F.from_json("body", PHOTO_PAGE)).withColumn(
        "valid", is_object(F.col("body")) & F.col("page.items").isNotNull())


def photo_scan(pages: DataFrame) -> DataFrame:
    """Every photo of every stored listing once.

    For each (owner, album, page offset) the latest valid fetch is used
    (ties: the greater body). A photo's position is the page offset plus its
    1-based index; a photo seen at several positions keeps the smallest.
    """
    valid = parse_photo_pages(pages).filter("valid")
    w = Window.partitionBy("owner_id", "album_id", "page_offset").orderBy(
        F.desc("fetched_at"), F.desc("body"))
    chosen = valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    items = chosen.select("owner_id", "album_id", "page_offset",
                          F.posexplode("page.items").alias("i", "item"))
    sizes = F.col("item.sizes")
    photos = items.select(
        "owner_id", "album_id",
        F.col("item.id").alias("photo_id"),
        (F.col("page_offset") + F.col("i") + 1).cast("bigint").alias("pos"),
        F.when(sizes.isNotNull(), F.size(sizes)).cast("int").alias("n_sizes"),
        F.try_element_at(sizes, F.lit(1)).url.alias("first_url"),
        F.try_element_at(sizes, F.lit(-1)).url.alias("last_url"),
        F.expr(f"timestampadd(SECOND, item.date, {EPOCH_NTZ})").alias("taken_at"))
    best = F.min_by(F.struct("pos", "n_sizes", "first_url", "last_url", "taken_at"), F.col("pos"))
    return (photos.filter(F.col("photo_id").isNotNull())
            .groupBy("owner_id", "album_id", "photo_id").agg(best.alias("p"))
            .select("owner_id", "album_id", "photo_id", "p.pos", "p.n_sizes",
                    "p.first_url", "p.last_url", "p.taken_at"))
