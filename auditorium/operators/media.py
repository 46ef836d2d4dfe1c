"""Album download planning, progress and download-log summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.links import album_ref, photo_path
from ..functions.paging import expand_pages, page_count

PHOTO_KEY = ["owner_id", "album_id", "photo_id"]
ALBUM_KEY = ["owner_id", "album_id"]


def photo_page_plan(albums_latest: DataFrame, page_size: int = 1000) -> DataFrame:
    pages = expand_pages(albums_latest.filter(F.col("size") > 0),
                         page_count(F.col("size"), page_size, "ceil"), page_size)
    return pages.select("owner_id", "album_id", F.col("page_index").cast("int"),
                        "request_offset", "page_size")


def photo_paths(photos: DataFrame) -> DataFrame:
    return (photos.filter(F.col("last_url").isNotNull())
            .select(*PHOTO_KEY, photo_path(F.col("owner_id"), F.col("album_id"),
                                           F.col("last_url")).alias("path")))


def numbered_photos(photos: DataFrame, page_size: int = 1000) -> DataFrame:
    """Add ``n``, the number of each photo by position within its album.

    Photos are numbered within stretches of ``page_size`` positions and moved
    on by the counts of the stretches before, so a huge album keeps many tasks
    busy; only one row a stretch is put in order over the album.
    """
    stretch = [*ALBUM_KEY, "stretch"]
    photos = photos.withColumn("stretch", F.floor((F.col("pos") - 1) / page_size))
    counts = photos.groupBy(*stretch).agg(F.count("*").alias("photos"))
    before = F.sum("photos").over(Window.partitionBy(*ALBUM_KEY).orderBy("stretch")) - F.col("photos")
    within = F.row_number().over(Window.partitionBy(*stretch).orderBy("pos", "photo_id"))
    return (photos.withColumn("n", within).join(counts.select(*stretch, before.alias("before")), stretch)
            .withColumn("n", F.col("n") + F.col("before")).drop("stretch", "before"))


def album_progress(photos: DataFrame, albums_latest: DataFrame) -> DataFrame:
    """Number photos by position within their album and give the progress
    percentage each reaches, including itself: 100 / declared size * n."""
    sizes = albums_latest.select(*ALBUM_KEY, F.col("size").alias("declared_size"))
    numbered = numbered_photos(photos)
    progress = F.when(F.col("declared_size") != 0,
                      F.bround(F.lit(100.0) / F.col("declared_size") * F.col("n"), 2))
    return (numbered.join(sizes, ALBUM_KEY, "left")
            .withColumn("progress", progress))


def manifest(photos: DataFrame, albums_latest: DataFrame) -> DataFrame:
    """Download manifest: photos of known albums that have a rendition."""
    known = photos.join(albums_latest.select(*ALBUM_KEY), ALBUM_KEY, "left_semi")
    prog = album_progress(known, albums_latest)
    return (prog.filter(F.col("last_url").isNotNull())
            .select(*PHOTO_KEY, "n", F.col("last_url").alias("url"),
                    photo_path(F.col("owner_id"), F.col("album_id"), F.col("last_url")).alias("path"),
                    F.col("declared_size").cast("int"), "progress"))


def path_collisions(manifest_rows: DataFrame) -> DataFrame:
    """Paths of one album shared by two or more photos, which would overwrite each other."""
    return (manifest_rows.groupBy("owner_id", "album_id", "path")
            .agg(F.count_distinct("photo_id").alias("photos"),
                 F.array_sort(F.collect_set("photo_id")).alias("photo_ids"))
            .filter(F.col("photos") >= 2)
            .select("owner_id", "album_id", "path", F.col("photos").cast("bigint"), "photo_ids"))


def size_mismatch(photos: DataFrame, albums_latest: DataFrame) -> DataFrame:
    seen = photos.groupBy(*ALBUM_KEY).agg(F.count(F.lit(1)).alias("seen"))
    return (albums_latest.select(*ALBUM_KEY, F.col("size").alias("declared"))
            .join(seen, ALBUM_KEY, "left")
            .withColumn("seen", F.coalesce("seen", F.lit(0)).cast("bigint"))
            .filter(F.col("declared") != F.col("seen"))
            .select(*ALBUM_KEY, F.col("declared").cast("int"), "seen",
                    (F.col("seen") - F.col("declared")).cast("bigint").alias("diff")))


def parse_requests(requests: DataFrame) -> DataFrame:
    ref = album_ref(F.col("album_url"))
    return requests.select("request_id", ref.owner_id.alias("owner_id"),
                           ref.album_id.alias("album_id"), ref.valid.alias("valid"))


def resolve_requests(requests: DataFrame, albums_latest: DataFrame,
                     manifest_rows: DataFrame) -> DataFrame:
    """Status of each request (malformed, unknown_album, ok) and the number of
    manifest photos of its album when ok."""
    parsed = parse_requests(requests)
    known = albums_latest.select(*ALBUM_KEY, F.lit(True).alias("known"))
    counts = manifest_rows.groupBy(*ALBUM_KEY).agg(F.count(F.lit(1)).alias("photos"))
    status = (F.when(~F.col("valid"), "malformed")
              .when(F.col("known").isNull(), "unknown_album").otherwise("ok"))
    return (parsed.join(known, ALBUM_KEY, "left").join(counts, ALBUM_KEY, "left")
            .select("request_id", "owner_id", "album_id", status.alias("status"),
                    F.when(status == "ok", F.coalesce("photos", F.lit(0))).cast("bigint")
                    .alias("photos")))


def fetch_summary(attempts: DataFrame, albums_latest: DataFrame) -> DataFrame:
    """Queued, downloaded and failed photos per album plus one overall row.

    Attempts collapse first to one row per photo, then per album; the
    overall row is summed from the per-album rows.
    """
    per_photo = attempts.groupBy(*PHOTO_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status").isNull()).alias("interrupted"))
    per_album = per_photo.groupBy(*ALBUM_KEY).agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.coalesce("ok", F.lit(False))).alias("downloaded"),
        F.sum("attempts").alias("attempts"),
        F.sum("interrupted").alias("interrupted"))
    per_album = per_album.join(
        albums_latest.select(*ALBUM_KEY, F.col("size").cast("bigint").alias("declared")),
        ALBUM_KEY, "left")
    overall = per_album.agg(
        F.sum("declared").alias("declared"), F.sum("attempted").alias("attempted"),
        F.sum("downloaded").alias("downloaded"), F.sum("attempts").alias("attempts"),
        F.sum("interrupted").alias("interrupted")).select(
        F.lit(None).cast("bigint").alias("owner_id"), F.lit(None).cast("bigint").alias("album_id"), "*")
    cols = ["owner_id", "album_id", "declared", "attempted", "downloaded", "attempts", "interrupted"]
    both = per_album.select(*cols).unionByName(overall.select(*cols))
    return both.select(
        "owner_id", "album_id", F.col("declared").cast("bigint"),
        F.col("attempted").cast("bigint"), F.col("downloaded").cast("bigint"),
        (F.col("attempted") - F.col("downloaded")).cast("bigint").alias("failed"),
        F.col("attempts").cast("bigint"), F.col("interrupted").cast("bigint"))


def resume_list(manifest_rows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Manifest photos without a successful attempt, with their attempt count
    and the status of the latest attempt (NULL when none or interrupted)."""
    per_photo = attempts.groupBy(*PHOTO_KEY).agg(
        F.count(F.lit(1)).alias("prior_attempts"),
        F.max(F.col("status") == "ok").alias("ok"),
        F.max_by("status", F.struct("started_at", "attempt_id")).alias("last_status"))
    return (manifest_rows.join(per_photo, PHOTO_KEY, "left")
            .filter(~F.coalesce("ok", F.lit(False)))
            .select(*PHOTO_KEY, "url", "path",
                    F.coalesce("prior_attempts", F.lit(0)).cast("bigint").alias("prior_attempts"),
                    "last_status"))


def verify_files(stored_files: DataFrame, attempts: DataFrame, paths: DataFrame) -> DataFrame:
    """One row per file that is logged or stored, with its expected and stored size and a status.

    Photos that share a file overwrite each other, so the latest successful
    attempt says what the file should hold; of repeated listings the latest counts.
    """
    file_key = ["owner_id", "album_id", "file_name"]
    names = paths.select(*PHOTO_KEY, F.substring_index("path", "/", -1).alias("file_name"))
    logged = (attempts.filter("status = 'ok'").join(names, PHOTO_KEY).groupBy(*file_key)
              .agg(F.max_by(F.struct("photo_id", F.col("bytes").cast("bigint").alias("expected")),
                            F.struct("started_at", "attempt_id")).alias("log")))
    stored = stored_files.groupBy(*file_key).agg(
        F.max_by("size", F.struct("modified_at", "size")).cast("bigint").alias("stored"))
    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("stored") == 0, "empty")
              .when(F.col("log").isNull(), "unlogged").when(F.col("log.expected").isNull(), "unknown")
              .when(F.col("stored") < F.col("log.expected"), "truncated")
              .when(F.col("stored") > F.col("log.expected"), "oversized").otherwise("ok"))
    return logged.join(stored, file_key, "full").select(*file_key, "log.photo_id", "log.expected", "stored",
                                                        status.alias("status"))
