"""Album download planning, runs and their logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.links import photo_path as build_path
from ..operators import media
from ..session import job_dir, materialize, run_dir
from ..sources import photos as src
from ..sources.fetch import FETCH_SCHEMA, fetch_photos
from ..tables import read_table, spread


def load_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.photo_scan(spread(read_table(spark, tables_dir, "photo_pages")))


def written_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed photos, written once for reports that read them several times."""
    return materialize(load_photos(spark, tables_dir), "photos")


def load_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.latest_albums(read_table(spark, tables_dir, "albums"))


def load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.manifest(written_photos(spark, tables_dir), load_albums(spark, tables_dir))


def photo_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_photos(spark, tables_dir)


def photo_page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.photo_page_plan(load_albums(spark, tables_dir))


def photo_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.photo_paths(load_photos(spark, tables_dir))


def album_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    prog = media.album_progress(written_photos(spark, tables_dir), load_albums(spark, tables_dir))
    return prog.select(*media.PHOTO_KEY, "n", F.col("declared_size").cast("int"), "progress")


def album_manifest_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Manifest job: parse the listings once into a photos table, then write
    the manifest, the photos without any rendition and the photos of albums
    missing from the album table; return the manifest."""
    out_dir = out_dir or run_dir(spark, "album_manifest", tables_dir)
    load_photos(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/photos")
    photos = spark.read.parquet(f"{out_dir}/photos")
    albums = load_albums(spark, tables_dir)
    media.manifest(photos, albums).write.mode("overwrite").parquet(f"{out_dir}/manifest")
    known = photos.join(albums.select(*media.ALBUM_KEY), media.ALBUM_KEY, "left_semi")
    known.filter(F.col("last_url").isNull()).write.mode("overwrite").parquet(f"{out_dir}/no_rendition")
    (photos.join(albums.select(*media.ALBUM_KEY), media.ALBUM_KEY, "left_anti")
     .write.mode("overwrite").parquet(f"{out_dir}/unknown_album"))
    return spark.read.parquet(f"{out_dir}/manifest")


def photo_path_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.path_collisions(load_manifest(spark, tables_dir))


def album_size_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.size_mismatch(load_photos(spark, tables_dir), load_albums(spark, tables_dir))


def album_ref(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.parse_requests(read_table(spark, tables_dir, "album_requests"))


def album_requests_resolve(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve job: write the request statuses (malformed and unknown ones set
    aside) and one download plan listing each requested manifest photo once."""
    out_dir = out_dir or run_dir(spark, "album_requests", tables_dir)
    requests = read_table(spark, tables_dir, "album_requests")
    albums = load_albums(spark, tables_dir)
    manifest_rows = load_manifest(spark, tables_dir)
    resolved = media.resolve_requests(requests, albums, manifest_rows)
    resolved.write.mode("overwrite").parquet(f"{out_dir}/requests")
    done = spark.read.parquet(f"{out_dir}/requests")
    wanted = done.filter(F.col("status") == "ok").select(*media.ALBUM_KEY)
    (manifest_rows.join(wanted, media.ALBUM_KEY, "left_semi")
     .write.mode("overwrite").parquet(f"{out_dir}/download_plan"))
    return done


def fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.fetch_summary(read_table(spark, tables_dir, "download_attempts"),
                               load_albums(spark, tables_dir))


def album_download_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media.resume_list(load_manifest(spark, tables_dir),
                             read_table(spark, tables_dir, "download_attempts"))


def single_album_download_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-album plan: the first valid, known requested album; first
    rendition of each photo, file name with its query string."""
    albums = load_albums(spark, tables_dir)
    parsed = media.parse_requests(read_table(spark, tables_dir, "album_requests"))
    chosen = (parsed.filter("valid").join(albums.select(*media.ALBUM_KEY), media.ALBUM_KEY, "left_semi")
              .agg(F.min_by(F.struct(*media.ALBUM_KEY), "request_id").alias("a"))
              .select("a.owner_id", "a.album_id").filter(F.col("owner_id").isNotNull()))
    photos = load_photos(spark, tables_dir).join(F.broadcast(chosen), media.ALBUM_KEY, "left_semi")
    prog = media.album_progress(photos, albums)
    return (prog.filter(F.col("first_url").isNotNull())
            .select(*media.PHOTO_KEY, "n", F.col("first_url").alias("url"),
                    build_path(F.col("owner_id"), F.col("album_id"), F.col("first_url"), False)
                    .alias("path"), "progress"))


def photo_fetch(spark: SparkSession, tables_dir: str,
                fetcher: Callable[[str], bytes] | None = None) -> DataFrame:
    """Fetch the largest rendition of every listed photo on executors."""
    rows = load_photos(spark, tables_dir).filter(F.col("last_url").isNotNull()).select(
        *media.PHOTO_KEY, F.col("last_url").alias("url"),
        build_path(F.col("owner_id"), F.col("album_id"), F.col("last_url")).alias("path"))
    return fetch_photos(rows, fetcher)


def run_album_download(spark: SparkSession, manifest_rows: DataFrame, out_dir: str,
                       fetcher: Callable[[str], bytes] | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Fetch every manifest photo that is not stored yet and append bytes and
    outcome to ``out_dir/store`` in one write, keyed by path.

    Returns one row per photo tried in any run: its success, else its latest failure.
    """
    path = f"{out_dir}/store"
    schema = T.StructType.fromDDL(f"{FETCH_SCHEMA}, tried_at timestamp")
    todo = manifest_rows
    try:
        stored = spark.read.schema(schema).parquet(path).filter("ok").select(*media.PHOTO_KEY)
        todo = todo.join(stored, media.PHOTO_KEY, "left_anti")
    except AnalysisException:  # the first run finds no store
        pass
    fetch_photos(todo, fetcher, partitions).withColumn("tried_at", F.current_timestamp()).write.mode("append").parquet(path)
    outcome = F.max_by(F.struct("url", "path", "ok", "error", "bytes"), F.struct("ok", "tried_at"))
    return (spark.read.schema(schema).parquet(path).groupBy(*media.PHOTO_KEY).agg(outcome.alias("o"))
            .select(*media.PHOTO_KEY, "o.*"))


def album_download_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       fetcher: Callable[[str], bytes] | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "album_download", tables_dir)
    return run_album_download(spark, load_manifest(spark, tables_dir), out_dir, fetcher,
                              spark.sparkContext.defaultParallelism)


def album_download_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every stored photo file against the download log."""
    return media.verify_files(read_table(spark, tables_dir, "stored_files"),
                              read_table(spark, tables_dir, "download_attempts"),
                              photo_path(spark, tables_dir))

_LATEST_ALBUMS_SQL = """
  SELECT owner_id, album_id, size FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_id, album_id ORDER BY fetched_at DESC, size DESC) AS rn
    FROM albums) WHERE rn = 1"""

# DuckDB statement for photo-list requests per album.
PHOTO_PAGE_PLAN_SQL = f"""
WITH alb AS ({_LATEST_ALBUMS_SQL}),
pages AS (SELECT owner_id, album_id, unnest(range(0, CAST(ceil(size / 1000.0) AS BIGINT))) AS i
          FROM alb WHERE size > 0)
SELECT owner_id, album_id, CAST(i AS INTEGER) AS page_index, CAST(i * 1000 AS BIGINT) AS request_offset,
       1000 AS page_size
FROM pages
"""

# DuckDB statement for the download-log summary per album and overall.
FETCH_SUMMARY_SQL = f"""
WITH alb AS ({_LATEST_ALBUMS_SQL}),
photo AS (SELECT owner_id, album_id, photo_id, count(*) AS n, coalesce(bool_or(status = 'ok'), false) AS ok,
                 count(*) FILTER (WHERE status IS NULL) AS interrupted
          FROM download_attempts GROUP BY ALL),
album AS (SELECT p.owner_id, p.album_id, CAST(any_value(a.size) AS BIGINT) AS declared, count(*) AS attempted,
                 count(*) FILTER (WHERE p.ok) AS downloaded, sum(p.n) AS attempts, sum(p.interrupted) AS interrupted
          FROM photo p LEFT JOIN alb a USING (owner_id, album_id) GROUP BY p.owner_id, p.album_id)
SELECT owner_id, album_id, declared, attempted, downloaded, attempted - downloaded AS failed,
       CAST(attempts AS BIGINT) AS attempts, CAST(interrupted AS BIGINT) AS interrupted FROM album
UNION ALL
SELECT NULL, NULL, CAST(sum(declared) AS BIGINT), CAST(sum(attempted) AS BIGINT), CAST(sum(downloaded) AS BIGINT),
       CAST(sum(attempted) - sum(downloaded) AS BIGINT), CAST(sum(attempts) AS BIGINT),
       CAST(sum(interrupted) AS BIGINT) FROM album
"""

# DuckDB statement parsing album links of download requests.
ALBUM_REF_SQL = r"""
WITH seg AS (
  SELECT request_id,
         regexp_extract(rtrim(split_part(regexp_replace(album_url, '^\s+|\s+$', '', 'g'), '?', 1), '/'),
                        '[^/]*$') AS s
  FROM album_requests),
parsed AS (
  SELECT request_id, regexp_full_match(s, 'album-?[0-9]+_-?[0-9]+') AS shape,
         TRY_CAST(regexp_extract(s, '^album(-?[0-9]+)_', 1) AS BIGINT) AS o,
         TRY_CAST(regexp_extract(s, '_(-?[0-9]+)$', 1) AS BIGINT) AS a
  FROM seg)
SELECT request_id,
       CASE WHEN shape AND o IS NOT NULL AND a IS NOT NULL THEN o END AS owner_id,
       CASE WHEN shape AND o IS NOT NULL AND a IS NOT NULL THEN a END AS album_id,
       coalesce(shape AND o IS NOT NULL AND a IS NOT NULL, false) AS valid
FROM parsed
"""

# Every photo of every stored listing once (see ``photo_scan``).
PHOTO_SCAN_SQL = r"""
WITH pages AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vbody FROM photo_pages),
valid AS (SELECT * FROM pages
          WHERE coalesce(json_type(vbody) = 'OBJECT' AND json_type(vbody, '$.items') = 'ARRAY', false)),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, album_id, page_offset
                                                      ORDER BY fetched_at DESC, body DESC) AS rn FROM valid)
           WHERE rn = 1),
items AS (SELECT owner_id, album_id, page_offset, unnest(generate_series(1, len(its))) AS i, unnest(its) AS item
          FROM (SELECT *, CAST(json_extract(vbody, '$.items[*]') AS JSON[]) AS its FROM chosen)),
photos AS (
  SELECT owner_id, album_id, CAST(item->>'id' AS BIGINT) AS photo_id, CAST(page_offset + i AS BIGINT) AS pos,
         CASE WHEN json_type(item, '$.sizes') = 'ARRAY' THEN CAST(json_array_length(item, '$.sizes') AS INTEGER)
              END AS n_sizes,
         json_extract_string(item, '$.sizes[0].url') AS first_url,
         json_extract_string(item, '$.sizes[#-1].url') AS last_url,
         make_timestamp(CAST(item->>'date' AS BIGINT) * 1000000) AS taken_at
  FROM items)
SELECT owner_id, album_id, photo_id, pos, n_sizes, first_url, last_url, taken_at
FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, album_id, photo_id ORDER BY pos) AS rn
      FROM photos WHERE photo_id IS NOT NULL)
WHERE rn = 1
"""

PHOTO_PATH_SQL = f"""
SELECT owner_id, album_id, photo_id,
       'saved/album' || owner_id || '_' || album_id || '/' || split_part(regexp_extract(last_url, '[^/]*$'), '?', 1)
         AS path
FROM ({PHOTO_SCAN_SQL}) WHERE last_url IS NOT NULL
"""

ALBUM_PROGRESS_SQL = f"""
SELECT p.owner_id, p.album_id, p.photo_id,
       row_number() OVER (PARTITION BY p.owner_id, p.album_id ORDER BY p.pos, p.photo_id) AS n,
       a.size AS declared_size,
       CASE WHEN a.size <> 0 THEN round_even(100.0 / a.size * n, 2) END AS progress
FROM ({PHOTO_SCAN_SQL}) p LEFT JOIN ({_LATEST_ALBUMS_SQL}) a USING (owner_id, album_id)
"""

ALBUM_MANIFEST_SQL = f"""
WITH prog AS ({ALBUM_PROGRESS_SQL}), paths AS ({PHOTO_PATH_SQL}), photos AS ({PHOTO_SCAN_SQL})
SELECT g.owner_id, g.album_id, g.photo_id, g.n, p.last_url AS url, h.path, g.declared_size, g.progress
FROM prog g JOIN photos p USING (owner_id, album_id, photo_id) JOIN paths h USING (owner_id, album_id, photo_id)
WHERE (g.owner_id, g.album_id) IN (SELECT (owner_id, album_id) FROM ({_LATEST_ALBUMS_SQL}))
"""

PHOTO_PATH_COLLISIONS_SQL = f"""
SELECT owner_id, album_id, path, count(DISTINCT photo_id) AS photos, list_sort(list(DISTINCT photo_id)) AS photo_ids
FROM ({ALBUM_MANIFEST_SQL}) GROUP BY ALL HAVING count(DISTINCT photo_id) >= 2
"""

ALBUM_SIZE_MISMATCH_SQL = f"""
SELECT a.owner_id, a.album_id, a.size AS declared, coalesce(s.seen, 0) AS seen,
       coalesce(s.seen, 0) - a.size AS diff
FROM ({_LATEST_ALBUMS_SQL}) a
LEFT JOIN (SELECT owner_id, album_id, count(*) AS seen FROM ({PHOTO_SCAN_SQL}) GROUP BY ALL) s
  USING (owner_id, album_id)
WHERE a.size <> coalesce(s.seen, 0)
"""

ALBUM_REQUESTS_RESOLVE_SQL = f"""
WITH refs AS ({ALBUM_REF_SQL}), manifest AS ({ALBUM_MANIFEST_SQL})
SELECT r.request_id, r.owner_id, r.album_id,
       CASE WHEN NOT r.valid THEN 'malformed'
            WHEN (r.owner_id, r.album_id) NOT IN (SELECT (owner_id, album_id) FROM ({_LATEST_ALBUMS_SQL}))
            THEN 'unknown_album' ELSE 'ok' END AS status,
       CASE WHEN r.valid AND (r.owner_id, r.album_id) IN (SELECT (owner_id, album_id) FROM ({_LATEST_ALBUMS_SQL}))
            THEN (SELECT count(*) FROM manifest m WHERE m.owner_id = r.owner_id AND m.album_id = r.album_id) END
         AS photos
FROM refs r
"""

ALBUM_DOWNLOAD_RESUME_SQL = f"""
WITH per_photo AS (
  SELECT owner_id, album_id, photo_id, count(*) AS prior_attempts, bool_or(status = 'ok') AS ok,
         arg_max([status], (started_at, attempt_id))[1] AS last_status
  FROM download_attempts GROUP BY ALL)
SELECT m.owner_id, m.album_id, m.photo_id, m.url, m.path, coalesce(p.prior_attempts, 0) AS prior_attempts,
       p.last_status
FROM ({ALBUM_MANIFEST_SQL}) m LEFT JOIN per_photo p USING (owner_id, album_id, photo_id)
WHERE NOT coalesce(p.ok, false)
"""

SINGLE_ALBUM_DOWNLOAD_PLAN_SQL = f"""
WITH chosen AS (
  SELECT owner_id, album_id FROM ({ALBUM_REF_SQL})
  WHERE valid AND (owner_id, album_id) IN (SELECT (owner_id, album_id) FROM ({_LATEST_ALBUMS_SQL}))
  ORDER BY request_id LIMIT 1)
SELECT g.owner_id, g.album_id, g.photo_id, g.n, p.first_url AS url,
       'saved/album' || g.owner_id || '_' || g.album_id || '/' || regexp_extract(p.first_url, '[^/]*$') AS path,
       g.progress
FROM ({ALBUM_PROGRESS_SQL}) g JOIN ({PHOTO_SCAN_SQL}) p USING (owner_id, album_id, photo_id)
WHERE (g.owner_id, g.album_id) IN (SELECT (owner_id, album_id) FROM chosen) AND p.first_url IS NOT NULL
"""
