"""Audience reports: members of stored group listings, two compared groups
(A and B) and their overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.paging import expand_pages, page_count
from ..operators import audience as aud
from ..operators import overlap
from ..session import run_dir
from ..sources import members as src
from ..sources.json_body import is_object
from ..tables import read_table, spread

GROUP_A = "kinoman_daily"
GROUP_B = "severny_kinoklub"
AS_OF = dt.date(2023, 2, 1)

MEMBERS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("bdate", T.StringType()),
    T.StructField("city_title", T.StringType()),
    T.StructField("deactivated", T.BooleanType()),
    T.StructField("is_closed", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])
MEMBER_COLUMNS = [f.name for f in MEMBERS_SCHEMA.fields]


def member_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "member_pages"))


def load_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group membership, deduplicated across repeated pages."""
    return src.members(member_pages(spark, tables_dir))


def load_cohorts(spark: SparkSession, tables_dir: str,
                 group_a: str = GROUP_A, group_b: str = GROUP_B) -> DataFrame:
    return aud.cohorts(load_members(spark, tables_dir), group_a, group_b)


def member_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.member_scan(member_pages(spark, tables_dir))


def member_pages_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.member_page_rejects(member_pages(spark, tables_dir))


def ingest_member_pages(pages: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the members table (keyed by group_id and id, one folder per group)
    and the quarantined pages with their reason. Overwrites both, so a re-run
    on the same input leaves them unchanged."""
    paths = {"members": f"{out_dir}/members", "rejects": f"{out_dir}/member_page_rejects"}
    # parse once; the written table keeps the parsed pages, not the raw text, and the next run replaces it
    src.parse_member_pages(pages, with_reasons=True).drop("body").write.mode("overwrite").parquet(f"{out_dir}/parsed_pages")
    parsed = pages.sparkSession.read.parquet(f"{out_dir}/parsed_pages")
    (src.members_of_items(src.items_of(parsed)).select(*MEMBER_COLUMNS).sortWithinPartitions("group_id", "id")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("group_id").parquet(paths["members"]))
    src.rejects_of(parsed).write.mode("overwrite").parquet(paths["rejects"])
    return paths


def read_members_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MEMBERS_SCHEMA).parquet(path).select(*MEMBER_COLUMNS)


def member_pages_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job: parse, deduplicate and write members; return the written table."""
    out_dir = out_dir or run_dir(spark, "member_pages_ingest", tables_dir)
    paths = ingest_member_pages(member_pages(spark, tables_dir), out_dir)
    return read_members_table(spark, paths["members"])


def member_page_plan(spark: SparkSession, tables_dir: str, rule: str = "floor_plus_one") -> DataFrame:
    """Page requests per group from the declared count of its latest parseable page."""
    parsed = src.parse_member_pages(member_pages(spark, tables_dir))
    usable = parsed.filter(is_object(F.col("body")) & F.col("page.count").isNotNull())
    latest = (usable.groupBy("group_id")
              .agg(F.max_by("page.count", F.struct("fetched_at", "page_offset")).alias("n")))
    pages = expand_pages(latest, page_count(F.col("n"), 1000, rule), 1000)
    return pages.select("group_id", F.col("page_index").cast("int"), "request_offset", "page_size")


def member_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.member_attributes(load_members(spark, tables_dir), AS_OF)


def audience_intersection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (aud.audience_intersection(load_members(spark, tables_dir), GROUP_A, GROUP_B)
            .select("id", "sex", "bdate", "city_title"))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.cohort_sizes(load_cohorts(spark, tables_dir))


def sex_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.sex_split(load_cohorts(spark, tables_dir))


def sex_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.sex_distribution(load_cohorts(spark, tables_dir))


def member_preview(spark: SparkSession, tables_dir: str, group_id: str = GROUP_A) -> DataFrame:
    return aud.member_preview(load_members(spark, tables_dir), group_id)


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.age_histogram(load_cohorts(spark, tables_dir), 25, AS_OF)


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.top_cities(load_cohorts(spark, tables_dir), 6)


def top_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.top_ages(load_cohorts(spark, tables_dir), 6, AS_OF)


def city_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.city_share(load_cohorts(spark, tables_dir), 5)


def audience_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison row per cohort, computed straight from the stored pages."""
    return aud.audience_comparison(load_cohorts(spark, tables_dir), AS_OF)


def audience_comparison(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comparison job: ingest members, write the cohort table once, then write
    every profile table from it and return the comparison table.

    Writing the cohort table cuts the lineage: the six reports read it
    instead of re-parsing the pages six times.
    """
    out_dir = out_dir or run_dir(spark, "audience_comparison", tables_dir)
    paths = ingest_member_pages(member_pages(spark, tables_dir), f"{out_dir}/ingest")
    members = read_members_table(spark, paths["members"])
    (aud.cohorts(members, GROUP_A, GROUP_B).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("cohort").parquet(f"{out_dir}/cohorts"))
    rows = spark.read.parquet(f"{out_dir}/cohorts")
    reports = {
        "comparison": aud.audience_comparison(rows, AS_OF),
        "top_cities": aud.top_cities(rows, 6),
        "top_ages": aud.top_ages(rows, 6, AS_OF),
        "sex_distribution": aud.sex_distribution(rows),
        "age_histogram": aud.age_histogram(rows, 25, AS_OF),
        "city_share": aud.city_share(rows, 5),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/comparison")


def audience_overlap_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.overlap_all_pairs(load_members(spark, tables_dir))


def members_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.members_group_count(load_members(spark, tables_dir))


def bdate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.bdate_quality(load_members(spark, tables_dir))


def approx_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.approx_group_sizes(src.member_items(member_pages(spark, tables_dir)))


def approx_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.approx_overlap_all_pairs(load_members(spark, tables_dir))


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = aud.with_attributes(load_cohorts(spark, tables_dir), AS_OF)
    return overlap.approx_age_quantiles(rows)


def approx_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.frequent_cities(load_members(spark, tables_dir), 0.05)


# DuckDB statements over the stored tables (registered as views by name) that
# state what the member and cohort reports return.

# Every item of every valid page, with its 0-based position.
MEMBER_ITEMS_SQL = r"""
SELECT group_id, page_offset, fetched_at, declared_count, pos, item,
       CAST(item->>'id' AS BIGINT) AS id, CAST(item->>'sex' AS INTEGER) AS sex, item->>'bdate' AS bdate,
       item->'city'->>'title' AS city_title, item->>'deactivated' AS deactivated,
       CAST(item->>'is_closed' AS BOOLEAN) AS is_closed
FROM (
  SELECT group_id, page_offset, fetched_at, declared_count,
         unnest(generate_series(0, len(items) - 1)) AS pos, unnest(items) AS item
  FROM (
    SELECT group_id, page_offset, fetched_at, CAST(json_extract(body, '$.count') AS BIGINT) AS declared_count,
           CAST(json_extract(body, '$.items[*]') AS JSON[]) AS items
    FROM member_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'))
"""

MEMBER_SCAN_SQL = f"""
SELECT group_id, page_offset, fetched_at, CAST(pos AS INTEGER) AS pos, declared_count, id, sex, bdate,
       city_title, deactivated
FROM ({MEMBER_ITEMS_SQL})
"""

# One row per membership from its latest sighting.
MEMBERS_SQL = f"""
SELECT group_id, id, sex, bdate, nullif(city_title, '') AS city_title,
       json_exists(item, '$.deactivated') AS deactivated, is_closed, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, id ORDER BY fetched_at DESC, page_offset DESC, pos DESC) AS rn
  FROM ({MEMBER_ITEMS_SQL}) WHERE id IS NOT NULL)
WHERE rn = 1
"""

MEMBER_PAGES_REJECTS_SQL = r"""
WITH pages AS (
  SELECT *, coalesce(json_valid(body), false) AS is_json,
         CASE WHEN json_valid(body) THEN body END AS vbody
  FROM member_pages),
flagged AS (
  SELECT *, is_json AND json_type(vbody) = 'OBJECT' AND json_type(vbody, '$.items') = 'ARRAY' AS valid,
         is_json AND json_type(vbody) = 'OBJECT' AND json_exists(vbody, '$.error') AS has_error
  FROM pages)
SELECT p.group_id, p.page_offset, p.fetched_at,
       CASE WHEN NOT p.is_json THEN 'unparsable' WHEN p.has_error THEN 'service_error' ELSE 'no_items' END AS reason,
       CASE WHEN p.has_error THEN CAST(json_extract(p.vbody, '$.error.error_code') AS INTEGER) END AS error_code,
       EXISTS (SELECT 1 FROM flagged v WHERE v.valid AND v.group_id = p.group_id AND v.page_offset = p.page_offset
               AND v.fetched_at > p.fetched_at) AS refetched
FROM flagged p WHERE NOT coalesce(p.valid, false)
"""

MEMBER_PAGE_PLAN_SQL = r"""
WITH usable AS (
  SELECT group_id, CAST(json_extract(body, '$.count') AS BIGINT) AS n,
         row_number() OVER (PARTITION BY group_id ORDER BY fetched_at DESC, page_offset DESC) AS rn
  FROM member_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract(body, '$.count') IS NOT NULL
    AND json_type(body, '$.count') <> 'NULL')
SELECT group_id, CAST(i AS INTEGER) AS page_index, CAST(i * 1000 AS BIGINT) AS request_offset, 1000 AS page_size
FROM (SELECT group_id, unnest(range(0, n // 1000 + 1)) AS i FROM usable WHERE rn = 1)
"""

_COHORTS_SQL = f"""
WITH members AS ({MEMBERS_SQL}),
a AS (SELECT * FROM members WHERE group_id = 'kinoman_daily'),
b AS (SELECT * FROM members WHERE group_id = 'severny_kinoklub')
SELECT 'A' AS cohort, * FROM a
UNION ALL SELECT 'B', * FROM b
UNION ALL SELECT 'both', * FROM a WHERE id IN (SELECT id FROM b)
"""

# Completed years from a D.M.YYYY birth date to 2023-02-01.
_AGE_SQL = """
CASE WHEN regexp_full_match(bdate, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}')
          AND TRY_STRPTIME(bdate, '%d.%m.%Y') IS NOT NULL
     THEN 2023 - year(TRY_STRPTIME(bdate, '%d.%m.%Y'))
          - CASE WHEN strftime(TRY_STRPTIME(bdate, '%d.%m.%Y'), '%m%d') > '0201' THEN 1 ELSE 0 END END
"""

_SEX_LABEL_SQL = "CASE WHEN sex = 1 THEN 'Female' WHEN sex = 2 THEN 'Male' ELSE CAST(sex AS VARCHAR) END"

_COHORT_NAMES_SQL = "SELECT * FROM (VALUES ('A'), ('B'), ('both')) t(cohort)"

AUDIENCE_INTERSECTION_SQL = f"""
WITH members AS ({MEMBERS_SQL})
SELECT id, sex, bdate, city_title FROM members
WHERE group_id = 'kinoman_daily' AND id IN (SELECT id FROM members WHERE group_id = 'severny_kinoklub')
"""

COHORT_SIZES_SQL = f"""
WITH c AS ({_COHORTS_SQL})
SELECT n.cohort, CAST(count(c.id) AS BIGINT) AS members
FROM ({_COHORT_NAMES_SQL}) n LEFT JOIN c ON c.cohort = n.cohort GROUP BY n.cohort
"""

SEX_SPLIT_SQL = f"""
WITH c AS ({_COHORTS_SQL}),
k AS (SELECT n.cohort, count(c.id) AS members, count(*) FILTER (WHERE c.sex = 1) AS female,
             count(*) FILTER (WHERE c.sex = 2) AS male
      FROM ({_COHORT_NAMES_SQL}) n LEFT JOIN c ON c.cohort = n.cohort GROUP BY n.cohort)
SELECT cohort, members, female, members - female AS not_female, male, members - female - male AS unknown,
       round_even(female * 100.0 / nullif(members, 0), 3) AS female_pct,
       round_even((members - female) * 100.0 / nullif(members, 0), 3) AS not_female_pct
FROM k
"""

SEX_DISTRIBUTION_SQL = f"""
WITH c AS ({_COHORTS_SQL}),
k AS (SELECT cohort, {_SEX_LABEL_SQL} AS sex_label, count(*) AS members FROM c GROUP BY ALL)
SELECT cohort, sex_label, members,
       round_even(members * 100.0 / sum(members) OVER (PARTITION BY cohort), 0) AS share_pct
FROM k
"""

TOP_CITIES_SQL = f"""
WITH c AS ({_COHORTS_SQL}),
k AS (SELECT cohort, city_title, count(*) AS members FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY members DESC, city_title ASC NULLS FIRST) AS rank
      FROM k)
SELECT cohort, CAST(rank AS INTEGER) AS rank, city_title AS city, members FROM r
WHERE rank <= 6 AND city_title IS NOT NULL
"""

TOP_AGES_SQL = f"""
WITH c AS ({_COHORTS_SQL}),
k AS (SELECT cohort, {_AGE_SQL} AS age, count(*) AS members FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY members DESC, age ASC NULLS FIRST) AS rank FROM k)
SELECT cohort, CAST(rank AS INTEGER) AS rank, CAST(age AS INTEGER) AS age, members FROM r
WHERE rank <= 6 AND age IS NOT NULL
"""

CITY_SHARE_SQL = f"""
WITH c AS ({_COHORTS_SQL}),
sizes AS (SELECT n.cohort, count(c.id) AS size FROM ({_COHORT_NAMES_SQL}) n LEFT JOIN c ON c.cohort = n.cohort
          GROUP BY n.cohort),
k AS (SELECT cohort, city_title, count(*) AS members FROM c WHERE city_title IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY members DESC, city_title) AS rn
                       FROM k) WHERE rn <= 5),
rows AS (SELECT cohort, city_title AS city, false AS is_other, members FROM top
         UNION ALL
         SELECT s.cohort, 'Other', true, s.size - coalesce((SELECT sum(members) FROM top t WHERE t.cohort = s.cohort), 0)
         FROM sizes s)
SELECT r.cohort, r.city, r.is_other, CAST(r.members AS BIGINT) AS members,
       round_even(r.members * 100.0 / nullif(s.size, 0), 0) AS share_pct
FROM rows r JOIN sizes s USING (cohort)
"""

AUDIENCE_COMPARISON_SQL = f"""
WITH c AS ({_COHORTS_SQL}),
k AS (SELECT n.cohort, count(c.id) AS members, count(*) FILTER (WHERE c.sex = 1) AS female,
             count(*) FILTER (WHERE c.sex = 2) AS male, count(c.city_title) AS with_city,
             count(CASE WHEN c.id IS NOT NULL THEN {_AGE_SQL.replace('bdate', 'c.bdate')} END) AS with_age,
             count(DISTINCT c.city_title) AS distinct_cities
      FROM ({_COHORT_NAMES_SQL}) n LEFT JOIN c ON c.cohort = n.cohort GROUP BY n.cohort)
SELECT cohort, members, female, male, members - female - male AS unknown_sex, members - female AS not_female,
       round_even(female * 100.0 / nullif(members, 0), 3) AS female_pct,
       round_even((members - female) * 100.0 / nullif(members, 0), 3) AS not_female_pct,
       with_city, with_age, distinct_cities
FROM k
"""

AGE_HISTOGRAM_SQL = f"""
WITH c AS ({_COHORTS_SQL}),
aged AS (SELECT cohort, {_SEX_LABEL_SQL} AS sex_label, {_AGE_SQL} AS age FROM c),
known AS (SELECT * FROM aged WHERE age IS NOT NULL),
ranges AS (SELECT cohort, sex_label, min(age) AS lo, max(age) AS hi FROM known GROUP BY ALL),
binned AS (SELECT k.cohort, k.sex_label,
                  CASE WHEN r.hi = r.lo THEN 12 ELSE least(floor((k.age - r.lo) * 25 / (r.hi - r.lo)), 24) END AS bin
           FROM known k JOIN ranges r ON k.cohort = r.cohort AND k.sex_label IS NOT DISTINCT FROM r.sex_label),
counts AS (SELECT cohort, sex_label, bin, count(*) AS members FROM binned GROUP BY ALL),
frames AS (SELECT cohort, sex_label, lo, hi, unnest(range(0, 25)) AS bin FROM ranges)
SELECT f.cohort, f.sex_label, CAST(f.bin AS INTEGER) AS bin,
       f.lo + f.bin * (f.hi - f.lo) / 25.0 AS bin_lo, f.lo + (f.bin + 1) * (f.hi - f.lo) / 25.0 AS bin_hi,
       coalesce(n.members, 0) AS members
FROM frames f LEFT JOIN counts n
  ON n.cohort = f.cohort AND n.sex_label IS NOT DISTINCT FROM f.sex_label AND n.bin = f.bin
"""

MEMBER_ATTRIBUTES_SQL = f"""
WITH members AS ({MEMBERS_SQL}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, group_id) AS rn
                          FROM members) WHERE rn = 1)
SELECT id, city_title AS city, {_SEX_LABEL_SQL} AS sex_label, CAST({_AGE_SQL} AS INTEGER) AS age FROM latest
"""

MEMBER_PREVIEW_SQL = f"""
WITH members AS ({MEMBERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, id, sex, bdate, city_title
FROM members WHERE group_id = 'kinoman_daily' ORDER BY id DESC LIMIT 5
"""

AUDIENCE_OVERLAP_ALL_PAIRS_SQL = f"""
WITH members AS ({MEMBERS_SQL}),
sizes AS (SELECT group_id, count(DISTINCT id) AS size FROM members GROUP BY group_id),
shared AS (SELECT x.group_id AS group_a, y.group_id AS group_b, count(*) AS overlap
           FROM members x JOIN members y ON x.id = y.id AND x.group_id < y.group_id GROUP BY ALL)
SELECT a.group_id AS group_a, b.group_id AS group_b, a.size AS size_a, b.size AS size_b,
       coalesce(s.overlap, 0) AS overlap,
       coalesce(s.overlap, 0) / (a.size + b.size - coalesce(s.overlap, 0)) AS jaccard
FROM sizes a JOIN sizes b ON a.group_id < b.group_id
LEFT JOIN shared s ON s.group_a = a.group_id AND s.group_b = b.group_id
"""

MEMBERS_GROUP_COUNT_SQL = f"""
WITH members AS ({MEMBERS_SQL}),
per_id AS (SELECT id, count(DISTINCT group_id) AS groups_joined FROM members GROUP BY id)
SELECT CAST(groups_joined AS INTEGER) AS groups_joined, count(*) AS members FROM per_id GROUP BY groups_joined
"""

BDATE_QUALITY_SQL = f"""
WITH members AS ({MEMBERS_SQL})
SELECT group_id,
       CASE WHEN bdate IS NULL THEN 'missing'
            WHEN regexp_full_match(bdate, '[0-9]{{1,2}}\\.[0-9]{{1,2}}') THEN 'day_month'
            WHEN regexp_full_match(bdate, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
                 AND TRY_STRPTIME(bdate, '%d.%m.%Y') IS NOT NULL THEN 'full_valid'
            WHEN regexp_full_match(bdate, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') THEN 'full_invalid'
            ELSE 'other' END AS form,
       count(*) AS members
FROM members GROUP BY ALL
"""
