"""Requests still to make, one made-up case per source, and against SQL over the stored tables."""

import datetime as dt
import os

import duckdb

from auditorium.plans import collection

T1, T2 = dt.datetime(2022, 10, 1), dt.datetime(2022, 10, 2)
CUT_OFF = '{"count": 5, "items": [{"id"'
ERROR = '{"error": {"error_code": 6}}'
COUNTER = '<li class="all">All:&nbsp;%d</li>'
REVIEW = '<div class="reviewItem" data-id="1"></div>'


def _write(spark, folder, name, rows, schema):
    # every row twice: repeated rows change nothing
    spark.createDataFrame(rows + rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _tables(spark, folder):
    """Made-up responses: of each source some are usable, some are not and some were never fetched."""
    def members(*ids, count=3):
        return f'{{"count": {count}, "items": [{", ".join(f"""{{"id": {i}}}""" for i in ids)}]}}'

    _write(spark, folder, "member_pages", [
        ("kinoman_daily", 0, T1, members(1, 2, 3, 4, count=2500)), ("kinoman_daily", 1000, T1, CUT_OFF),
        ("kinoman_daily", 1000, T2, ERROR), ("kinoman_daily", 7000, T1, None),
        ("severny_kinoklub", 0, T1, CUT_OFF), ("severny_kinoklub", 0, T2, members(1, 2, 3, 4))],
        "group_id string, page_offset long, fetched_at timestamp_ntz, body string")
    _write(spark, folder, "friend_responses", [
        (1, 1, T1, None, '{"error_code": 6}'), (2, 1, T2, CUT_OFF, None), (3, 2, T1, None, '{"error_code": 30}'),
        (4, 3, T1, None, '{"error_code": 6}'), (5, 3, T2, '{"count": 0, "items": []}', None), (6, 9, T1, None, '{"error_code": 6}')],
        "request_id long, user_id long, fetched_at timestamp_ntz, body string, error string")
    _write(spark, folder, "albums", [(-5, 7, "a", 2001, T1, T1), (5, 8, "b", 0, T1, T1)],
           "owner_id long, album_id long, title string, size int, updated_at timestamp_ntz, fetched_at timestamp_ntz")
    _write(spark, folder, "photo_pages", [(-5, 7, 0, T1, '{"items": []}'), (-5, 7, 1000, T1, ERROR), (5, 8, 0, T1, CUT_OFF)],
           "owner_id long, album_id long, page_offset int, fetched_at timestamp_ntz, body string")
    _write(spark, folder, "films", [(1, "x", 2000, "u/"), (2, "y", 2001, "v/")], "film_id long, title string, year int, url string")
    _write(spark, folder, "review_pages", [
        (1, 1, "u", T1, COUNTER % 450 + REVIEW), (1, 2, "u", T1, "blocked"), (1, 2, "u", T2, ""), (2, 4, "v", T1, "blocked")],
        "film_id long, page_no int, url string, fetched_at timestamp_ntz, html string")


def test_each_source(spark, scratch_dir):
    _tables(spark, scratch_dir)
    found = collection.collection_refetch_plan(spark, scratch_dir)
    assert sorted(map(tuple, found.collect())) == [
        ("friends", "1", 0, 2), ("friends", "4", 0, 0), ("friends", "9", 0, 1),
        ("members", "kinoman_daily", 1000, 2), ("members", "kinoman_daily", 2000, 0), ("members", "kinoman_daily", 7000, 1),
        ("photos", "-5_7", 1000, 1), ("photos", "-5_7", 2000, 0), ("photos", "5_8", 0, 1),
        ("reviews", "1", 2, 2), ("reviews", "1", 3, 0), ("reviews", "2", 4, 1)]


def test_stored_tables_match_sql(spark, tables_dir):
    con = duckdb.connect()
    for name in ("member_pages", "friend_responses", "albums", "photo_pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    want = con.execute(collection.REFETCH_WITHOUT_REVIEWS_SQL).fetchall()
    found = collection.collection_refetch_plan(spark, tables_dir).filter("source != 'reviews'").collect()
    assert want and sorted(map(tuple, found)) == sorted(want)
