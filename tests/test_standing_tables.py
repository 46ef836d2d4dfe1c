"""Which files a merge writes, and that the table stays whole."""

import datetime as dt
import glob
import json

from auditorium.plans import history
from auditorium.plans.standing import StandingTable

PAGES = "group_id string, page_offset long, fetched_at timestamp_ntz, body string"
LISTS = "request_id long, user_id long, fetched_at timestamp_ntz, body string, error string"


def _pages(spark, days):
    return spark.createDataFrame([("g", 0, dt.datetime(2023, 1, day), json.dumps({"items": [{"id": i} for i in ids]}))
                                  for day, ids in days.items()], PAGES)


def _buckets(root, table):
    return {path: open(path, "rb").read() for path in glob.glob(f"{root}/{table}/*/bucket=*/*.parquet")}


def test_one_new_member_rewrites_one_bucket(spark, scratch_dir):
    days = {1: range(500)}
    history.merge_member_days(spark, _pages(spark, days), scratch_dir)
    before = _buckets(scratch_dir, "members")
    assert len(before) == 16
    days[2] = [1000]
    found = history.merge_member_days(spark, _pages(spark, days), scratch_dir)
    after = _buckets(scratch_dir, "members")
    assert {path: after[path] for path in before} == before and len(after) == 17
    assert sorted(r.id for r in found.collect()) == [*range(500), 1000]


def test_bucket_that_gets_empty(spark, scratch_dir):
    def lists(*rows):
        return spark.createDataFrame([(i, user, dt.datetime(2023, month, 1), json.dumps({"items": ids}), None)
                                      for i, (month, user, ids) in enumerate(rows)], LISTS)

    first = (1, 7, [8, 9])
    assert history.merge_friend_months(spark, lists(first), scratch_dir).count() == 2
    assert history.merge_friend_months(spark, lists(first, (2, 7, [])), scratch_dir).count() == 0
    more = lists(first, (2, 7, []), (12, 7, [5]), (3, 6, [1]), (5, 6, [1, 2]), (4, 6, []))
    together = history.merge_friend_months(spark, more, scratch_dir).collect()
    apart = history.merge_friend_months(spark, more, f"{scratch_dir}/apart", months_per_commit=1).collect()
    assert sorted(together) == sorted(apart) and sorted((r.user_id, r.friend_id) for r in apart) == [(6, 1), (6, 2), (7, 5)]


def test_files_of_a_merge_that_was_never_logged(spark, scratch_dir):
    days = {1: range(20)}
    history.merge_member_days(spark, _pages(spark, days), scratch_dir)
    spark.range(5).selectExpr("id", "3 as bucket").write.partitionBy("bucket").parquet(f"{scratch_dir}/members/2023-01-02_1")
    days[2] = range(10, 30)
    found = history.merge_member_days(spark, _pages(spark, days), scratch_dir)
    assert {r.id: r.batches_seen for r in found.collect()} == {i: 1 + (10 <= i < 20) for i in range(30)}


def test_number_of_buckets_stays(spark, scratch_dir):
    rows = spark.range(100)
    table = StandingTable(spark, scratch_dir, "id", 4)
    table.commit(["a"], table.touched(rows), {"t": rows})
    again = StandingTable(spark, scratch_dir, "id", 9)
    assert again.buckets == 4 and again.merged == ["a"] and again.read("t", rows.schema).count() == 100
