"""Rows that arrive late, and inputs that stored tables happen not to hold."""

import datetime as dt
import json

from pyspark.sql import functions as F

from auditorium.functions.links import album_ref
from auditorium.functions.people import bdate_form
from auditorium.operators.audience import age_histogram
from auditorium.plans import history
from auditorium.sources.members import member_page_rejects, member_scan
from auditorium.streaming.chat_replies import append_new_replies

PAGES = "group_id string, page_offset long, fetched_at timestamp_ntz, body string"
LISTS = "request_id long, user_id long, fetched_at timestamp_ntz, body string, error string"


def _page(hour, *ids):
    return ("g", 0, dt.datetime(2023, 1, 5, hour), json.dumps({"count": len(ids), "items": [{"id": i, "sex": hour} for i in ids]}))


def test_members_of_a_merged_day_that_gets_more_pages(spark, scratch_dir):
    pages = [_page(9, 1, 2), _page(15, 2, 3)]
    whole = history.merge_member_days(spark, spark.createDataFrame(pages, PAGES), f"{scratch_dir}/whole").collect()
    history.merge_member_days(spark, spark.createDataFrame(pages[:1], PAGES), f"{scratch_dir}/late")
    for _ in range(2):
        late = history.merge_member_days(spark, spark.createDataFrame(pages, PAGES), f"{scratch_dir}/late").collect()
        assert sorted(late) == sorted(whole) and {r.id: r.batches_seen for r in late} == {1: 1, 2: 1, 3: 1}


def test_friend_lists_of_a_merged_month_that_gets_more_responses(spark, scratch_dir):
    rows = [(i, user, dt.datetime(2023, 1, day), json.dumps({"count": len(ids), "items": ids}), None)
            for i, (user, day, ids) in enumerate([(1, 3, [5]), (1, 20, [6, 7]), (2, 21, [8]), (1, 10, [9])])]
    history.merge_friend_months(spark, spark.createDataFrame(rows[:1], LISTS), scratch_dir)
    for _ in range(2):
        got = history.merge_friend_months(spark, spark.createDataFrame(rows, LISTS), scratch_dir).collect()
        assert sorted((r.user_id, r.friend_id) for r in got) == [(1, 6), (1, 7), (2, 8)]


def test_bodies_with_other_text_or_null_errors(spark):
    good = '{"count": 1, "items": [{"id": 1}]}'
    bodies = [good, good + " trailing", good + good, '{"error": null}', '{"count": 0}']
    pages = spark.createDataFrame([("g", i, dt.datetime(2023, 1, 5), b) for i, b in enumerate(bodies)], PAGES)
    assert [r.page_offset for r in member_scan(pages).collect()] == [0]
    assert {r.page_offset: r.reason for r in member_page_rejects(pages).collect()} == {
        1: "unparsable", 2: "unparsable", 3: "service_error", 4: "no_items"}


def test_patterns_end_with_the_text(spark):
    row = spark.range(1).select(bdate_form(F.lit("15.12\n")).alias("date"), album_ref(F.lit("x/album-1_2\n?a")).alias("a"),
                                bdate_form(F.lit("15.12")).alias("good")).first()
    assert (row.date, row.good, row.a.valid) == ("other", "day_month", False)


def test_histogram_counts_members_of_unknown_sex(spark):
    rows = spark.createDataFrame([("c", i, None, "1.1.2000", None) for i in range(3)],
                                 "cohort string, id long, sex int, bdate string, city_title string")
    assert sum(r.members for r in age_histogram(rows).collect()) == 3
