import datetime as dt
import os

from pyspark.sql import functions as F
from auditorium.plans import history, friends, audience
from auditorium.plans import reviews as review_plans
from auditorium.sources.csv_files import read_csv, write_csv

# Made-up rules and chat updates for the test.
RULES = [(1, "Привет", "hi"), (2, "Пока", "bye"), (3, "/help", "help"), (4, None, "fallback")]


def message(uid, text, ctype="text", chat=-5, sender=77):
    return (uid, uid, chat, dt.datetime(2022, 10, 1, 12, uid % 60), (sender, False, "n", None, "ru"),
            ctype, text, None if ctype == "text" else "Привет")


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch_dir):
    # Deliberately awkward text made up for the test.
    rows = [(1, 'a,"b"\nc', "", 0.1 + 0.2), (2, None, "  x  ", None), (3, "\r\n\t", None, 1e-300)]
    schema = "id long, t string, u string, x double"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch_dir}/csv"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))) as fh:
        assert fh.readline() == "id,t,u,x\n"


def test_merges_match_full_builds(spark, tables_dir, scratch_dir):
    merged = history.member_snapshot_merge(spark, tables_dir, f"{scratch_dir}/m")
    again = history.member_snapshot_merge(spark, tables_dir, f"{scratch_dir}/m")
    assert merged.exceptAll(again).count() == 0
    members = audience.load_members(spark, tables_dir)
    cols = ["group_id", "id", "sex", "bdate", "city_title"]
    assert merged.select(*cols).exceptAll(members.select(*cols)).count() == 0
    assert members.select(*cols).exceptAll(merged.select(*cols)).count() == 0
    links = history.friend_links_merge(spark, tables_dir, f"{scratch_dir}/f")
    scan = friends.friend_scan(spark, tables_dir)
    assert links.select("user_id", "friend_id").exceptAll(scan).count() == 0
    assert scan.exceptAll(links.select("user_id", "friend_id")).count() == 0


def test_reviews_csv_export(spark, tables_dir, scratch_dir):
    back = review_plans.reviews_csv_export(spark, tables_dir, scratch_dir)
    reviews = review_plans.load_reviews(spark, tables_dir)
    direct = reviews.join(review_plans.sentiment_label(spark, tables_dir), "review_id").select(*review_plans.SCORED_COLUMNS)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
    assert back.filter(F.col("title").isNull()).count() == direct.filter(F.col("title").isNull()).count()


def test_batch_reads_only_its_own_ranges_of_the_outbox(spark, scratch_dir, monkeypatch):
    from auditorium.streaming import chat_replies
    monkeypatch.setattr(chat_replies, "RANGE_IDS", 100)
    outbox = f"{scratch_dir}/outbox"

    def append(ids):
        rows = [(i, 1, 2, 3, "r") for i in ids]
        chat_replies.append_new_replies(spark.createDataFrame(rows, "update_id long, chat_id long, recipient_id long, rule_id long, reply string"), outbox)

    append([5, 5, 99, 100, 950])
    append([])
    append([98, 99, 300])
    assert sorted(r.update_id for r in spark.read.parquet(outbox).collect()) == [5, 98, 99, 100, 300, 950]
    read = chat_replies.answered(spark, outbox, [0, 3, 7])
    assert {path.split("id_range=")[1].split("/")[0] for path in read.inputFiles()} == {"0", "3"}
    assert chat_replies.answered(spark, outbox, [7]) is None
