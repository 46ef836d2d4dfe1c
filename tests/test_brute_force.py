"""Ingestion of the stored tables compared with plain-Python readings of them."""

import json
import os

import pyarrow.parquet as pq

from auditorium.plans import audience, friends, media


def table(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def parse_object(body):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_members_match_python(spark, tables_dir):
    best = {}
    for row in table(tables_dir, "member_pages"):
        page = parse_object(row["body"])
        if not page or not isinstance(page.get("items"), list):
            continue
        for pos, item in enumerate(page["items"]):
            if item.get("id") is None:
                continue
            key = (row["group_id"], item["id"])
            order = (row["fetched_at"], row["page_offset"], pos)
            if key not in best or order > best[key][0]:
                city = (item.get("city") or {}).get("title")
                best[key] = (order, (item.get("sex"), item.get("bdate"), city if city != "" else None,
                                     "deactivated" in item, item.get("is_closed")))
    want = {k: v[1] for k, v in best.items()}
    got = {(r["group_id"], r["id"]): (r["sex"], r["bdate"], r["city_title"], r["deactivated"], r["is_closed"])
           for r in audience.load_members(spark, tables_dir).collect()}
    assert got == want
    sizes = {r["cohort"]: r["members"] for r in audience.cohort_sizes(spark, tables_dir).collect()}
    a = {i for g, i in want if g == audience.GROUP_A}
    b = {i for g, i in want if g == audience.GROUP_B}
    assert sizes == {"A": len(a), "B": len(b), "both": len(a & b)}


def test_friend_links_match_python(spark, tables_dir):
    latest = {}
    for row in table(tables_dir, "friend_responses"):
        body = parse_object(row["body"]) if row["error"] is None else None
        if not body or not isinstance(body.get("items"), list):
            continue
        order = (row["fetched_at"], row["request_id"])
        if row["user_id"] not in latest or order > latest[row["user_id"]][0]:
            latest[row["user_id"]] = (order, body["items"])
    want = {(u, f) for u, (_, items) in latest.items() for f in items[:10000] if f is not None}
    got = {(r["user_id"], r["friend_id"]) for r in friends.friend_scan(spark, tables_dir).collect()}
    assert got == want


def test_photos_match_python(spark, tables_dir):
    chosen = {}
    for row in table(tables_dir, "photo_pages"):
        page = parse_object(row["body"])
        if not page or not isinstance(page.get("items"), list):
            continue
        key = (row["owner_id"], row["album_id"], row["page_offset"])
        order = (row["fetched_at"], row["body"].encode("utf-32-be"))
        if key not in chosen or order > chosen[key][0]:
            chosen[key] = (order, page["items"])
    want = {}
    for (owner, album, offset), (_, items) in chosen.items():
        for i, item in enumerate(items, 1):
            sizes = item.get("sizes")
            k = (owner, album, item["id"])
            row = (offset + i, len(sizes) if sizes is not None else None,
                   sizes[0]["url"] if sizes else None, sizes[-1]["url"] if sizes else None)
            if k not in want or row[0] < want[k][0]:
                want[k] = row
    got = {(r["owner_id"], r["album_id"], r["photo_id"]): (r["pos"], r["n_sizes"], r["first_url"], r["last_url"])
           for r in media.photo_scan(spark, tables_dir).collect()}
    assert got == want


def test_member_snapshot_matches_python(spark, tables_dir, scratch_dir):
    from pyspark.sql import functions as F

    from auditorium.plans import history
    seen = {}
    for row in table(tables_dir, "member_pages"):
        page = parse_object(row["body"])
        if not page or not isinstance(page.get("items"), list):
            continue
        for item in page["items"]:
            if item.get("id") is None:
                continue
            s = seen.setdefault((row["group_id"], item["id"]), {"times": [], "days": set()})
            s["times"].append(row["fetched_at"])
            s["days"].add(row["fetched_at"].date())
    want = {k: (min(v["times"]), max(v["times"]), len(v["days"])) for k, v in seen.items()}
    pages = spark.read.parquet(os.path.join(tables_dir, "member_pages.parquet"))
    daily = history.merge_member_days(spark, pages, f"{scratch_dir}/daily", days_per_commit=1)
    got = {(r["group_id"], r["id"]): (r["first_seen"], r["last_seen"], r["batches_seen"]) for r in daily.collect()}
    assert got == want
    # a run stopped after the first days resumes and ends with the same table
    first_days = sorted({v for s in seen.values() for v in s["days"]})[:3]
    early = pages.filter(F.to_date("fetched_at").isin(*first_days))
    history.merge_member_days(spark, early, f"{scratch_dir}/resumed", days_per_commit=2)
    resumed = history.merge_member_days(spark, pages, f"{scratch_dir}/resumed", days_per_commit=5)
    assert resumed.exceptAll(daily).count() == 0 and daily.exceptAll(resumed).count() == 0
