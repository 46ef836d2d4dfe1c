import json
import os
import random

from pyspark.sql import functions as F

from auditorium.functions.links import album_ref, photo_path
from auditorium.functions.paging import page_count
from auditorium.operators import media
from auditorium.sources.fetch import UrlFetcher, fetch_photos
from auditorium.sources.photos import photo_scan


def test_album_refs(spark):
    urls = ["https://social.example/album-7_42", "  http://m.social.example/album5_6/?x=1 ",
            "https://social.example/albums-12", "https://social.example/album-12_",
            "https://social.example/album99999999999999999999_1", "album1_2//"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [tuple(r[0]) for r in df.select(album_ref(F.col("u"))).collect()]
    assert got == [(-7, 42, True), (5, 6, True), (None, None, False), (None, None, False),
                   (None, None, False), (1, 2, True)]


def test_paths_and_pages(spark):
    df = spark.createDataFrame([(-7, 42, "https://example.com/a/b.jpg?s=1")], "o long, a long, u string")
    row = df.select(photo_path(F.col("o"), F.col("a"), F.col("u")),
                    photo_path(F.col("o"), F.col("a"), F.col("u"), False)).collect()[0]
    assert tuple(row) == ("saved/album-7_42/b.jpg", "saved/album-7_42/b.jpg?s=1")
    totals = spark.createDataFrame([(0,), (999,), (1000,), (1001,)], "n long")
    ceil = [r[0] for r in totals.select(page_count(F.col("n"), 1000, "ceil")).collect()]
    floor = [r[0] for r in totals.select(page_count(F.col("n"), 1000, "floor_plus_one")).collect()]
    assert ceil == [0, 1, 1, 2] and floor == [1, 1, 2, 2]


def test_scan_progress_and_manifest(spark):
    def item(pid, sizes):
        return {"album_id": 2, "date": 0, "id": pid, "owner_id": -1,
                "sizes": [{"url": u} for u in sizes], "text": ""}
    import datetime as dt
    t = dt.datetime(2022, 12, 1)
    p0 = json.dumps({"count": 3, "items": [item(10, ["s/a.jpg?1", "x/a.jpg?2"]), item(11, [])]})
    p1 = json.dumps({"count": 3, "items": [item(11, []), item(12, ["x/a.jpg"])]})
    pages = spark.createDataFrame([(-1, 2, 0, t, p0), (-1, 2, 2, t, p1), (-1, 2, 2, t, '{"items": [')],
                                  "owner_id long, album_id long, page_offset int, fetched_at timestamp_ntz, body string")
    photos = photo_scan(pages)
    got = {r["photo_id"]: (r["pos"], r["n_sizes"], r["first_url"], r["last_url"]) for r in photos.collect()}
    assert got == {10: (1, 2, "s/a.jpg?1", "x/a.jpg?2"), 11: (2, 0, None, None), 12: (4, 1, "x/a.jpg", "x/a.jpg")}
    albums = spark.createDataFrame([(-1, 2, 4, t), (-1, 2, 8, t - dt.timedelta(days=1))],
                                   "owner_id long, album_id long, size int, fetched_at timestamp_ntz")
    prog = {r["photo_id"]: (r["n"], r["progress"]) for r in media.album_progress(photos, albums.filter("size = 4")).collect()}
    assert prog == {10: (1, 25.0), 11: (2, 50.0), 12: (3, 75.0)}
    man = media.manifest(photos, albums.filter("size = 4"))
    assert sorted(r["photo_id"] for r in man.collect()) == [10, 12]
    coll = media.path_collisions(man).collect()
    assert [(r["path"], r["photo_ids"]) for r in coll] == [("saved/album-1_2/a.jpg", [10, 12])]


def test_fetch_records_failures(spark, scratch_dir):
    good = os.path.join(scratch_dir, "p1.jpg")
    with open(good, "wb") as fh:
        fh.write(b"\x89fake-bytes")
    rows = spark.createDataFrame([(1, 2, 3, f"file://{good}", "saved/a/p1.jpg"),
                                  (1, 2, 4, f"file://{scratch_dir}/missing.jpg", "saved/a/m.jpg"),
                                  (1, 2, 5, None, "saved/a/none.jpg")],
                                 "owner_id long, album_id long, photo_id long, url string, path string")
    out = {r["photo_id"]: r for r in fetch_photos(rows, UrlFetcher(schemes=("file",)), 2).collect()}
    assert out[3]["ok"] and bytes(out[3]["content"]) == b"\x89fake-bytes" and out[3]["bytes"] == 11
    assert not out[4]["ok"] and out[4]["error"] and out[4]["content"] is None
    assert not out[5]["ok"]
    refused = fetch_photos(rows.limit(1), UrlFetcher(), 1).collect()[0]
    assert not refused["ok"] and "scheme" in refused["error"]


def test_fetch_summary_and_resume(spark):
    import datetime as dt
    t = dt.datetime(2023, 1, 1)
    attempts = spark.createDataFrame([
        (1, 1, -1, 2, 10, t, "timeout"), (2, 2, -1, 2, 10, t + dt.timedelta(1), "ok"),
        (3, 1, -1, 2, 11, t, None), (4, 1, 5, 6, 1, t, "http_error")],
        "attempt_id long, run_id long, owner_id long, album_id long, photo_id long, started_at timestamp_ntz, status string")
    albums = spark.createDataFrame([(-1, 2, 4, t)], "owner_id long, album_id long, size int, fetched_at timestamp_ntz")
    rows = {(r["owner_id"], r["album_id"]): tuple(r)[2:] for r in media.fetch_summary(attempts, albums).collect()}
    assert rows == {(-1, 2): (4, 2, 1, 1, 3, 1), (5, 6): (None, 1, 0, 1, 1, 0), (None, None): (4, 3, 1, 2, 4, 1)}
    manifest = spark.createDataFrame([(-1, 2, 10, "u", "p"), (-1, 2, 11, "u", "p"), (-1, 2, 12, "u", "p")],
                                     "owner_id long, album_id long, photo_id long, url string, path string")
    todo = {r["photo_id"]: (r["prior_attempts"], r["last_status"]) for r in media.resume_list(manifest, attempts).collect()}
    assert todo == {11: (1, None), 12: (0, None)}


def test_download_run_commits_bytes_once(spark, scratch_dir):
    from auditorium.plans.media import run_album_download
    paths = []
    for i in range(3):
        path = os.path.join(scratch_dir, f"img{i}.jpg")
        with open(path, "wb") as fh:
            fh.write(bytes([i]) * (i + 1))
        paths.append(path)
    rows = [(-1, 2, 10 + i, f"file://{p}", f"saved/album-1_2/img{i}.jpg") for i, p in enumerate(paths)]
    rows.append((-1, 2, 99, f"file://{scratch_dir}/gone.jpg", "saved/album-1_2/gone.jpg"))
    manifest = spark.createDataFrame(rows, "owner_id long, album_id long, photo_id long, url string, path string")
    log = run_album_download(spark, manifest, f"{scratch_dir}/run", UrlFetcher(schemes=("file",)), 2)
    got = {r["photo_id"]: (r["ok"], r["bytes"]) for r in log.collect()}
    assert got == {10: (True, 1), 11: (True, 2), 12: (True, 3), 99: (False, None)}
    store = spark.read.parquet(f"{scratch_dir}/run/store").filter("ok")
    assert sorted(bytes(r["content"]) for r in store.collect()) == [b"\x00", b"\x01\x01", b"\x02\x02\x02"]


def test_numbers_run_on_over_stretches_of_positions(spark):
    rng = random.Random(9)
    photos = [(owner, 1, i, rng.randrange(1, 60)) for owner in (1, 2) for i in range(100)]
    want = {(owner, i): n for owner in (1, 2) for n, (_, i) in enumerate(
        sorted((pos, i) for o, _, i, pos in photos if o == owner), 1)}
    rows = spark.createDataFrame(photos, "owner_id long, album_id long, photo_id long, pos long")
    found = media.numbered_photos(rows, page_size=10)
    assert {(r.owner_id, r.photo_id): r.n for r in found.collect()} == want
