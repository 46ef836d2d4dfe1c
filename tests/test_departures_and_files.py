"""Members that leave between fetches, stored files against the log, and repeated download runs."""

import datetime as dt
import json

from auditorium.operators.media import verify_files
from auditorium.plans.history import departures
from auditorium.plans.media import run_album_download

T0 = dt.datetime(2023, 1, 1)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_departures_skip_fetches_with_lost_pages(spark):
    members = spark.createDataFrame([("g", i, T0) for i in (1, 2, 3)] + [("h", 1, T0)],
                                    "group_id string, id long, last_seen timestamp_ntz")
    pages = [("g", 2, 0, _at(2), [1, 2]), ("g", 2, 0, _at(3), [1, 2, 2]), ("g", 3, 0, _at(4), [2]), ("g", 3, 9, _at(4), None),
             ("g", 4, 0, _at(5), [3]), ("g", 4, 9, _at(5), None), ("g", 4, 9, _at(6), [2])]
    recrawls = spark.createDataFrame([(g, n, o, t, '{"count": 1, "ite' if i is None else json.dumps({"items": i}))
                                      for g, n, o, t, i in pages],
                                     "group_id string, crawl_no int, page_offset long, fetched_at timestamp_ntz, body string")
    assert sorted(tuple(r) for r in departures(members, recrawls).collect()) == [
        ("g", 1, 4, _at(3), False), ("g", 3, 2, T0, True)]


def test_file_states(spark):
    paths = spark.createDataFrame([(1, 1, i, f"saved/album1_1/{name}") for i, name in
                                   enumerate(["a", "a", "b", "c", "d", "e", "f"])],
                                  "owner_id long, album_id long, photo_id long, path string")
    tries = [(0, "ok", 5, 2), (1, "ok", 7, 1), (2, "ok", 4, 1), (3, "ok", 4, 1), (4, "ok", None, 1), (5, "ok", 1, 1), (6, "failed", 1, 1)]
    attempts = spark.createDataFrame([(n, 1, 1, p, s, b, _at(h)) for n, (p, s, b, h) in enumerate(tries)],
                                     "attempt_id long, owner_id long, album_id long, photo_id long, status string, "
                                     "bytes long, started_at timestamp_ntz")
    files = [("a", 5, 1), ("b", 9, 1), ("b", 3, 2), ("c", 0, 1), ("d", 2, 1), ("f", 1, 1)]
    stored = spark.createDataFrame([(1, 1, n, s, _at(h)) for n, s, h in files],
                                   "owner_id long, album_id long, file_name string, size long, modified_at timestamp_ntz")
    got = {r.file_name: (r.photo_id, r.expected, r.stored, r.status) for r in verify_files(stored, attempts, paths).collect()}
    assert got == {"a": (0, 5, 5, "ok"), "b": (2, 4, 3, "truncated"), "c": (3, 4, 0, "empty"), "d": (4, None, 2, "unknown"),
                   "e": (5, 1, None, "missing"), "f": (None, None, 1, "unlogged")}


def test_second_run_fetches_only_what_is_missing(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 1, i, f"u{i}", f"p{i}") for i in range(4)],
                                 "owner_id long, album_id long, photo_id long, url string, path string")

    def first(url):
        if url == "u3":
            raise OSError("down")
        return b"x" * 10

    def second(url):
        return b"second"

    log = run_album_download(spark, rows, scratch_dir, first, 2)
    assert sorted((r.photo_id, r.ok, r.bytes) for r in log.collect()) == [(0, True, 10), (1, True, 10), (2, True, 10), (3, False, None)]
    log = run_album_download(spark, rows, scratch_dir, second, 2)
    assert sorted((r.photo_id, r.ok, r.bytes) for r in log.collect()) == [(0, True, 10), (1, True, 10), (2, True, 10), (3, True, 6)]
