"""Archives: exact round trips, also of pages that hold text in the shape of records."""

import base64
import hashlib

from pyspark.sql import functions as F

from auditorium.llm.warc import read_archives, sha1_base32, write_archives

SCHEMA = "page_id long, url string, html string, digest string"
FAKE = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def _round_trip(spark, rows, path, block_bytes, **options):
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, **options)
    return read_archives(spark, path, block_bytes=block_bytes).collect()


def test_digest_is_base32(spark):
    texts = [b"", b"a", "é".encode(), b"x" * 99]
    got = spark.createDataFrame([(t,) for t in texts], "b binary").select(sha1_base32(F.col("b"))).collect()
    assert [r[0] for r in got] == [base64.b32encode(hashlib.sha1(t).digest()).decode() for t in texts]


def test_round_trip_with_false_records(spark, scratch_dir):
    rows = [(i, f"http://a/{i}\n", f"{i} é {FAKE * (i % 4)}" + "x" * (i * 37 % 900), "d") for i in range(200)]
    rows += [(300, None, None, "d"), (301, "u", "", "d"), (302, "u", FAKE[:-20], "d"), (303, "u", "WARC/1.0\r\n" * 500, "d")]
    for block in (3_000, 1 << 20):
        got = _round_trip(spark, rows, f"{scratch_dir}/{block}", block)
        assert len(got) == len(rows)
        payloads = {int(r.record_id[10:-1]): r.payload.decode() for r in got if r.type == "response"}
        assert payloads == {i: html or "" for i, _, html, _ in rows if i != 300}
        assert [(r.record_id, r.refers_to) for r in got if r.type == "revisit"] == [("<urn:page:300>", "<urn:page:301>")]


def test_equal_payloads(spark, scratch_dir):
    rows = [(i, "u", "same" if i % 2 else "tiny"[:i], "d") for i in range(6)] + [(5, "u", "same", "d"), (None, "u", "same", "d")]
    got = _round_trip(spark, rows, f"{scratch_dir}/w", 1 << 20, least_bytes=4)
    assert sorted((r.record_id, r.type, r.refers_to or "") for r in got) == sorted(
        [("<urn:page:0>", "response", ""), ("<urn:page:2>", "response", ""), ("<urn:page:4>", "response", ""),
         ("<urn:page:>", "response", ""), ("<urn:page:5>", "response", ""), ("<urn:page:5>", "response", ""),
         ("<urn:page:1>", "revisit", "<urn:page:5>"), ("<urn:page:3>", "revisit", "<urn:page:5>")])


def test_no_pages(spark, scratch_dir):
    assert _round_trip(spark, [], f"{scratch_dir}/none", 1 << 20) == []
