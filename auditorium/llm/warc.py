"""Web archives: writing pages as WARC records and reading them back in parallel.

A record starts with a version line, but so may a passage inside a page. To
read an archive from many places at once, tasks take every such line as the
possible start of a record and follow the chain of record lengths from it to
the end of their block. Pointer jumping over these chains, from the start of
each file, then tells where records really start in every block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditorium.session import materialize, shared_dir, ship_package

VERSION = b"WARC/1.0\r\n"
HEAD_END = b"\r\n\r\n"
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
BLOCK_BYTES = 8 << 20
_STEP = 1 << 10  # bytes looked at in one go to find the end of a record's header
_BATCH_BYTES = 8 << 20
_FIELD = re.compile(rb"^([\w-]+):[ \t]*(.*?)[ \t]*$", re.M)


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, five hex digits to four base-32 digits at a time."""
    digest = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, *, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 100_000) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id is kept as a response and the others refer to it;
    their HTTP header still gives the length of the full payload.
    A null html is an empty payload. Line breaks in a url become spaces. Rows
    that repeat the largest page_id are all responses, as are those without
    page_id; other columns are left out.
    """
    page = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s+", " ").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", sha1_base32(F.col("html").cast("binary")))
    copies = page.filter(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1 and kept is not null").drop("n")
    # written first: where few pages repeat, its size tells Spark to leave the pages where they are
    page = page.join(materialize(copies, "equal-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("kept"), F.lit(False))
    body = F.concat(F.lit(HTTP_HEAD), F.octet_length("html").cast("string"), F.lit(HEAD_END.decode()),
                    F.when(revisit, "").otherwise(F.col("html")))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    head = F.concat(
        F.lit(VERSION.decode()), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        field("WARC-Date", date), field("WARC-Target-URI", F.col("url")),
        field("Content-Type", "application/http; msgtype=response"),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            field("WARC-Profile", "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
            field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("kept").cast("string"), F.lit(">"))))).otherwise(""),
        field("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"))
    page.select(F.concat(head, body).alias("value")).write.option("lineSep", RECORD_END).option(
        "maxRecordsPerFile", records_per_file).text(path)


def _open(path: str) -> pa.NativeFile:
    files, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return files.open_input_file(inner)


class Block:
    """A stretch of a file held in memory; bytes outside it are read from the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.start, self.data = file, start, file.read_at(end - start, start)

    def read_at(self, n: int, at: int) -> bytes:
        begin = at - self.start
        return self.data[begin:begin + n] if 0 <= begin <= len(self.data) - n else self.file.read_at(n, at)


def _fields(head: bytes) -> dict[str, str]:
    return {k.decode().lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(head.replace(b"\r\n", b"\n"))}


def read_head(file: pa.NativeFile | Block, at: int, size: int) -> tuple[dict[str, str], int, int] | None:
    """Header fields of the record at ``at``, where its block starts and the next record; None if it is no record."""
    head = b""
    while HEAD_END not in head:
        more = file.read_at(min(_STEP, size - at - len(head)), at + len(head)) if at + len(head) < size else b""
        if not more:
            return None
        head += more
        if not head.startswith(VERSION[:len(head)]):
            return None
    head = head[:head.index(HEAD_END)]
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    body = at + len(head) + len(HEAD_END)
    return fields, body, body + int(length) + len(RECORD_END)


def _chains(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each version line of a block to the first record start behind the block on its chain."""
    for batch in blocks:
        for row in batch.to_pylist():
            with _open(row["path"]) as file:
                end = min(row["start"] + row["bytes"], row["length"])
                block = Block(file, row["start"], min(end + len(VERSION) - 1, row["length"]))
                starts = [row["start"] + m.start() for m in re.finditer(re.escape(VERSION), block.data)]
                leaves: dict[int, int] = {}
                for at in reversed(starts):
                    if found := read_head(block, at, row["length"]):
                        leaves[at] = leaves.get(found[2], found[2]) if found[2] < end else found[2]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]] * len(leaves), pa.string()), pa.array(leaves.keys(), pa.int64()),
                     pa.array(leaves.values(), pa.int64())], names=["path", "at", "leaves_to"])


_RECORD = pa.schema([("path", pa.string()), ("at", pa.int64()), ("type", pa.string()), ("record_id", pa.string()),
                     ("url", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()), ("full_bytes", pa.int64()),
                     ("payload", pa.binary())])


def _records(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from an entry to the end of its block."""
    for batch in entries:
        for row in batch.to_pylist():
            rows, held, at = [], 0, row["at"]
            end = min((at // row["bytes"] + 1) * row["bytes"], row["length"])
            with _open(row["path"]) as file:
                block = Block(file, at, end)
                while at < end and (found := read_head(block, at, row["length"])):
                    fields, body, following = found
                    content = block.read_at(following - len(RECORD_END) - body, body)
                    http, _, payload = content.partition(HEAD_END) if content.startswith(b"HTTP/") else (b"", b"", content)
                    full = _fields(http).get("content-length", "") if fields.get("warc-type") == "revisit" else str(len(payload))
                    rows.append({"path": row["path"], "at": at, "type": fields.get("warc-type"),
                                 "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"),
                                 "refers_to": fields.get("warc-refers-to"), "digest": fields.get("warc-payload-digest"),
                                 "full_bytes": int(full) if full.isascii() and full.isdigit() else None, "payload": payload})
                    held, at = held + len(payload), following
                    if held >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)


def read_archives(spark: SparkSession, path: str, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All records of the uncompressed WARC files in the folder ``path``.

    Returns path, at (offset in the file), type, record_id, url, refers_to,
    digest, full_bytes and payload. ``full_bytes`` is the payload's length, of
    a revisit that of the page it saw (null if its header lacks it). A file is read up to its first broken record; a text
    inside a record that looks like another record is part of that record.
    """
    ship_package(spark)
    shared_dir(spark)  # checkpoints need it
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "length")
    total = files.agg(F.sum(F.ceil(F.col("length") / block_bytes)), F.max(F.ceil(F.col("length") / block_bytes))).first()
    blocks, longest = total[0] or 1, total[1] or 1
    cut = files.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))).alias("start"),
                       F.lit(block_bytes).alias("bytes")).repartition(blocks)
    jumps = cut.mapInArrow(_chains, "path string, at long, leaves_to long").checkpoint()
    reached = files.select("path", F.lit(0).cast("long").alias("at"))
    hops = 1
    while hops < longest:  # a chain enters each block of its file at most once
        step = jumps.withColumnRenamed("leaves_to", "next")
        reached = reached.unionByName(reached.join(step, ["path", "at"]).select("path", F.col("next").alias("at"))).checkpoint()
        hops *= 2
        if hops < longest:
            onward = jumps.select("path", F.col("at").alias("leaves_to"), F.col("leaves_to").alias("next"))
            jumps = jumps.join(onward, ["path", "leaves_to"]).select("path", "at", F.col("next").alias("leaves_to")).checkpoint()
    entries = reached.join(files, "path").filter("at < length").select("*", F.lit(block_bytes).alias("bytes"))
    return entries.repartition(blocks).mapInArrow(
        _records, "path string, at long, type string, record_id string, url string, refers_to string, digest string, "
        "full_bytes long, payload binary")
