"""Fetching photo links on executors.

Fetching has side effects and Spark may run a task twice, so the fetch
returns the bytes as a column and the caller commits them with a normal
DataFrame write. Each link is tried once; a failure is recorded, never
retried, and never stops the job. The number of partitions bounds how
many fetches run at the same time.
"""

from __future__ import annotations

import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ..session import ship_package

FETCH_SCHEMA = ("owner_id bigint, album_id bigint, photo_id bigint, url string, path string, "
                "content binary, ok boolean, error string, bytes bigint")
MAX_BATCH_ROWS = 10_000


class UrlFetcher:
    """Read a link with the standard library; only the listed schemes are allowed."""

    def __init__(self, timeout: float = 30.0, schemes: tuple[str, ...] = ("http", "https")):
        self.timeout = timeout
        self.schemes = schemes

    def __call__(self, url: str) -> bytes:
        scheme = urllib.parse.urlsplit(url).scheme.lower()
        if scheme not in self.schemes:
            raise ValueError(f"scheme {scheme!r} not allowed")
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            return response.read()


def _fetch_batches(fetcher: Callable[[str], bytes], batch_bytes: int):
    keys = ["owner_id", "album_id", "photo_id", "url", "path"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[*keys, "content", "ok", "error", "bytes"])
        return out.astype({"bytes": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for pdf in batches:
            for key in pdf[keys].itertuples(index=False, name=None):
                try:
                    if key[3] is None:
                        raise ValueError("no link")
                    data = fetcher(key[3])
                    rows.append((*key, data, True, None, len(data)))
                    held += len(data)
                except Exception as exc:  # any failure is recorded for this photo only
                    rows.append((*key, None, False, f"{type(exc).__name__}: {exc}", None))
                if held >= batch_bytes or len(rows) >= MAX_BATCH_ROWS:
                    yield frame(rows)
                    rows, held = [], 0
        if rows:
            yield frame(rows)
    return run


def fetch_photos(rows: DataFrame, fetcher: Callable[[str], bytes] | None = None,
                 partitions: int | None = None, batch_bytes: int = 32 << 20) -> DataFrame:
    """Fetch ``url`` of each row; returns path, content, success flag and error.

    ``rows`` needs owner_id, album_id, photo_id, url and path. A task hands
    its photos on once they reach ``batch_bytes``, so it holds that much plus one photo.
    """
    ship_package(rows.sparkSession)
    fetcher = fetcher or UrlFetcher()
    cols = rows.select("owner_id", "album_id", "photo_id", "url", "path")
    if partitions:
        cols = cols.repartition(partitions)
    return cols.mapInPandas(_fetch_batches(fetcher, batch_bytes), FETCH_SCHEMA)
