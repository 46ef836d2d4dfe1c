"""Standing tables updated batch by batch, of which each batch rewrites only a part.

A table's rows are dealt into a fixed number of buckets by a key. Merging a
batch reads the buckets that hold its keys, writes them anew under
``{root}/{table}/{batch}/bucket={n}``, and then appends to the log at
``{root}/_log`` which batch now holds each of them. The other buckets stay
where they are, so the work follows the batch and not the table. No written
file is ever replaced once it is logged; a job that stopped part-way goes on
at the first batch not in the log, and merging a logged batch changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One row for each merged batch, and one for each bucket that it wrote; ``version`` is null where a bucket got empty.
LOG_SCHEMA = "step long, batch string, buckets int, table string, bucket int, version string"


class StandingTable:
    """Tables below ``root`` that are merged together, dealt into ``buckets`` buckets by the column ``key``.

    Choose as many buckets as make each fit one task. A table keeps the
    number that it was made with.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 16):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        self.merged: list[str] = []
        self.places: dict[str, dict[int, str | None]] = {}
        try:
            log = spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log").orderBy("step").collect()
        except AnalysisException:
            return
        for row in log:
            self.buckets = row.buckets
            if row.table is None:
                self.merged.append(row.batch)
            else:
                self.places.setdefault(row.table, {})[row.bucket] = row.version

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, batch: DataFrame) -> list[int]:
        """Buckets that the rows of a batch belong to."""
        return [row[0] for row in batch.select(self.bucket()).distinct().collect()]

    def read(self, table: str, schema: T.StructType, only: list[int] | None = None) -> DataFrame:
        """The table as merged so far, or only some of its buckets."""
        paths = [f"{self.root}/{table}/{version}/bucket={bucket}" for bucket, version in self.places.get(table, {}).items()
                 if version and (only is None or bucket in only)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, batches: list[str], touched: list[int], tables: dict[str, DataFrame]) -> None:
        """Write the touched buckets of each table anew and log all ``batches`` that they now hold.

        Several batches may be merged into one version; each is logged, so
        each is still applied once.
        """
        version, step = batches[-1], len(self.merged)
        log = [(step + i, batch, self.buckets, None, None, None) for i, batch in enumerate(batches)]
        for name, rows in tables.items():
            path = f"{self.root}/{name}/{version}"
            rows.withColumn("bucket", self.bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
            written = self.spark.read.schema(T.StructType(rows.schema.fields).add("bucket", T.IntegerType())).parquet(path)
            kept = {row.bucket for row in written.select("bucket").distinct().collect()}
            places = {bucket: version if bucket in kept else None for bucket in touched}
            self.places.setdefault(name, {}).update(places)
            log += [(step + len(batches) - 1, version, self.buckets, name, *place) for place in places.items()]
        self.spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        self.merged += batches
