"""Loading the stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def splits(df: DataFrame) -> int:
    """In how many parts Spark reads a stored table; grows with its size."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access don't tell
        return df.select(F.spark_partition_id()).distinct().count()


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer partitions than there are cores.

    Stored responses are parsed row by row (JSON, HTML); a table kept in one
    or two large files would otherwise be parsed by one or two tasks. Large
    inputs already come in many splits and pass through unchanged, so no
    shuffle is added where it would cost more than it saves.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan's own splits
        return df
    return df.repartition(cores) if parts < cores else df
