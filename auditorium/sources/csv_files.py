"""CSV export and reload with the quoting that keeps text intact.

Fields holding the separator, quotes or line breaks are quoted with inner
quotes doubled; white space is never trimmed; NULL and the empty string are
written differently (an empty field versus ``""``) so they survive a round
trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is NULL and a quoted one is the empty string:
    # the parser hands back ``nullValue`` for the former, so it is set to a
    # character that never stands alone in a field, and ``emptyValue`` for the latter.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file set with a header line; no index column."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def read_edges_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge file written with or without a leading unnamed index
    column, dropping the ``(-1, -1)`` placeholder rows some writers add."""
    header = spark.read.options(**READ_OPTIONS).option("header", "false").csv(path).limit(1)
    first = header.collect()
    has_index = bool(first) and first[0][0] in (None, "")
    fields = [T.StructField("user_id", T.LongType()), T.StructField("friend_id", T.LongType())]
    if has_index:
        fields.insert(0, T.StructField("_index", T.LongType()))
    df = read_csv(spark, path, T.StructType(fields))
    return (df.filter(~((F.col("user_id") == -1) & (F.col("friend_id") == -1)))
            .select("user_id", "friend_id"))
