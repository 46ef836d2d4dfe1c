"""Answer chat messages as they arrive, with the same replies as the batch job.

Routing is stateless: each micro-batch is joined to the (broadcast) rule
table and appended to an outbox keyed by update_id. The sink is idempotent:
a batch drops repeated deliveries and any update already in the outbox, so a
restart that replays a batch, or a copy of an update arriving in a later
batch, never produces a second reply. The outbox is partitioned by ranges of
update_id, and the duplicate check lists and reads only the ranges that the
batch belongs to, however many replies the others hold.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.routing import REPLY_COLUMNS, fallback_rule, matched_rules, route

MESSAGE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("sender", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("language_code", T.StringType()),
    ])),
    T.StructField("content_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("caption", T.StringType()),
])


RANGE = "id_range"
RANGE_IDS = 10_000_000  # consecutive update ids in one part of the outbox
NO_ID = -1  # the part of replies without an update_id


def answered(spark: SparkSession, outbox_path: str, ranges: list[int]) -> DataFrame | None:
    """Update ids in the given ranges of the outbox, None if it holds none of them."""
    parts = f"{outbox_path}/{RANGE}={{{','.join(map(str, ranges))}}}"
    try:
        return spark.read.schema("update_id long").parquet(parts)
    except AnalysisException:
        return None


def append_new_replies(batch: DataFrame, outbox_path: str) -> None:
    """Append the batch's replies whose update_id is not yet in the outbox."""
    spark = batch.sparkSession
    id_range = F.coalesce(F.floor(F.col("update_id") / RANGE_IDS), F.lit(NO_ID)).alias(RANGE)
    # the batch is read twice (its ranges, then the write), so keep it once
    batch = batch.dropDuplicates(["update_id"]).select(*REPLY_COLUMNS, id_range).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranges = [row[0] for row in batch.select(RANGE).distinct().collect()]
        if not ranges:  # an empty part, so that the outbox can be read
            batch.drop(RANGE).write.mode("ignore").parquet(f"{outbox_path}/{RANGE}={NO_ID}")
            return
        seen = answered(spark, outbox_path, ranges)
        new = batch if seen is None else batch.join(seen, "update_id", "left_anti")
        # few files for each part, but more than one task where a part gets many replies
        new.hint("rebalance", RANGE).write.mode("append").partitionBy(RANGE).parquet(outbox_path)
    finally:
        batch.unpersist()


def start_reply_stream(spark: SparkSession, messages_path: str, rules: DataFrame, outbox_path: str,
                       checkpoint_path: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None, once: bool = False) -> StreamingQuery:
    """Start the reply stream over the message files at ``messages_path``.

    With ``available_now`` the stream consumes everything present and stops;
    ``once`` runs a single micro-batch and stops; otherwise it keeps polling
    for new files. The checkpoint records which files are done, so a
    restarted query resumes where it stopped.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(messages_path)
    texts = stream.filter((F.col("content_type") == "text") & F.col("text").isNotNull())
    routed = route(texts, matched_rules(rules), fallback_rule(rules))
    writer = (routed.writeStream
              .foreachBatch(lambda df, _batch_id: append_new_replies(df, outbox_path))
              .option("checkpointLocation", checkpoint_path))
    if once:
        writer = writer.trigger(once=True)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="10 seconds")
    return writer.start()
