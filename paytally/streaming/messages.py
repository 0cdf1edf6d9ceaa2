"""Streaming reads and writes of the payment topic itself.

``start_source_copy`` reads the topic from its earliest offset and lands
every message once, unparsed; ``start_value_sink`` writes message values,
without keys, as UTF-8 text; ``start_watermark_report`` carries each
message's record time as event time and reports the stream's watermark.
All keep their position in a checkpoint and resume from it after a restart, and
count a message once however often it is delivered.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paytally.functions.timing import interval_text, micros
from paytally.schemas import MESSAGE_POSITION, MESSAGES
from paytally.streaming import sinks
from paytally.streaming.progress import Progress, each_message_once

VALUES = T.StructType([T.StructField("value", T.StringType())])
WATERMARK_BATCHES = T.StructType(
    [
        T.StructField("max_record_ts", T.TimestampType()),
        T.StructField("messages", T.LongType()),
    ]
)


def _start(df: DataFrame, handler, out: str, available_now: bool) -> StreamingQuery:
    once = each_message_once(handler, Progress(os.path.join(out, "_progress")))
    writer = df.writeStream.foreachBatch(once).option("checkpointLocation", os.path.join(out, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_source_copy(messages: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Land every message once (per src_partition and src_offset), unchanged."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.dropDuplicates(MESSAGE_POSITION), os.path.join(out, "messages"), batch_id)

    return _start(messages, handle, out, available_now)


def landed_messages(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, os.path.join(out, "messages"), MESSAGES)


def start_value_sink(messages: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Write each message's value, without keys, as UTF-8 text (nulls kept)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        values = batch.dropDuplicates(MESSAGE_POSITION).select(F.col("value").cast("string"))
        sinks.write_batch(values, os.path.join(out, "values"), batch_id)

    return _start(messages, handle, out, available_now)


def written_values(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, os.path.join(out, "values"), VALUES)


def start_watermark_report(
    messages: DataFrame, out: str, delay: dt.timedelta | float = 0, available_now: bool = True
) -> StreamingQuery:
    """Track record time as event time; write each batch's newest time and size.

    Spark advances the watermark to the newest record time seen less
    ``delay`` after each batch; a late row cannot move it back.
    """
    watermarked = messages.withWatermark("record_ts", interval_text(delay) if micros(delay) else "0 seconds")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stats = batch.dropDuplicates(MESSAGE_POSITION).agg(
            F.max("record_ts").alias("max_record_ts"), F.count(F.lit(1)).alias("messages")
        )
        sinks.write_batch(stats, os.path.join(out, "batches"), batch_id)

    return _start(watermarked, handle, out, available_now)


def watermark_report(spark: SparkSession, out: str, delay: dt.timedelta | float = 0) -> DataFrame:
    """One row: newest record time, the watermark it implies, and messages read."""
    batches = sinks.read_batches(spark, os.path.join(out, "batches"), WATERMARK_BATCHES)
    return batches.agg(
        F.max("max_record_ts").alias("max_record_ts"),
        F.timestamp_micros(F.unix_micros(F.max("max_record_ts")) - F.lit(micros(delay))).alias("watermark"),
        F.coalesce(F.sum("messages"), F.lit(0)).cast("bigint").alias("messages"),
    )
