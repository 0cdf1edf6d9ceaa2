"""The producer as a stream: a synthetic payment feed at a chosen rate.

The rate source spreads row generation over ``num_partitions`` tasks and
numbers rows from 0 without gaps; the payment fields come from the seeded
generator, so a row's values depend only on its id and the seed.  Output
goes to a file sink, whose commit log makes every written batch whole:
stopping the query never leaves a partial row behind.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytally.functions.json_codec import payment_message
from paytally.sources import generator


def published_messages(feed: DataFrame) -> DataFrame:
    """Feed rows as topic messages: a one-element JSON array and its publish time."""
    return feed.select(payment_message().alias("value"), F.col("record_ts"))


def start_feed(
    spark: SparkSession,
    out: str,
    rows_per_second: int = 1,
    seed: int = 0,
    num_partitions: int | None = None,
    publish: bool = False,
) -> StreamingQuery:
    """Write the feed (or, with ``publish``, its messages) to ``out`` until stopped."""
    feed = generator.payment_feed_stream(spark, rows_per_second, seed, num_partitions)
    rows = published_messages(feed) if publish else feed
    return (
        rows.writeStream.format("parquet")
        .option("path", os.path.join(out, "data"))
        .option("checkpointLocation", os.path.join(out, "_checkpoint"))
        .trigger(processingTime="1 second")
        .start()
    )


def written_feed(spark: SparkSession, out: str) -> DataFrame:
    """The rows of every committed batch (the sink's log skips partial output)."""
    return spark.read.parquet(os.path.join(out, "data"))
