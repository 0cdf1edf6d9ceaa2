"""Jobs that check and keep what the summary store overwrites: stored totals and daily closings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally import session
from paytally.operators import bursts, decode, totals
from paytally.plans.batch import stored_snapshot
from paytally.schemas import KEY, TOTAL
from paytally.sources import tables

DAY_MICROS = 86_400_000_000


def consumed_messages(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """The messages below their partition's committed position."""
    positions = committed.select("src_partition", "next_offset")
    return messages.join(positions, "src_partition").filter(F.col("src_offset") < F.col("next_offset")).drop("next_offset")


def totals_audit(stored: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored totals beside the totals of ``payments``, one row per key found in either."""
    kept = stored.select(*KEY, F.col("useTime").alias("stored_use_time"), F.col("totalAmount").cast(TOTAL).alias("stored_total"))
    fed = totals.totals_by_key(payments).select(*KEY, F.col("useTime").alias("fed_use_time"), F.col("totalAmount").alias("fed_total"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(TOTAL)
    return kept.join(fed, KEY, "full").select(
        *KEY,
        "stored_use_time",
        "stored_total",
        count("fed_use_time").alias("feed_use_time"),
        amount("fed_total").alias("feed_total"),
        (count("stored_use_time") - count("fed_use_time")).alias("use_time_difference"),
        (amount("stored_total") - amount("fed_total")).cast(TOTAL).alias("total_difference"),
    )


def run_stored_totals_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before a restart: do the stored totals equal those of the messages consumed so far?"""
    consumed = consumed_messages(tables.payment_messages(spark, tables_dir), tables.committed_offsets(spark, tables_dir))
    return totals_audit(stored_snapshot(spark, tables_dir), decode.decode_messages(consumed))


def daily_closings(summaries: DataFrame) -> DataFrame:
    """Each key's latest summary at the end of every UTC day, from its first to the last day of all.

    A day without a summary repeats the one before it.  Only one row per key
    and active day is ordered, so a busy key costs no more than a quiet one.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("emit_ts") / DAY_MICROS).cast("int"))
    held = F.struct("brandID", "transactionTypeId", "useTime", "totalAmount", "emit_ts")
    active = summaries.groupBy(*KEY, day.alias("day")).agg(F.max_by(held, "emit_ts").alias("held"))
    path = f"{session.new_work_dir(summaries.sparkSession, 'daily-closings')}/active"
    active.write.parquet(path)
    active = summaries.sparkSession.read.schema(active.schema).parquet(path)
    last = F.lit(active.agg(F.max("day").alias("day")).first()["day"]).cast("date")
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy(*KEY).orderBy("day")), 1), last)
    days = active.withColumn("until", until).withColumn("day", F.explode(F.sequence("day", "until")))
    return days.select("day", *KEY, "held.*")


def run_daily_closing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary in force for every key at the end of each day."""
    return daily_closings(bursts.quiet_period_summaries(tables.payment_rows(spark, tables_dir)))
