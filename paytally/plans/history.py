"""Jobs on published summaries: find those that late payments made wrong, refresh their history, look them up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally import session
from paytally.functions.timing import DEFAULT_GAP
from paytally.operators import asof, bursts, dedup, refresh, snapshot
from paytally.plans.batch import landed_message_payments, stored_snapshot
from paytally.schemas import KEY, POSITION
from paytally.sources import tables


def with_progress(payments: DataFrame, progress: DataFrame) -> DataFrame:
    """``payments`` with the columns of ``progress``, one row per topic partition, so small enough to send to every task."""
    return payments.join(F.broadcast(progress), "src_partition", "left")


def run_published_summary_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries published from the consumed messages that all messages together show to be wrong."""
    payments = landed_message_payments(spark, tables.payment_messages(spark, tables_dir), "corrections")
    committed = tables.committed_offsets(spark, tables_dir).select("src_partition", "next_offset")
    consumed = F.coalesce(F.col("src_offset") < F.col("next_offset"), F.lit(False))
    marked = with_progress(payments, committed).withColumn("consumed", consumed).drop("next_offset")
    published = bursts.quiet_period_summaries(marked.filter("consumed").drop("consumed"), DEFAULT_GAP, deduplicate=False)
    return refresh.corrections(session.land(published, "published"), payments, marked.filter("not consumed"))


def read_positions(reads: DataFrame) -> DataFrame:
    """Per topic partition: the first offset not read yet (``until``), and the same before the newest read (``before``)."""
    newest = reads.agg(F.max("read_ts")).first()[0]
    return reads.groupBy("src_partition").agg(
        F.max("next_offset").alias("until"), F.coalesce(F.max(F.when(F.col("read_ts") < F.lit(newest), F.col("next_offset"))), F.lit(0)).alias("before")
    )


def run_summary_history_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the summaries of all earlier reads by day, then bring them up to date with the newest read."""
    positions = read_positions(tables.topic_reads(spark, tables_dir))
    messages = with_progress(tables.payment_messages(spark, tables_dir), positions).filter("src_offset < until").drop("until", "before")
    payments = landed_message_payments(spark, messages, "history-refresh")
    marked = with_progress(payments, positions.drop("until"))
    path = f"{session.new_work_dir(spark, 'history-refresh')}/history"
    refresh.write_history(bursts.quiet_period_summaries(marked.filter("src_offset < before").drop("before"), DEFAULT_GAP, deduplicate=False), path)
    return refresh.refresh_history(path, payments, marked.filter("src_offset >= before"))


def run_summary_in_force_at_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with the summary that the store held for its key when it was made."""
    stored = stored_snapshot(spark, tables_dir)
    payments = dedup.distinct_payments(tables.payment_rows(spark, tables_dir)).select(*POSITION, *KEY, "record_ts", "brandID", "transactionTypeId", "totalAmount")
    payments = session.land(payments, "payments-in-force")
    summaries = session.land(bursts.quiet_period_summaries(payments, DEFAULT_GAP, snapshot.opening_totals(stored), deduplicate=False), "summaries-in-force")
    values = ["useTime", "totalAmount", "brandID", "transactionTypeId"]
    states = summaries.select(*KEY, *values, "emit_ts")
    found = asof.join_in_force(payments.select(*POSITION, *KEY, "record_ts"), states, KEY, "record_ts", "emit_ts")
    before = stored.select(*KEY, F.struct(*values, F.lit(None).cast("timestamp").alias("emit_ts")).alias("stored"))
    return found.join(before, KEY, "left").select(*POSITION, *KEY, "record_ts", F.coalesce("in_force", "stored").alias("s")).select(*POSITION, *KEY, "record_ts", "s.*")
