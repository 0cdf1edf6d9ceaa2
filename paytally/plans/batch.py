"""Batch jobs over a folder of feed tables.

Each job takes a SparkSession and the folder holding the tables
(``payment_messages``, ``payment_rows``, ``stored_summaries``,
``committed_offsets`` as Parquet) and returns a DataFrame.  Jobs that must
leave a table behind write it under the shared checkpoint folder
(``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally import session
from paytally.functions.json_codec import payment_message, summary_message
from paytally.functions.keys import summary_id
from paytally.functions.timing import DEFAULT_GAP
from paytally.operators import bursts, decode, dedup, snapshot, totals
from paytally.schemas import KEY, ORDER, POSITION, TOTAL
from paytally.sources import tables
from paytally.sources.snapshot_store import SnapshotTable

SQL_DIR = os.path.dirname(__file__)


def check_sql(name: str) -> str:
    """The DuckDB check query ``<name>.sql`` kept beside these jobs: SQL stating what the job returns."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


# -- payments already landed ------------------------------------------------


def run_totals_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime count and exact sum of payments per customer and payment type."""
    return totals.totals_by_key(tables.payment_rows(spark, tables_dir))


def run_latest_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand and transaction type of each key's most recent payment."""
    return totals.latest_attributes(tables.payment_rows(spark, tables_dir))


def run_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's cumulative count and sum after every payment."""
    return totals.running_totals(tables.payment_rows(spark, tables_dir))


def run_quiet_period_summaries(
    spark: SparkSession, tables_dir: str, gap: dt.timedelta = DEFAULT_GAP
) -> DataFrame:
    """One cumulative summary per key whenever its activity goes quiet for ``gap``."""
    return bursts.quiet_period_summaries(tables.payment_rows(spark, tables_dir), gap)


def run_summary_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows built from each burst's closing payment and cumulative totals."""
    closings = bursts.closing_payments(tables.payment_rows(spark, tables_dir), DEFAULT_GAP, deduplicate=True)
    return bursts.summary_project(closings, DEFAULT_GAP)


def run_burst_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each burst of each key with its own count and sum, not accumulated."""
    closings = bursts.burst_closings(tables.payment_rows(spark, tables_dir))
    path = os.path.join(session.new_work_dir(spark, "burst-deltas"), "closings")
    closings.write.parquet(path)
    return bursts.deltas_between(spark.read.parquet(path))


def stored_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted entries of the summary store dump, typed."""
    return snapshot.import_snapshot(tables.stored_summaries(spark, tables_dir))


def run_prior_totals_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with its key's stored opening count and total."""
    payments = dedup.distinct_payments(tables.payment_rows(spark, tables_dir))
    return snapshot.prior_totals_lookup(payments, stored_snapshot(spark, tables_dir))


def run_quiet_period_with_opening_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quiet-period summaries that continue each key from its stored totals."""
    opening = snapshot.opening_totals(stored_snapshot(spark, tables_dir))
    return bursts.quiet_period_summaries(
        tables.payment_rows(spark, tables_dir), DEFAULT_GAP, opening=opening
    )


def run_payment_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed payment as a one-element JSON array message."""
    payments = dedup.distinct_payments(tables.payment_rows(spark, tables_dir))
    return payments.select(*POSITION, payment_message().alias("value"))


def run_summary_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quiet-period summary as an outgoing one-element JSON array message."""
    summaries = run_quiet_period_summaries(spark, tables_dir)
    return summaries.select(*KEY, "useTime", summary_message().alias("value"))


# -- raw messages -----------------------------------------------------------


def run_payment_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payments of every accepted message, one per distinct position."""
    payments = decode.decode_messages(tables.payment_messages(spark, tables_dir))
    return dedup.distinct_payments(payments)


def run_malformed_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected message, whole and once, to a quarantine table."""
    messages = dedup.distinct_messages(tables.payment_messages(spark, tables_dir))
    path = os.path.join(session.new_work_dir(spark, "quarantine"), "rejected_messages")
    decode.quarantine_messages(messages).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def message_payments(messages: DataFrame) -> DataFrame:
    """Distinct payments decoded from messages."""
    return dedup.distinct_payments(decode.decode_messages(messages))


def landed_message_payments(spark: SparkSession, messages: DataFrame, job: str) -> DataFrame:
    """Decode and deduplicate messages once into a table, and read it back.

    Jobs that use the payments in more than one branch (the two levels of the
    sliced scan, or totals beside latest attributes) would otherwise parse
    every message and shuffle for deduplication once per branch.  The table
    lives under the shared checkpoint folder, so it also cuts the lineage.
    """
    path = os.path.join(session.new_work_dir(spark, job), "payments")
    message_payments(messages).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_message_quiet_period_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quiet-period summaries straight from the raw payment messages."""
    payments = landed_message_payments(spark, tables.payment_messages(spark, tables_dir), "message-summaries")
    return bursts.quiet_period_summaries(payments, DEFAULT_GAP, deduplicate=False)


# -- the summary store ------------------------------------------------------


def run_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored summary exactly as stored."""
    return snapshot.scan_snapshot(tables.stored_summaries(spark, tables_dir))


def run_snapshot_json_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summary documents as typed snapshot rows; unreadable ones set aside.

    Entries whose document cannot be read, or disagrees with its key, are
    written to a quarantine table beside the work folder.
    """
    stored = tables.stored_summaries(spark, tables_dir)
    path = os.path.join(session.new_work_dir(spark, "store-import"), "quarantined_entries")
    snapshot.quarantine_snapshot(stored).write.mode("overwrite").parquet(path)
    return snapshot.import_snapshot(stored)


def run_quarantined_store_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store entries that give no opening totals: unreadable, or keyed differently from their document."""
    return snapshot.quarantine_snapshot(tables.stored_summaries(spark, tables_dir))


def run_snapshot_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot rows written back as store entries."""
    return snapshot.export_snapshot(stored_snapshot(spark, tables_dir))


def _write_snapshot(spark: SparkSession, base: DataFrame, summaries: DataFrame, job: str) -> DataFrame:
    """Store ``base`` as version 0 and the keys ``summaries`` change as version 1."""
    store = SnapshotTable(spark, os.path.join(session.new_work_dir(spark, job), "snapshot"))
    store.write_version(0, base)
    newest = snapshot.upsert_snapshot(base.limit(0), summaries)
    store.write_version(1, newest)
    return store.read()


def run_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after upserting the summaries of a run over the landed payments."""
    base = stored_snapshot(spark, tables_dir).drop("updated_ts")
    summaries = run_quiet_period_with_opening_totals(spark, tables_dir)
    return _write_snapshot(spark, base, summaries, "snapshot-upsert")


def run_snapshot_after_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store the whole aggregator leaves after the topic, on top of the old store."""
    base = stored_snapshot(spark, tables_dir).drop("updated_ts")
    payments = landed_message_payments(spark, tables.payment_messages(spark, tables_dir), "snapshot-after-run")
    latest = snapshot.upsert_snapshot(base, key_summaries(payments, base))
    path = os.path.join(session.new_work_dir(spark, "snapshot-after-run"), "snapshot")
    latest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def key_summaries(payments: DataFrame, base: DataFrame) -> DataFrame:
    """Each key's last summary without computing the bursts before it.

    The last summary of a key closes its last burst, so it holds the key's
    lifetime totals plus its opening totals and the attributes of its last
    payment: one grouped aggregate, combined map-side.
    """
    lifetime = payments.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("useTime"),
        F.sum("totalAmount").cast(TOTAL).alias("totalAmount"),
        F.max_by(F.struct("brandID", "transactionTypeId"), F.struct(*ORDER)).alias("last"),
    )
    opening = snapshot.opening_totals(base)
    joined = lifetime.select(*KEY, "useTime", "totalAmount", "last.*").join(opening, on=KEY, how="left")
    use_time = (F.col("useTime") + F.coalesce("opening_use_time", F.lit(0))).cast("bigint")
    return joined.select(
        summary_id("customerId", "paymentType", use_time).alias("customerPaymentId"),
        *KEY,
        "brandID",
        "transactionTypeId",
        use_time.alias("useTime"),
        (F.col("totalAmount") + F.coalesce("opening_total", F.lit(0))).cast(TOTAL).alias("totalAmount"),
    )


def unconsumed_messages(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Messages at or after their partition's committed offset.

    A partition without a committed offset starts at its earliest message.
    The offsets table has one row per topic partition, so the left join
    neither drops nor repeats a message, and it is broadcast: its size is
    bounded by the partition count, while a shuffle join would send each
    topic partition's messages - possibly a third of the feed - to one task.
    """
    positions = committed.select("src_partition", "next_offset")
    joined = messages.join(F.broadcast(positions), on="src_partition", how="left")
    return joined.filter(
        F.col("next_offset").isNull() | (F.col("src_offset") >= F.col("next_offset"))
    ).drop("next_offset")


def run_aggregation_restart_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart from committed offsets: only unconsumed messages, on top of stored totals.

    The summaries are also upserted into a snapshot table by KEY.
    """
    messages = unconsumed_messages(
        tables.payment_messages(spark, tables_dir), tables.committed_offsets(spark, tables_dir)
    )
    base = stored_snapshot(spark, tables_dir).drop("updated_ts")
    payments = landed_message_payments(spark, messages, "restart-from-offsets")
    work = session.new_work_dir(spark, "restart-from-offsets")
    summaries_path = os.path.join(work, "summaries")
    bursts.quiet_period_summaries(
        payments, DEFAULT_GAP, opening=snapshot.opening_totals(base), deduplicate=False
    ).write.mode("overwrite").parquet(summaries_path)
    summaries = spark.read.parquet(summaries_path)
    store = SnapshotTable(spark, os.path.join(work, "snapshot"))
    store.write_version(0, base)
    store.write_version(1, snapshot.upsert_snapshot(base.limit(0), summaries))
    return summaries
