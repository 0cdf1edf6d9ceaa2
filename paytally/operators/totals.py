"""Lifetime totals, latest attributes and running totals per key.

Totals and latest attributes are plain grouped aggregates: Spark combines
them map-side before the shuffle, so a hot key costs one partial row per map
task.  Running totals need order within a key and use the sliced scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators import ordered_scan
from paytally.operators.dedup import distinct_payments
from paytally.schemas import KEY, ORDER, TOTAL


def totals_by_key(payments: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per KEY: ``useTime`` (payments) and ``totalAmount`` (exact sum)."""
    p = distinct_payments(payments) if deduplicate else payments
    return p.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("useTime"),
        F.sum("totalAmount").cast(TOTAL).alias("totalAmount"),
    )


def latest_attributes(payments: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per KEY: brandID and transactionTypeId of the last payment in ORDER."""
    p = distinct_payments(payments) if deduplicate else payments
    last = F.max_by(
        F.struct("brandID", "transactionTypeId", "record_ts"),
        F.struct(*ORDER),
    )
    return p.groupBy(*KEY).agg(last.alias("_last")).select(
        *KEY,
        F.col("_last.brandID").alias("brandID"),
        F.col("_last.transactionTypeId").alias("transactionTypeId"),
        F.col("_last.record_ts").alias("last_record_ts"),
    )


def running_totals(
    payments: DataFrame,
    slice_width: dt.timedelta | float = ordered_scan.DEFAULT_SLICE,
    deduplicate: bool = True,
) -> DataFrame:
    """One row per payment with its key's cumulative count and sum up to it."""
    scanned = ordered_scan.running(payments.select(*KEY, *ORDER, "totalAmount"), slice_width, deduplicate=deduplicate)
    return scanned.select(
        "src_partition",
        "src_offset",
        "pos",
        *KEY,
        "record_ts",
        "useTime",
        F.col("totalAmount_cum").alias("totalAmount"),
    )
