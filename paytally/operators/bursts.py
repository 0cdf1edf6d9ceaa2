"""Quiet-period summaries: one cumulative summary whenever a key goes quiet.

Within a key, payments in ORDER form bursts: maximal runs in which each
payment follows the previous one by at most ``gap``.  The last payment of a
burst *closes* it; a payment exactly ``gap`` after the previous one still
belongs to the burst.  Each closing payment yields a summary holding the
key's lifetime count and sum up to and including it - totals never reset
between bursts - with the brand and transaction type of the closing payment,
emitted at its record time plus ``gap``.

Everything runs on the sliced scan, so a hot key never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.keys import summary_id
from paytally.functions.timing import DEFAULT_GAP, micros
from paytally.operators import ordered_scan
from paytally.schemas import KEY, ORDER, TOTAL

# A key with more payments than this is put in order by time slices, on many tasks.
BUSY = 1_000_000


def closing_payments(
    payments: DataFrame,
    gap: dt.timedelta | float = DEFAULT_GAP,
    opening: DataFrame | None = None,
    slice_width: dt.timedelta | float = ordered_scan.DEFAULT_SLICE,
    deduplicate: bool = False,
) -> DataFrame:
    """The payments that close a burst, with the key's cumulative totals at each.

    ``payments`` holds one row per payment, or copies too with ``deduplicate``.  ``opening`` (KEY,
    opening_use_time, opening_total) continues keys from stored totals.
    """
    gap_us = micros(gap)
    if gap_us < 0:
        raise ValueError("gap must not be negative")
    local_close = ordered_scan.closes_burst(F.col("_local_next_us"), F.col(ordered_scan.T_US), gap)
    scanned = ordered_scan.running(
        payments.select(*KEY, *ORDER, "brandID", "transactionTypeId", "totalAmount"),
        slice_width,
        keep=local_close,
        opening=opening,
        deduplicate=deduplicate,
    )
    return scanned.filter(ordered_scan.closes_burst(F.col("_next_us"), F.col(ordered_scan.T_US), gap))


def summary_project(closings: DataFrame, gap: dt.timedelta | float = DEFAULT_GAP) -> DataFrame:
    """The summary row of each closing payment, with its repeatable six-digit id."""
    return closings.select(
        summary_id("customerId", "paymentType", "useTime").alias("customerPaymentId"),
        "customerId",
        "brandID",
        "paymentType",
        "transactionTypeId",
        F.col("useTime").cast("bigint").alias("useTime"),
        F.col("totalAmount_cum").cast(TOTAL).alias("totalAmount"),
        F.timestamp_micros(F.col(ordered_scan.T_US) + F.lit(micros(gap))).alias("emit_ts"),
    )


def quiet_period_summaries(
    payments: DataFrame,
    gap: dt.timedelta | float = DEFAULT_GAP,
    opening: DataFrame | None = None,
    slice_width: dt.timedelta | float = ordered_scan.DEFAULT_SLICE,
    deduplicate: bool = True,
    busy: int | None = None,
) -> DataFrame:
    """One cumulative summary per burst of each key.

    Copies of a payment (same src_partition, src_offset and pos) count once.
    With ``opening``, every summary of a key adds its opening totals once.  For a
    written table without copies, ``busy`` leaves the work to ``summaries_by_key``.
    """
    if busy is not None and not deduplicate:
        return summaries_by_key(payments, gap, opening, busy)
    return summary_project(closing_payments(payments, gap, opening, slice_width, deduplicate), gap)


def summaries_by_key(
    payments: DataFrame, gap: dt.timedelta | float = DEFAULT_GAP, opening: DataFrame | None = None, busy: int = BUSY
) -> DataFrame:
    """``quiet_period_summaries`` of a written table without copies, made for many keys with few payments each.

    Such keys have almost as many time slices as payments.  So the payments are counted by key
    first, and only the timelines of keys with more than ``busy`` payments are sliced.
    """
    placed = payments.dropna(subset=[*KEY, "record_ts"])
    sliced = of_busy_keys(placed, busy)
    if sliced is None:
        return summary_project(_closings_in_one_piece(placed, gap, opening), gap)
    few = summary_project(_closings_in_one_piece(placed.filter(~sliced), gap, opening), gap)
    return few.unionByName(quiet_period_summaries(placed.filter(sliced), gap, opening, deduplicate=False))


def of_busy_keys(payments: DataFrame, busy: int = BUSY) -> Column | None:
    """Whether a payment's key has more than ``busy`` payments; None if no key has."""
    counts = payments.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    keys = [F.struct(*[F.lit(row[k]).alias(k) for k in KEY]) for row in counts.filter(F.col("_n") > busy).collect()]
    return F.struct(*KEY).isin(keys) if keys else None


def _closings_in_one_piece(payments: DataFrame, gap: dt.timedelta | float, opening: DataFrame | None) -> DataFrame:
    """``closing_payments`` with each key's payments put in order by one task."""
    by_key = Window.partitionBy(*KEY).orderBy(*ORDER)
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = payments.select(*KEY, *ORDER, "brandID", "transactionTypeId", "totalAmount", F.unix_micros("record_ts").alias(ordered_scan.T_US))
    running = timed.select(
        "*",
        F.row_number().over(by_key).cast("bigint").alias("useTime"),
        F.sum("totalAmount").over(upto).cast(TOTAL).alias("totalAmount_cum"),
        F.lead(ordered_scan.T_US).over(by_key).alias("_next_us"),
    )
    closings = running.filter(ordered_scan.closes_burst(F.col("_next_us"), F.col(ordered_scan.T_US), gap))
    if opening is None:
        return closings
    added = lambda name, more: F.col(name) + F.coalesce(more, F.lit(0))
    return closings.join(opening, KEY, "left").withColumns({
        "useTime": added("useTime", "opening_use_time"),
        "totalAmount_cum": added("totalAmount_cum", "opening_total").cast(TOTAL),
    })


def burst_deltas(
    payments: DataFrame,
    gap: dt.timedelta | float = DEFAULT_GAP,
    slice_width: dt.timedelta | float = ordered_scan.DEFAULT_SLICE,
    deduplicate: bool = True,
) -> DataFrame:
    """One row per burst with its own count and sum, start, end and emit time."""
    return deltas_between(burst_closings(payments, gap, slice_width, deduplicate), gap)


def burst_closings(
    payments: DataFrame,
    gap: dt.timedelta | float = DEFAULT_GAP,
    slice_width: dt.timedelta | float = ordered_scan.DEFAULT_SLICE,
    deduplicate: bool = True,
) -> DataFrame:
    """The closing payments with what ``deltas_between`` needs of them."""
    return closing_payments(payments, gap, None, slice_width, deduplicate).select(
        *KEY,
        *ORDER,
        ordered_scan.T_US,
        "useTime",
        "totalAmount_cum",
        "_next_us",
        "_key_first_us",
        ordered_scan.SLICE,
    )


def deltas_between(closings: DataFrame, gap: dt.timedelta | float = DEFAULT_GAP) -> DataFrame:
    """The bursts that ``burst_closings`` rows end.

    The rows are read twice, so write them to a table first when there are many.
    A burst's figures are the difference between its closing payment's
    cumulative totals and those of the key's previous closing payment.  The
    previous closing payment is looked up in the same (KEY, slice) first and
    in the key's earlier slices otherwise, so this too stays sliced.
    """
    in_slice = Window.partitionBy(*KEY, ordered_scan.SLICE).orderBy(*ORDER)
    prev_local = closings.select(
        "*",
        F.lag("useTime").over(in_slice).alias("_prev_n"),
        F.lag("totalAmount_cum").over(in_slice).alias("_prev_amount"),
        F.lag("_next_us").over(in_slice).alias("_prev_next_us"),
    )
    last_per_slice = closings.groupBy(*KEY, ordered_scan.SLICE).agg(
        F.max_by(F.struct("useTime", "totalAmount_cum", "_next_us"), F.col("useTime")).alias("_last")
    )
    by_key = Window.partitionBy(*KEY).orderBy(ordered_scan.SLICE)
    carried = last_per_slice.select(
        *KEY, ordered_scan.SLICE, F.lag("_last").over(by_key).alias("_carried")
    )
    joined = prev_local.join(carried, on=[*KEY, ordered_scan.SLICE], how="inner")
    prev_n = F.coalesce("_prev_n", "_carried.useTime", F.lit(0))
    prev_amount = F.coalesce("_prev_amount", "_carried.totalAmount_cum", F.lit(0))
    start_us = F.coalesce("_prev_next_us", "_carried._next_us", "_key_first_us")
    return joined.select(
        *KEY,
        F.timestamp_micros(start_us).alias("burst_start"),
        F.col("record_ts").alias("burst_end"),
        (F.col("useTime") - prev_n).cast("bigint").alias("payments"),
        (F.col("totalAmount_cum") - prev_amount).cast(TOTAL).alias("amount"),
        F.timestamp_micros(F.col(ordered_scan.T_US) + F.lit(micros(gap))).alias("emit_ts"),
    )
