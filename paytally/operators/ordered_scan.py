"""Per-key running totals in record-time order, split so no key lands in one task.

The aggregator's core question is, for each payment, "how many payments and
what sum has its key seen up to and including it, and when does the key's
next payment arrive?".  A plain window partitioned by KEY answers it, but it
sends every payment of a key to one task, and one customer may hold a third
of the feed.

This scan splits each key's timeline into fixed time slices and works at two
levels:

1. Payment level, partitioned by (KEY, slice): running count and sum inside
   the slice and the next payment's time inside the slice.  A hot key is
   spread over as many tasks as it has slices.
2. Slice level, partitioned by KEY: one row per non-empty (KEY, slice), built
   with partial aggregation; a window over a key's slices gives the count and
   sum of all earlier slices, and the first time of the next slice.  Its size
   per key is bounded by the time span divided by the slice width, not by the
   number of payments.

Joining the two on (KEY, slice) gives exact key-wide results.  The slice
table is small; adaptive execution broadcasts it when its measured size
allows and shuffles it otherwise.  Rows with equal record times always share
a slice, so ties are ordered by position exactly as a key-wide window would.

The slice table is aggregated straight from the payments (map-side partial
aggregation, no window), so it reads its input a second time but never
shuffles payment rows; only the payment level sorts and windows them.  Where
copies have to be removed first, both levels shuffle the payments once by (KEY,
slice); a landed table without copies saves the second of these shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.timing import micros
from paytally.schemas import KEY, ORDER, POSITION, TOTAL

DEFAULT_SLICE = dt.timedelta(minutes=1)

T_US = "_t_us"
SLICE = "_slice"


def with_slice(payments: DataFrame, slice_width: dt.timedelta | float = DEFAULT_SLICE) -> DataFrame:
    """Add the payment's time in microseconds and its time slice."""
    width = micros(slice_width)
    if width <= 0:
        raise ValueError("slice width must be positive")
    t = F.unix_micros("record_ts")
    return payments.withColumn(T_US, t).withColumn(SLICE, F.floor(t / F.lit(width)).cast("bigint"))


def slice_offsets(sliced: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Per (KEY, slice): totals of the key's earlier slices and the next slice's first time.

    ``opening`` (KEY, opening_use_time, opening_total) adds a key's opening
    totals to every slice of that key.
    """
    per_slice = sliced.groupBy(*KEY, SLICE).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("totalAmount").cast(TOTAL).alias("_amount"),
        F.min(T_US).alias("_first_us"),
    )
    by_key = Window.partitionBy(*KEY).orderBy(SLICE)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *KEY,
        SLICE,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint").alias("_prior_n"),
        F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).cast(TOTAL).alias("_prior_amount"),
        F.lead("_first_us").over(by_key).alias("_next_slice_us"),
        F.first("_first_us").over(by_key).alias("_key_first_us"),
    )
    if opening is not None:
        offsets = (
            offsets.join(opening, on=KEY, how="left")
            .withColumn("_prior_n", F.col("_prior_n") + F.coalesce("opening_use_time", F.lit(0)))
            .withColumn(
                "_prior_amount",
                (F.col("_prior_amount") + F.coalesce("opening_total", F.lit(0))).cast(TOTAL),
            )
            .drop("opening_use_time", "opening_total")
        )
    return offsets


def running(
    payments: DataFrame,
    slice_width: dt.timedelta | float = DEFAULT_SLICE,
    keep: Column | None = None,
    opening: DataFrame | None = None,
    deduplicate: bool = False,
) -> DataFrame:
    """Each payment with its key's running totals and the key's next payment time.

    ``payments`` must hold one row per payment, unless ``deduplicate`` is set:
    copies share key and time, so they are removed where their slice is put in
    order, without a shuffle of their own.  Adds ``useTime`` (count up
    to and including the payment), ``totalAmount_cum`` (their sum),
    ``_t_us``, ``_next_us`` (the key's next payment time, null for the last)
    and ``_key_first_us`` (the key's first payment time).

    ``keep`` may filter payments on the slice-local columns ``_local_next_us``
    and ``_t_us`` before the join, to shrink it; a payment whose next payment
    lies in a later slice has a null ``_local_next_us``.
    """
    sliced = with_slice(payments, slice_width)
    if deduplicate:
        sliced = sliced.repartition(*KEY, SLICE).dropDuplicates([*KEY, SLICE, *POSITION])
    in_slice = Window.partitionBy(*KEY, SLICE).orderBy(*ORDER)
    upto = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.select(
        "*",
        F.row_number().over(in_slice).cast("bigint").alias("_local_n"),
        F.sum("totalAmount").over(upto).cast(TOTAL).alias("_local_amount"),
        F.lead(T_US).over(in_slice).alias("_local_next_us"),
    )
    if keep is not None:
        local = local.filter(keep)
    offsets = slice_offsets(sliced, opening)
    joined = local.join(offsets, on=[*KEY, SLICE], how="inner")
    return joined.select(
        *[c for c in local.columns if not c.startswith("_local")],
        (F.col("_prior_n") + F.col("_local_n")).alias("useTime"),
        (F.col("_prior_amount") + F.col("_local_amount")).cast(TOTAL).alias("totalAmount_cum"),
        F.coalesce("_local_next_us", "_next_slice_us").alias("_next_us"),
        "_key_first_us",
    )


def closes_burst(next_us: Column, t_us: Column, gap: dt.timedelta | float) -> Column:
    """True when the key's next payment is more than ``gap`` later, or there is none."""
    return next_us.isNull() | ((next_us - t_us) > F.lit(micros(gap)))
