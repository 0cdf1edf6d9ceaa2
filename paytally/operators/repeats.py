"""Payments whose order was already paid shortly before.

Each payment opens an interval on its order's time line that ends one period
later.  The intervals open at a payment are its earlier payments, so a running sum
of openings and endings counts them without comparing pairs.  As in
``ordered_scan``, time slices keep an order id with very many payments out of a
single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.timing import micros
from paytally.operators.ordered_scan import DEFAULT_SLICE
from paytally.schemas import ORDER, POSITION

HOUR = dt.timedelta(hours=1)


def repeated_payments(payments: DataFrame, within: dt.timedelta | float = HOUR, slice_width: dt.timedelta | float = DEFAULT_SLICE) -> DataFrame:
    """Each payment with earlier ones of its order at most ``within`` before it.

    Adds ``earlier_payments``, their number, and the position, customer and amount
    of the last of them.  ``payments`` holds each payment once and is read twice.
    Payments without an order id repeat nothing.
    """
    named = payments.filter(F.col("saleOrderId").isNotNull()).select("saleOrderId", *ORDER, "customerId", "totalAmount")
    often = named.groupBy("saleOrderId").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("saleOrderId")
    own = F.struct(*ORDER, "customerId", "totalAmount").alias("own")
    begins = named.join(often, "saleOrderId", "left_semi").select("saleOrderId", F.unix_micros("record_ts").alias("t"), own)

    # An interval still counts at the very moment it ends, so endings come last.
    events = begins.select("saleOrderId", F.explode(F.array(F.struct("t", F.lit(1).alias("change"), "own"), F.struct((F.col("t") + micros(within)).alias("t"), F.lit(-1).alias("change"), "own"))).alias("e"))
    events = events.select("saleOrderId", "e.t", "e.change", F.when(F.col("e.change") == 1, F.col("e.own")).alias("own"), F.floor(F.col("e.t") / micros(slice_width)).alias("slice"))
    keys = ["saleOrderId", "slice"]
    before = Window.partitionBy(*keys).orderBy("t", F.desc("change"), "own").rowsBetween(Window.unboundedPreceding, -1)
    local = events.select("*", F.sum("change").over(before).alias("open"), F.last("own", ignorenulls=True).over(before).alias("previous")).filter("change = 1")

    slices = events.groupBy(*keys).agg(F.sum("change").alias("change"), F.max("own").alias("last"))
    earlier = Window.partitionBy("saleOrderId").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, F.sum("change").over(earlier).alias("open_before"), F.max("last").over(earlier).alias("last_before"))
    count = F.coalesce("open", F.lit(0)) + F.coalesce("open_before", F.lit(0))
    found = local.join(carried, keys).select("saleOrderId", "own", count.alias("earlier_payments"), F.coalesce("previous", "last_before").alias("previous")).filter("earlier_payments > 0")
    return found.select(
        *[F.col(f"own.{name}") for name in POSITION],
        "saleOrderId",
        "own.customerId",
        "own.totalAmount",
        "own.record_ts",
        "earlier_payments",
        F.col("previous.src_partition").alias("previous_partition"),
        F.col("previous.src_offset").alias("previous_offset"),
        F.col("previous.pos").alias("previous_pos"),
        F.col("previous.customerId").alias("previous_customer_id"),
        F.col("previous.totalAmount").alias("previous_amount"),
    )
