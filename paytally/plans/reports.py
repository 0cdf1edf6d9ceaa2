"""Reports on a payment feed: takings, shared customers, typical amounts, repeated orders and the topic's health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally import session
from paytally.functions.timing import DEFAULT_GAP, micros
from paytally.operators import bursts, decode, dedup, ordered_scan, repeats
from paytally.plans.batch import landed_message_payments
from paytally.schemas import AMOUNT, KEY, MESSAGE_POSITION, TOTAL
from paytally.sources import tables

# Size of a quantile sketch: its rank error stays under 0.5 % where 2 % are allowed.
SKETCH_SIZE = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Offsets of a topic partition that one task puts in order.
OFFSET_SLICE = 100_000


def utc_day(ts: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def daily_takings(payments: DataFrame) -> DataFrame:
    """Payments, customers and amounts per day, brand and type, with subtotals whose lower columns are null.

    Payments are summed per customer first, so only those sums take part in the
    subtotals.  ``payments`` holds each payment once.
    """
    per_customer = payments.groupBy(utc_day("record_ts").alias("day"), "brandID", "paymentType", "customerId").agg(F.count(F.lit(1)).alias("n"), F.sum("totalAmount").alias("amount"))
    return per_customer.rollup("day", "brandID", "paymentType").agg(
        F.sum("n").alias("payments"), F.count_distinct("customerId").alias("customers"), F.sum("amount").cast(TOTAL).alias("totalAmount")
    )


def run_daily_brand_takings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The takings report over the landed payments."""
    return daily_takings(dedup.distinct_payments(tables.payment_rows(spark, tables_dir)))


def shared_customers(payments: DataFrame) -> DataFrame:
    """For every two brands with a customer in common, how many they share and how many each has.

    A customer's brands are gathered once; the pairs are counted before the
    shuffle, so at most one row per pair and task crosses it.  Zeros stand for
    missing values and are left out.
    """
    paid = payments.filter((F.col("customerId") != 0) & (F.col("brandID") != 0)).groupBy("customerId").agg(F.sort_array(F.collect_set("brandID")).alias("brands"))
    paid = session.land(paid, "customer-brands")
    sizes = session.land(paid.select(F.explode("brands").alias("brand")).groupBy("brand").agg(F.count(F.lit(1)).alias("customers")), "brand-customers")
    first = paid.select("brands", F.posexplode("brands").alias("at", "brand_a"))
    pairs = first.select("brand_a", F.explode(F.slice("brands", F.col("at") + 2, F.size("brands"))).alias("brand_b"))
    shared = pairs.groupBy("brand_a", "brand_b").agg(F.count(F.lit(1)).alias("shared_customers"))
    size = lambda side: sizes.select(F.col("brand").alias(f"brand_{side}"), F.col("customers").alias(f"customers_{side}"))
    return shared.join(size("a"), "brand_a").join(size("b"), "brand_b").select("brand_a", "brand_b", "shared_customers", "customers_a", "customers_b")


def run_brand_shared_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that every two brands share, over the landed payments."""
    return shared_customers(tables.payment_rows(spark, tables_dir))


def amount_sketches(payments: DataFrame) -> DataFrame:
    """Per key and UTC day the number of payments and a KLL sketch of their amounts in cents.

    Sketches merge, so longer periods come from these rows and not from the payments.
    """
    cents = (F.col("totalAmount") * 100).cast("bigint")
    return payments.groupBy(*KEY, utc_day("record_ts").alias("day")).agg(F.count(F.lit(1)).alias("payments"), F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"))


def quantiles_by_period(sketches: DataFrame) -> DataFrame:
    """Quantiles of the amounts per key for each day, and for ``all`` days together."""
    days = sketches.select(*KEY, F.col("day").cast("string").alias("period"), "payments", "sketch")
    whole = sketches.groupBy(*KEY).agg(F.sum("payments").alias("payments"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    both = days.unionByName(whole.withColumn("period", F.lit("all")))
    amount = lambda q: (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("decimal(20,0)") / 100).cast(AMOUNT)
    return both.select(*KEY, "period", "payments", *(amount(q).alias(name) for name, q in QUANTILES.items()))


def run_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and unusually large amounts per key, by day and overall."""
    payments = dedup.distinct_payments(tables.payment_rows(spark, tables_dir))
    return quantiles_by_period(session.land(amount_sketches(payments), "amount-sketches"))


def most_frequent_orders(payments: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` order ids with the most payments, ranked; equal numbers by id in code point order.

    Only these ids, whose number is fixed, go to every task for their customers.
    """
    named = payments.filter(F.col("saleOrderId").isNotNull())
    top = session.land(named.groupBy("saleOrderId").agg(F.count(F.lit(1)).alias("payments")).orderBy(F.desc("payments"), "saleOrderId").limit(k), "frequent-orders")
    customers = named.join(F.broadcast(top.select("saleOrderId")), "saleOrderId").groupBy("saleOrderId").agg(F.count_distinct("customerId").alias("customers"))
    rank = F.row_number().over(Window.orderBy(F.desc("payments"), "saleOrderId"))
    return top.join(customers, "saleOrderId").select(rank.alias("rank"), "saleOrderId", "payments", "customers")


def run_most_frequent_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 order ids with the most payments in the topic."""
    return most_frequent_orders(landed_message_payments(spark, tables.payment_messages(spark, tables_dir), "frequent-orders"))


def run_repeated_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose order was already paid within the hour before."""
    return repeats.repeated_payments(landed_message_payments(spark, tables.payment_messages(spark, tables_dir), "repeated-orders"))


def feed_health(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, copies, gaps in the offsets, rejects, payments and lateness.

    A message is late if one at a lower offset has a greater record time.  A
    partition's offsets are put in order slice by slice; the greatest time of
    earlier slices is handed on.
    """
    verdict = decode.with_decoded(messages).select(*MESSAGE_POSITION, "record_ts", F.when(F.col("_accepted"), F.size("_items")).alias("payments"))
    once = verdict.groupBy(*MESSAGE_POSITION).agg(F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("record_ts")).alias("t"), F.max("payments").alias("payments"))
    once = session.land(once.withColumn("slice", F.floor(F.col("src_offset") / OFFSET_SLICE)), "message-verdicts")
    keys = ["src_partition", "slice"]
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    slices = once.groupBy(*keys).agg(F.max("t").alias("t"))
    carried = slices.select(*keys, F.max("t").over(before(Window.partitionBy("src_partition").orderBy("slice"))).alias("carried"))
    local = once.withColumn("earlier", F.max("t").over(before(Window.partitionBy(*keys).orderBy("src_offset"))))
    late = F.greatest("earlier", "carried") - F.col("t")
    found = local.join(carried, keys).withColumn("late", F.when(late > 0, late))
    return found.groupBy("src_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("rows") - F.count(F.lit(1))).alias("redelivered_rows"),
        (F.max("src_offset") - F.min("src_offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.count_if(F.col("payments").isNull()).alias("rejected_messages"),
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.count("late").alias("late_messages"),
        (F.coalesce(F.max("late"), F.lit(0)) / 1e6).alias("longest_lateness_s"),
    )


def run_payment_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The health of the payment topic, per partition."""
    return feed_health(tables.payment_messages(spark, tables_dir))


def publication_delays(payments: DataFrame, gap: dt.timedelta | float = DEFAULT_GAP, busy: int = bursts.BUSY) -> DataFrame:
    """Per key, how long its payments wait for the summary that first counts them.

    A payment waits from its record time until its burst is closed, so the bursts'
    starts, sizes and ends give the longest and the average wait.  ``payments``
    holds each payment once and is read several times.  Only the timelines of keys
    with more than ``busy`` payments are cut into slices.
    """
    placed = payments.dropna(subset=[*KEY, "record_ts"])
    sliced = bursts.of_busy_keys(placed, busy)
    if sliced is None:
        return _delays_in_one_piece(placed, gap)
    return _delays_in_one_piece(placed.filter(~sliced), gap).unionByName(_delays_by_slices(placed.filter(sliced), gap))


def _delays_in_one_piece(payments: DataFrame, gap: dt.timedelta | float) -> DataFrame:
    """``publication_delays`` with each key's record times put in order by one task."""
    by_key, t, wide = Window.partitionBy(*KEY).orderBy("t"), F.col("t"), "decimal(38,0)"
    timed = payments.select(*KEY, F.unix_micros("record_ts").alias("t")).select(
        "*", F.row_number().over(by_key).alias("n"), F.lag("t").over(by_key).alias("before"), F.lead("t").over(by_key).alias("next")
    )
    opens = F.col("before").isNull() | ordered_scan.closes_burst(t, F.col("before"), gap)
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = timed.select("*", *(F.last(F.when(opens, F.col(name)), ignorenulls=True).over(upto).alias(f"first_{name}") for name in ("t", "n")))
    closes, emitted = ordered_scan.closes_burst(F.col("next"), t, gap), t + F.lit(micros(gap))
    sums = placed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("payments"),
        (F.max(F.when(closes, emitted - F.col("first_t"))) / 1e6).alias("longest_wait_s"),
        F.sum(F.when(closes, (F.col("n") - F.col("first_n") + 1) * emitted.cast(wide))).cast(wide).alias("emitted"),
        F.sum(t.cast("decimal(20,0)")).cast(wide).alias("made"),
    )
    mean = (F.col("emitted") - F.col("made")).cast("double") / F.col("payments") / 1e6
    return sums.select(*KEY, "payments", "longest_wait_s", mean.alias("mean_wait_s"))


def _delays_by_slices(payments: DataFrame, gap: dt.timedelta | float) -> DataFrame:
    """``publication_delays`` with each key's timeline cut into slices, for keys too busy for one task."""
    closings = session.land(bursts.burst_closings(payments, gap, deduplicate=False), "delay-closings")
    emitted, wide = F.unix_micros("emit_ts"), "decimal(38,0)"
    waits = bursts.deltas_between(closings, gap).groupBy(*KEY).agg(
        F.sum("payments").alias("payments"),
        (F.max(emitted - F.unix_micros("burst_start")) / 1e6).alias("longest_wait_s"),
        F.sum(F.col("payments") * emitted.cast(wide)).cast(wide).alias("emitted"),
    )
    made = payments.groupBy(*KEY).agg(F.sum(F.unix_micros("record_ts").cast("decimal(20,0)")).cast(wide).alias("made"))
    mean = (F.col("emitted") - F.col("made")).cast("double") / F.col("payments") / 1e6
    return waits.join(made, KEY).select(*KEY, "payments", "longest_wait_s", mean.alias("mean_wait_s"))
