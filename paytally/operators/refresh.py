"""Recompute published summaries after late payments, and only where these reach.

Totals run on from one summary to the next, so a late payment changes its key's
summaries from its own record time on, and none before.  A summary whose quiet
period ended before the first new payment of its key stands; its totals are the
opening totals from which the rest of the key is computed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally import session
from paytally.functions.timing import DEFAULT_GAP, plus
from paytally.operators import bursts
from paytally.schemas import KEY, SUMMARIES, TOTAL

COLUMNS = [field.name for field in SUMMARIES.fields]
AT = [*KEY, "emit_ts"]


def recompute(history: DataFrame, payments: DataFrame, late: DataFrame, gap: dt.timedelta | float = DEFAULT_GAP) -> tuple[DataFrame, DataFrame]:
    """The summaries of ``history`` that new payments may have changed, and what takes their place.

    ``payments`` holds every payment once, new ones included; ``late`` is the new
    ones.  Keys without a new payment are left out of both results.
    """
    since = late.groupBy(*KEY).agg(F.min("record_ts").alias("first_new"))
    since = session.land(since, "keys-with-new-payments")
    met = history.select(*COLUMNS).join(since, KEY)
    stands = F.col("emit_ts") < F.col("first_new")
    last = met.filter(stands).groupBy(*KEY).agg(F.max_by(F.struct("useTime", "totalAmount", "emit_ts"), "emit_ts").alias("last"))
    starts = since.join(last, KEY, "left").select(
        *KEY,
        F.coalesce("last.useTime", F.lit(0)).alias("opening_use_time"),
        F.coalesce("last.totalAmount", F.lit(0)).cast(TOTAL).alias("opening_total"),
        plus("last.emit_ts", -gap).alias("closed_ts"),
    )
    starts = session.land(starts, "restart-points")
    rest = payments.join(starts.select(*KEY, "closed_ts"), KEY).filter(F.col("closed_ts").isNull() | (F.col("record_ts") > F.col("closed_ts")))
    fresh = bursts.quiet_period_summaries(rest.drop("closed_ts"), gap, opening=starts.drop("closed_ts"), deduplicate=False)
    return met.filter(~stands).drop("first_new"), fresh


def corrections(history: DataFrame, payments: DataFrame, late: DataFrame, gap: dt.timedelta | float = DEFAULT_GAP) -> DataFrame:
    """Published summaries with a wrong count, each beside the summary that is right at its time, if any."""
    stale, fresh = recompute(history, payments, late, gap)
    published = stale.select(*AT, F.col("useTime").alias("published_use_time"), F.col("totalAmount").alias("published_total"))
    right = published.join(fresh.select(*AT, "brandID", "transactionTypeId", "useTime", "totalAmount"), AT, "left")
    return right.filter(~F.col("useTime").eqNullSafe(F.col("published_use_time")))


def by_day(summaries: DataFrame) -> DataFrame:
    """Summaries with the UTC day of their emission."""
    return summaries.select(*COLUMNS, F.date_from_unix_date(F.expr("cast(floor(unix_micros(emit_ts) / 86400000000) as int)")).alias("day"))


def write_history(summaries: DataFrame, path: str) -> None:
    """Store summaries as a new table with a folder for each day."""
    by_day(summaries).repartition("day", F.pmod(F.hash(*KEY), F.lit(8))).write.partitionBy("day").parquet(path)


def read_history(like: DataFrame, path: str) -> DataFrame:
    """The table that ``write_history`` made from summaries ``like`` these."""
    return like.sparkSession.read.schema(by_day(like).schema).parquet(path)


def refresh_history(path: str, payments: DataFrame, late: DataFrame, gap: dt.timedelta | float = DEFAULT_GAP) -> DataFrame:
    """Bring a stored history up to date.  One row (day, removed, added, summaries) per day that changed.

    Days that do not change keep their files.  A changed summary counts as removed
    and as added.  The rows of the changed days are written beside the table
    first, so a refresh that fails on the way can be run again.
    """
    spark = payments.sparkSession
    history = spark.read.parquet(path)
    history = spark.read.schema(history.schema).parquet(path)
    stale, fresh = recompute(history, payments, late, gap)
    rest = [name for name in COLUMNS if name not in AT]
    old, new = (by_day(side).select(*AT, "day", F.struct(*rest).alias(name)) for side, name in ((stale, "old"), (fresh, "new")))
    differ = session.land(old.join(new, [*AT, "day"], "full").filter(~F.col("old").eqNullSafe(F.col("new"))), "changed-summaries")
    days = session.land(differ.groupBy("day").agg(F.count("old").alias("removed"), F.count("new").alias("added")), "changed-days")

    touched = history.join(days.select("day"), "day", "left_semi").join(differ.filter("old is not null").select(*AT), AT, "left_anti")
    added = differ.filter("new is not null").select(*AT, "new.*", "day")
    rows = session.land(touched.select(*COLUMNS, "day").unionByName(added.select(*COLUMNS, "day")), "refreshed-days")
    rows.repartition("day", F.pmod(F.hash(*KEY), F.lit(8))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    counts = session.land(rows.groupBy("day").agg(F.count(F.lit(1)).alias("summaries")), "day-counts")
    for emptied in days.join(counts, "day", "left_anti").select("day").toLocalIterator():  # no row tells Spark to overwrite these
        rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={emptied.day}")
    return days.join(counts, "day", "left").select("day", "removed", "added", F.coalesce("summaries", F.lit(0)).alias("summaries"))
