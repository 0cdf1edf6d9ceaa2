"""Join each event with the state that was in force at its time.

A window over all events and states of a key would put a busy key in one task.
Here the time line is cut into slices: inside a slice a window finds the latest
state, and a small table with one row per key and slice hands on the last state of
earlier slices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.timing import micros
from paytally.operators.ordered_scan import DEFAULT_SLICE


def join_in_force(
    events: DataFrame,
    states: DataFrame,
    by: list[str],
    event_time: str,
    state_time: str,
    slice_width: dt.timedelta | float = DEFAULT_SLICE,
) -> DataFrame:
    """Every row of ``events`` with a struct ``in_force``: the last of its key's states at or before its time.

    The struct holds the columns of ``states`` but ``by``, and is null before a
    key's first state.  ``states`` is read twice; a key has one state at a time.
    """
    time = lambda name: F.unix_micros(name).alias("_t")
    state = F.struct(*[name for name in states.columns if name not in by]).alias("in_force")
    held = states.select(*by, time(state_time), state)
    rows = events.select("*", time(event_time), F.lit(True).alias("_event")).unionByName(held, allowMissingColumns=True)
    rows = rows.withColumn("_slice", F.floor(F.col("_t") / micros(slice_width)))

    keys = [*by, "_slice"]
    upto = Window.partitionBy(*keys).orderBy("_t", F.col("_event").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("in_force", F.last("in_force", ignorenulls=True).over(upto)).filter("_event")

    last = rows.groupBy(*keys).agg(F.max_by("in_force", F.when(F.col("in_force").isNotNull(), F.col("_t"))).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = last.select(*keys, F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    return local.join(handed_on, keys).select(*events.columns, F.coalesce("in_force", "_earlier").alias("in_force"))
