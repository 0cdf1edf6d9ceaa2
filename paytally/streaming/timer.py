"""Quiet-period summaries on the wall clock, for live feeds.

Keyed state that never expires holds each key's lifetime count and sum and
its latest payment.  Every input batch for a key puts the time at which the key is
due to *now + gap*; when a key has been quiet for ``gap`` of wall-clock time a
processing-time timer fires and the key's cumulative summary is emitted - even
when no new data arrives at all.  "Latest" follows arrival: a later batch wins, and
within a batch record time, then position.

Calls between Spark and a stateful Python task cost milliseconds each, so keys are
dealt to ``GROUPS`` groups.  A group's keys share one state value, an Arrow table with a
row per key, and one timer, set to the time at which the first of them is due.

Input is each ingested batch's activity per key (``ingest.activity_stream``), so a
key reaches its Python task as one row a batch, however many payments it has.

Opening totals from an earlier run's store enter as initial state, once.
Emission points depend on arrival timing, so a replay may group payments
differently from the event-time job; a key's last summary always carries its
lifetime totals.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from paytally.functions.timing import DEFAULT_GAP, micros
from paytally.functions.keys import summary_id
from paytally.schemas import KEY, TOTAL

# Runs in Python workers: ship this module's code with the query.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUPS = 1024
_STATE = T.StructType([T.StructField("keys", T.BinaryType())])
_KEYS = pa.schema(
    [
        ("customerId", pa.int32()),
        ("paymentType", pa.int32()),
        ("useTime", pa.int64()),
        ("total", pa.decimal128(38, 2)),
        ("brandID", pa.int32()),
        ("transactionTypeId", pa.int32()),
        ("last_ms", pa.int64()),
        ("pending", pa.bool_()),
    ]
)

OUTPUT = T.StructType(
    [
        T.StructField("customerId", T.IntegerType()),
        T.StructField("paymentType", T.IntegerType()),
        T.StructField("brandID", T.IntegerType()),
        T.StructField("transactionTypeId", T.IntegerType()),
        T.StructField("useTime", T.LongType()),
        T.StructField("total", T.StringType()),
        T.StructField("emit_ms", T.LongType()),
    ]
)
_OUTPUT_COLUMNS = OUTPUT.fieldNames()


def _added(earlier: pa.Table, later: pa.Table) -> pa.Table:
    """One row per key of both: counts and sums added, the rest from the key's last row."""
    totals, latest = ("useTime", "total"), ("brandID", "transactionTypeId", "last_ms", "pending")
    rows = pa.concat_tables([earlier, later]).group_by(KEY, use_threads=False)
    found = rows.aggregate([*((name, "sum") for name in totals), *((name, "last") for name in latest)])
    columns = [*KEY, *(f"{name}_sum" for name in totals), *(f"{name}_last" for name in latest)]
    return found.select(columns).rename_columns(_KEYS.names).cast(_KEYS)


class WallClockQuietProcessor(StatefulProcessor):
    """Per group of keys: each key's lifetime totals and latest payment, and one processing-time timer."""

    def __init__(self, gap_ms: int):
        self.gap_ms = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("summaries", _STATE)

    def _read(self) -> pa.Table:
        current = self.state.get()
        return _KEYS.empty_table() if current is None else pa.ipc.open_stream(bytes(current[0])).read_all()

    def _write(self, keys: pa.Table) -> None:
        """Keep the group's keys, and set its timer to the first that is due."""
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, _KEYS) as stream:
            stream.write_table(keys)
        self.state.update((out.getvalue().to_pybytes(),))
        for t in list(self.handle.listTimers()):
            self.handle.deleteTimer(t)
        first = pc.min(keys.filter(keys["pending"])["last_ms"]).as_py()
        if first is not None:
            self.handle.registerTimer(first + self.gap_ms)

    def _release(self, keys: pa.Table, until_ms: int) -> tuple[pa.Table, pd.DataFrame]:
        """The keys once those due have given their summaries, and these summaries."""
        due = pc.fill_null(pc.and_(keys["pending"], pc.less_equal(keys["last_ms"], until_ms - self.gap_ms)), False)
        given = keys.filter(due)
        given = given.append_column("emit_ms", pc.add(given["last_ms"], self.gap_ms))
        given = given.set_column(given.column_names.index("total"), "total", given["total"].cast(pa.string()))
        waiting = pc.and_(keys["pending"], pc.invert(due))
        return keys.set_column(_KEYS.names.index("pending"), "pending", waiting), given.select(_OUTPUT_COLUMNS).to_pandas()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values("batch", kind="mergesort")
        now_ms = timerValues.getCurrentProcessingTimeInMs()
        # Rows grouped by the key itself may come without it.
        alone = {name: value for name, value in zip(KEY, key) if name not in batch}
        batch = batch.rename(columns={"payments": "useTime", "amount": "total"}).assign(**alone, last_ms=now_ms, pending=True)
        # Quiet periods that were over before these payments came.
        keys, due = self._release(self._read(), now_ms)
        self._write(_added(keys, pa.Table.from_pandas(batch, _KEYS, preserve_index=False)))
        if len(due):
            yield due

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until_ms = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentProcessingTimeInMs())
        keys, due = self._release(self._read(), until_ms)
        if len(due):
            self._write(keys)
            yield due

    def handleInitialState(self, key, initialState, timerValues) -> None:
        opening = pa.Table.from_pandas(initialState.assign(last_ms=None, pending=False), _KEYS, preserve_index=False)
        self._write(_added(opening, self._read()))

    def close(self) -> None:
        pass


def wall_clock_summaries(
    activity: DataFrame,
    gap: dt.timedelta | float = DEFAULT_GAP,
    opening_snapshot: DataFrame | None = None,
) -> DataFrame:
    """The processor's output stream over a stream of activity per key."""
    keyed = activity.filter(F.col("customerId").isNotNull() & F.col("paymentType").isNotNull())
    group = F.pmod(F.hash(*KEY), F.lit(GROUPS)).alias("group")
    rows = keyed.select(group, *KEY, "payments", "amount", "brandID", "transactionTypeId", "batch").groupBy("group")
    processor = WallClockQuietProcessor(micros(gap) // 1000)
    if opening_snapshot is None:
        return rows.transformWithStateInPandas(
            statefulProcessor=processor, outputStructType=OUTPUT, outputMode="Append", timeMode="ProcessingTime"
        )
    initial = opening_snapshot.select(
        group,
        *KEY,
        F.col("useTime").cast("bigint").alias("useTime"),
        F.col("totalAmount").cast(TOTAL).alias("total"),
        "brandID",
        "transactionTypeId",
    ).groupBy("group")
    return rows.transformWithStateInPandas(
        statefulProcessor=processor,
        outputStructType=OUTPUT,
        outputMode="Append",
        timeMode="ProcessingTime",
        initialState=initial,
    )


def run_until_quiet(query: StreamingQuery, gap: dt.timedelta | float = DEFAULT_GAP, settle_s: float = 3.0) -> None:
    """Let a processing-time query drain its input, wait out the gap, then stop it.

    Processing-time timers fire only while the query runs, so a bounded run keeps it
    alive until a batch without input has ended that began ``gap`` plus ``settle_s``
    after the last one with input, however long either takes: that batch, or one
    before it, has given every summary that was due.
    """
    wait = dt.timedelta(seconds=micros(gap) / 1e6 + settle_s)
    last_input = None
    while True:
        if query.exception() is not None:
            raise query.exception()
        began = None
        for progress in query.recentProgress:
            began = dt.datetime.fromisoformat(progress["timestamp"])
            if last_input is None or (progress["numInputRows"] > 0 and began > last_input):
                last_input = began
        if began is not None and began >= last_input + wait:
            break
        time.sleep(0.5)
    query.stop()


def summaries_of(events: DataFrame) -> DataFrame:
    """Typed summary rows of the processor's output."""
    return events.select(
        summary_id("customerId", "paymentType", "useTime").alias("customerPaymentId"),
        "customerId",
        "brandID",
        "paymentType",
        "transactionTypeId",
        "useTime",
        F.col("total").cast(TOTAL).alias("totalAmount"),
        F.timestamp_millis("emit_ms").alias("emit_ts"),
    )
