"""Streaming jobs on small hand-made inputs: exact output, late data, repeated deliveries, restarts."""

from __future__ import annotations

import datetime as dt
import decimal
import time
from types import SimpleNamespace

import pandas as pd
from timeline import BASE_MS

from paytally.schemas import MESSAGES, PAYMENTS
from paytally.streaming import  messages, timer

DELAY = dt.timedelta(milliseconds=500)


# Messages made up for the test: good, empty, copied and malformed ones.
MESSAGE_VALUES = [
    '[{"customerId":1,"paymentType":1,"totalAmount":10.5}]',
    "[]",
    '[{"customerId":2,"paymentType":1,"totalAmount":1},{"customerId":2,"paymentType":1,"totalAmount":2}]',
    "not json",
    None,
    '[{"customerId":"x"}]',
]


def _message_rows():
    base = dt.datetime.fromtimestamp(BASE_MS / 1000, tz=dt.timezone.utc)
    rows = [(v, base + dt.timedelta(seconds=i), 0, i) for i, v in enumerate(MESSAGE_VALUES)]
    return rows + [rows[2]]


def _message_parts(spark):
    """The messages in two parts; the second delivers offsets 0 and 3 again."""
    rows = _message_rows()
    first, second = [r for r in rows if r[3] < 4], [r for r in rows if r[3] in (0, 3, 4, 5)]
    return [spark.createDataFrame(part, MESSAGES) for part in (first, second)]


def _timer(now: list[int]) -> timer.WallClockQuietProcessor:
    """A processor over a plain Python state, at the times of ``now``."""
    held: dict = {"state": None, "timers": []}
    state = SimpleNamespace(get=lambda: held["state"], update=lambda value: held.update(state=value))
    processor = timer.WallClockQuietProcessor(10_000)
    processor.init(SimpleNamespace(
        getValueState=lambda name, schema: state,
        listTimers=lambda: list(held["timers"]),
        deleteTimer=held["timers"].remove,
        registerTimer=held["timers"].append,
    ))
    processor.clock = SimpleNamespace(getCurrentProcessingTimeInMs=lambda: now[0])
    processor.timers = held["timers"]
    return processor


def test_timer_gives_a_due_summary_before_new_payments_count(spark):
    """The job was down when the quiet period ended, and new payments come first after its restart."""
    now = [1000]
    processor = _timer(now)
    activity = lambda batch, n, brand: iter([pd.DataFrame({"payments": [n], "amount": [decimal.Decimal(n)], "brandID": [brand], "transactionTypeId": [1], "batch": [batch]})])
    assert list(processor.handleInputRows((1, 2), activity(0, 3, 7), processor.clock)) == []
    now[0] = 9000
    assert list(processor.handleInputRows((1, 2), activity(1, 1, 8), processor.clock)) == [] and processor.timers == [19_000]
    now[0] = 30_000
    (due,) = processor.handleInputRows((1, 2), activity(2, 5, 9), processor.clock)
    assert due.values.tolist() == [[1, 2, 8, 1, 4, "4.00", 19_000]]
    fired = SimpleNamespace(getExpiryTimeInMs=lambda: 40_000)
    (last,) = processor.handleExpiredTimer((1, 2), processor.clock, fired)
    assert last.values.tolist() == [[1, 2, 9, 1, 9, "9.00", 40_000]]
    assert list(processor.handleExpiredTimer((1, 2), processor.clock, fired)) == []


def test_keys_of_one_timer_group_are_each_due_on_their_own(spark):
    now = [1000]
    processor = _timer(now)
    rows = lambda batch, *keys: iter([pd.DataFrame(
        [(*key, n, decimal.Decimal(n), 7, 1, batch) for *key, n in keys],
        columns=["customerId", "paymentType", "payments", "amount", "brandID", "transactionTypeId", "batch"],
    )])
    opening = pd.DataFrame({"customerId": [1, 9], "paymentType": [2, 2], "useTime": [10, 5], "total": [decimal.Decimal("0.50")] * 2, "brandID": [3, 3], "transactionTypeId": [1, 1]})
    processor.handleInitialState((5,), opening, processor.clock)
    assert processor.timers == []
    assert list(processor.handleInputRows((5,), rows(0, (1, 2, 3), (4, 1, 2)), processor.clock)) == []
    now[0] = 6000
    assert list(processor.handleInputRows((5,), rows(1, (4, 1, 1)), processor.clock)) == [] and processor.timers == [11_000]
    now[0] = 11_000
    (first,) = processor.handleExpiredTimer((5,), processor.clock, SimpleNamespace(getExpiryTimeInMs=lambda: 11_000))
    assert first.values.tolist() == [[1, 2, 7, 1, 13, "3.50", 11_000]] and processor.timers == [16_000]
    now[0] = 16_000
    (second,) = processor.handleExpiredTimer((5,), processor.clock, SimpleNamespace(getExpiryTimeInMs=lambda: 16_000))
    assert second.values.tolist() == [[4, 1, 7, 1, 3, "3.00", 16_000]] and processor.timers == []


def test_bounded_timer_run_waits_for_the_batch_that_gives_the_last_summaries():
    """Slow batches: the one that began after the gap ends long after the gap itself."""
    began = lambda second, rows: {"timestamp": f"2026-06-01T00:00:{second:02d}.000Z", "numInputRows": rows}
    ended = [began(0, 5), began(1, 0), began(9, 0), began(14, 0)]

    class Query:
        polls, stopped_after = 0, None
        exception = staticmethod(lambda: None)

        @property
        def recentProgress(self):
            self.polls += 1
            return ended[: self.polls]

        def stop(self):
            self.stopped_after = self.polls

    query = Query()
    timer.run_until_quiet(query, dt.timedelta(seconds=10))
    assert query.stopped_after == 4
