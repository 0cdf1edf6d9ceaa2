"""Corrected, refreshed and looked-up summaries against full runs and plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from paytally.operators import asof, bursts, refresh, snapshot
from paytally.plans import batch, history
from paytally.schemas import PAYMENTS
from paytally.sources import tables

SECOND = dt.timedelta(seconds=1)
START = dt.datetime(2026, 6, 1, 23, 50, tzinfo=dt.timezone.utc)


def made_payments(seed: int, count: int, customers: int = 3) -> list[tuple]:
    """Made-up payments around midnight, with ties in time and gaps of exactly ten seconds."""
    draw = random.Random(seed)
    return [
        (draw.randint(1, customers), draw.randint(1, 5), "7", 1, 3, 0, Decimal(draw.randint(-500, 900)), START + draw.randint(0, 240) * 5 * SECOND, 0, offset, 0)
        for offset in range(count)
    ]


def summary_rows(df) -> set[tuple]:
    return {tuple(row) for row in df.select(*refresh.COLUMNS).collect()}


@pytest.mark.parametrize("seed", range(3))
def test_refreshed_history_equals_a_full_run(spark, tmp_path, seed):
    rows = made_payments(seed, 120)
    draw = random.Random(seed)
    late_offsets = set(draw.sample(range(120), 4))
    payments = spark.createDataFrame(rows, PAYMENTS).cache()
    late = payments.filter(payments.src_offset.isin(late_offsets))
    old = bursts.quiet_period_summaries(payments.filter(~payments.src_offset.isin(late_offsets)))
    before, after = summary_rows(old), summary_rows(bursts.quiet_period_summaries(payments))

    path = str(tmp_path / "history")
    refresh.write_history(old, path)
    changed = {row.day: (row.removed, row.added, row.summaries) for row in refresh.refresh_history(path, payments, late).collect()}
    assert summary_rows(refresh.read_history(old, path)) == after

    day = lambda row: row[-1].date()
    want = {}
    for each in {day(row) for row in before ^ after}:
        of = lambda rows: sum(day(row) == each for row in rows)
        want[each] = (of(before - after), of(after - before), of(after))
    assert changed == want

    right = {(row[1], row[3], row[7]): (row[2], row[4], row[5], row[6]) for row in after}
    wrong = {}
    for row in before:
        place = (row[1], row[3], row[7])
        if right.get(place, (0, 0, None))[2] != row[5]:
            wrong[place] = (row[5], row[6], *right.get(place, (None,) * 4))
    found = {(r.customerId, r.paymentType, r.emit_ts): tuple(r)[3:] for r in refresh.corrections(old, payments, late).collect()}
    assert found == wrong


def test_refresh_leaves_other_days_alone_and_empties_a_day(spark, tmp_path):
    """One late payment joins the last burst before midnight to the first one after it."""
    pay = lambda offset, seconds: (1, 1, None, 1, 1, 0, Decimal(5), dt.datetime(2026, 6, 1, 23, 59, 45, tzinfo=dt.timezone.utc) + seconds * SECOND, 0, offset, 0)
    rows = [pay(0, -86400), pay(1, 0), pay(2, 15), pay(3, 8)]
    payments = spark.createDataFrame(rows, PAYMENTS)
    path = tmp_path / "history"
    refresh.write_history(bursts.quiet_period_summaries(payments.filter("src_offset < 3")), str(path))
    files = lambda day: {file.name for file in (path / f"day={day}").glob("*.parquet")}
    untouched = files("2026-05-31")
    changed = {str(row.day): tuple(row)[1:] for row in refresh.refresh_history(str(path), payments, payments.filter("src_offset = 3")).collect()}
    assert changed == {"2026-06-01": (1, 0, 0), "2026-06-02": (1, 1, 1)}
    assert files("2026-05-31") == untouched
    history_rows = refresh.read_history(bursts.quiet_period_summaries(payments), str(path))
    assert summary_rows(history_rows) == summary_rows(bursts.quiet_period_summaries(payments))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_corrections_on_the_tables(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    committed = {row.src_partition: row.next_offset for row in tables.committed_offsets(spark, tables_dir).collect()}
    payments = batch.landed_message_payments(spark, tables.payment_messages(spark, tables_dir), "test")
    rows = [tuple(row) for row in payments.collect()]
    consumed = spark.createDataFrame([row for row in rows if row[9] < committed.get(row[8], 0)], PAYMENTS)
    right = {(r.customerId, r.paymentType, r.emit_ts): (r.brandID, r.transactionTypeId, r.useTime, r.totalAmount) for r in bursts.quiet_period_summaries(payments).collect()}
    want = {}
    for r in bursts.quiet_period_summaries(consumed).collect():
        place = (r.customerId, r.paymentType, r.emit_ts)
        found = right.get(place, (None,) * 4)
        if found[2] != r.useTime:
            want[place] = (r.useTime, r.totalAmount, *found)
    got = {tuple(row)[:3]: tuple(row)[3:] for row in history.run_published_summary_corrections(spark, tables_dir).collect()}
    assert got == want
    assert all(row[4] is None or row[4] > row[0] for row in got.values())


def test_history_refresh_on_the_tables(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    reads = [tuple(row) for row in tables.topic_reads(spark, tables_dir).collect()]
    newest = max(row[1] for row in reads)
    end = lambda partition, before: max((row[2] for row in reads if row[0] == partition and (row[1] < newest or not before)), default=0)
    rows = [tuple(row) for row in batch.run_payment_decode(spark, tables_dir).collect()]
    full = lambda before: summary_rows(bursts.quiet_period_summaries(spark.createDataFrame([row for row in rows if row[9] < end(row[8], before)], PAYMENTS)))
    old, new = full(True), full(False)
    want = {}
    for day in {row[-1].date() for row in old ^ new}:
        of = lambda rows: sum(row[-1].date() == day for row in rows)
        want[day] = (of(old - new), of(new - old), of(new))
    got = {row.day: tuple(row)[1:] for row in history.run_summary_history_refresh(spark, tables_dir).collect()}
    assert got == want and got


@pytest.mark.parametrize("slice_seconds", [1, 7, 3600])
def test_state_in_force_for_any_slice_width(spark, slice_seconds):
    draw = random.Random(slice_seconds)
    at = lambda: START + draw.randint(0, 300) * SECOND
    events = [(k, draw.choice([1, 2, 3, None]), at()) for k in range(200)]
    states = list({(key, time): (key, f"s{key}-{time:%H%M%S}", time) for key, time in ((draw.choice([1, 2]), at()) for _ in range(30))}.values())
    found = asof.join_in_force(
        spark.createDataFrame(events, "event int, key int, at timestamp"), spark.createDataFrame(states, "key int, name string, since timestamp"), ["key"], "at", "since", slice_seconds
    )
    for row in found.filter("key is not null").collect():
        held = [state for state in states if state[0] == row.key and state[2].replace(tzinfo=None) <= row["at"]]
        assert (row.in_force and row.in_force.name) == (max(held, key=lambda state: state[2])[1] if held else None)
    assert found.count() == len([event for event in events if event[1]])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_summary_in_force_on_the_tables(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    states = defaultdict(list)
    for row in snapshot.import_snapshot(tables.stored_summaries(spark, tables_dir)).collect():
        states[row.customerId, row.paymentType].append((dt.datetime.min, row.useTime, row.totalAmount, row.brandID, row.transactionTypeId, None))
    for row in batch.run_quiet_period_with_opening_totals(spark, tables_dir).collect():
        states[row.customerId, row.paymentType].append((row.emit_ts, row.useTime, row.totalAmount, row.brandID, row.transactionTypeId, row.emit_ts))
    found = history.run_summary_in_force_at_payment(spark, tables_dir).collect()
    assert len(found) == tables.payment_rows(spark, tables_dir).dropDuplicates(["src_partition", "src_offset", "pos"]).count()
    for row in found:
        held = [state for state in states[row.customerId, row.paymentType] if state[0] <= row.record_ts]
        assert tuple(row)[6:] == (max(held, key=lambda state: state[0])[1:] if held else (None,) * 5)
