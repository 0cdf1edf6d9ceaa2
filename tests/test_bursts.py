"""Quiet-period summaries, burst deltas and running totals on the hand-made timeline."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from timeline import GAP, expected_rows, payments_df, ts

from paytally.functions.keys import summary_id
from paytally.operators import bursts, totals
from paytally.schemas import KEY


def _summary_tuples(df):
    return sorted(
        (r.customerId, r.paymentType, r.brandID, r.transactionTypeId, r.useTime, r.totalAmount,
         r.emit_ts.replace(tzinfo=None))
        for r in df.collect()
    )


@pytest.mark.parametrize("slice_seconds", [0.001, 1, 7, 60, 86400])
def test_timeline_summaries_for_any_slice_width(spark, slice_seconds):
    got = bursts.quiet_period_summaries(
        payments_df(spark, copies={1, 8}), GAP, slice_width=dt.timedelta(seconds=slice_seconds)
    )
    assert _summary_tuples(got) == expected_rows()


def test_summary_ids_are_repeatable_six_digit_text(spark):
    got = bursts.quiet_period_summaries(payments_df(spark), GAP)
    again = got.select(*KEY, "useTime", summary_id("customerId", "paymentType", "useTime").alias("id2"))
    joined = got.join(again, on=[*KEY, "useTime"]).collect()
    assert all(r.customerPaymentId == r.id2 for r in joined)
    assert all(100000 <= int(r.customerPaymentId) <= 999998 and len(r.customerPaymentId) == 6 for r in joined)


def test_opening_totals_are_added_once(spark):
    opening = spark.createDataFrame(
        [(1, 1, 10, decimal.Decimal("1000000.00")), (9, 4, 3, decimal.Decimal("5.00"))],
        "customerId int, paymentType int, opening_use_time bigint, opening_total decimal(28,2)",
    )
    got = bursts.quiet_period_summaries(payments_df(spark), GAP, opening=opening)
    key11 = sorted((r.useTime, r.totalAmount) for r in got.collect() if (r.customerId, r.paymentType) == (1, 1))
    assert key11 == [(13, decimal.Decimal("1600000.00")), (15, decimal.Decimal("2500000.00"))]
    assert not [r for r in got.collect() if r.customerId == 9]


def test_exact_decimal_totals(spark):
    opening = spark.createDataFrame(
        [(1, 2, 1, decimal.Decimal("16777216.00"))],
        "customerId int, paymentType int, opening_use_time bigint, opening_total decimal(28,2)",
    )
    one = [(0, 0, 1, 2, 1, -1, 150001)]
    got = bursts.quiet_period_summaries(payments_df(spark, one), GAP, opening=opening).collect()
    assert got[0].totalAmount == decimal.Decimal("16927217.00")


def test_burst_deltas_add_up(spark):
    got = sorted(
        (r.customerId, r.paymentType, r.burst_start.replace(tzinfo=None), r.burst_end.replace(tzinfo=None), r.payments, r.amount)
        for r in bursts.burst_deltas(payments_df(spark, copies={3}), GAP, slice_width=dt.timedelta(seconds=5)).collect()
    )
    d = decimal.Decimal

    def plain(ms):
        return ts(ms).replace(tzinfo=None)

    assert got == sorted([
        (1, 1, plain(0), plain(13999), 3, d("600000.00")),
        (1, 1, plain(24000), plain(26000), 2, d("900000.00")),
        (1, 2, plain(5000), plain(5000), 1, d("300000.00")),
        (2, 1, plain(30000), plain(40000), 3, d("510000.00")),
    ])


def test_running_totals_and_latest(spark):
    df = payments_df(spark, copies={0})
    run = {r.src_offset: (r.useTime, r.totalAmount) for r in totals.running_totals(df, slice_width=3).collect()}
    assert run[8] == (3, decimal.Decimal("510000.00"))
    assert run[7] == (2, decimal.Decimal("330000.00"))
    assert run[5] == (5, decimal.Decimal("1500000.00"))
    latest = {(r.customerId, r.paymentType): (r.brandID, r.transactionTypeId) for r in totals.latest_attributes(df).collect()}
    assert latest == {(1, 1): (14, 7), (1, 2): (20, -1), (2, 1): (29, 9)}
    tot = {(r.customerId, r.paymentType): (r.useTime, r.totalAmount) for r in totals.totals_by_key(df).collect()}
    assert tot[(1, 1)] == (5, decimal.Decimal("1500000.00"))


@pytest.mark.parametrize("busy", [0, 3, 100])
def test_keys_in_one_piece_give_the_summaries_of_sliced_keys(spark, busy):
    opening = spark.createDataFrame([(1, 1, 10, decimal.Decimal("1000000.00"))], "customerId int, paymentType int, opening_use_time bigint, opening_total decimal(28,2)")
    unplaced = payments_df(spark).limit(1).selectExpr("* except (customerId)", "cast(null as int) as customerId")
    payments = payments_df(spark).unionByName(unplaced)
    for stored in (None, opening):
        got = bursts.summaries_by_key(payments, GAP, stored, busy)
        assert _summary_tuples(got) == _summary_tuples(bursts.quiet_period_summaries(payments, GAP, stored, deduplicate=False))


def test_keys_in_one_piece_are_shuffled_once(spark, capsys):
    bursts.summaries_by_key(payments_df(spark), GAP).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
