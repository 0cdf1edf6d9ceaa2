"""Daily closings and the audit of stored totals, on hand-made rows."""

import datetime as dt
from decimal import Decimal

from paytally.plans import audits
from paytally.sources import tables


def test_daily_closings_fill_quiet_days(spark):
    at = lambda day, hour=0: dt.datetime(2026, 6, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, 1, 5, 6, 1, Decimal("2.00"), at(1, 8)), (1, 1, 5, 7, 3, Decimal("1.00"), at(1, 9)), (1, 1, 5, 8, 4, Decimal("9.00"), at(3)), (2, 1, 5, 6, 1, Decimal("4.00"), at(4, 23))]
    schema = "customerId int, paymentType int, brandID int, transactionTypeId int, useTime bigint, totalAmount decimal(28,2), emit_ts timestamp"
    found = {(row.customerId, row.day.day): row.useTime for row in audits.daily_closings(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(1, 1): 3, (1, 2): 3, (1, 3): 4, (1, 4): 4, (2, 4): 1}


def test_audit_covers_both_sides(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = audits.run_stored_totals_audit(spark, folder).collect()
    assert len({(row.customerId, row.paymentType) for row in rows}) == len(rows)
    committed = {row.src_partition: row.next_offset for row in tables.committed_offsets(spark, folder).collect()}
    messages = audits.consumed_messages(tables.payment_messages(spark, folder), tables.committed_offsets(spark, folder))
    assert all(row.src_offset < committed[row.src_partition] for row in messages.select("src_partition", "src_offset").collect())
    payments = audits.decode.decode_messages(messages).select("src_partition", "src_offset", "pos").distinct().count()
    assert sum(row.feed_use_time for row in rows) == payments
    for row in rows:
        assert row.use_time_difference == (row.stored_use_time or 0) - row.feed_use_time
        assert row.total_difference == (row.stored_total or 0) - row.feed_total


def test_last_day_equals_lifetime_totals(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = audits.run_daily_closing_totals(spark, folder).collect()
    last = max(row.day for row in rows)
    closing = {(row.customerId, row.paymentType): (row.useTime, row.totalAmount) for row in rows if row.day == last}
    lifetime = audits.totals.totals_by_key(tables.payment_rows(spark, folder)).collect()
    assert closing == {(row.customerId, row.paymentType): (row.useTime, row.totalAmount) for row in lifetime}
