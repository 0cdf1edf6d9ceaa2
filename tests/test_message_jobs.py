"""Jobs that start from raw messages against plain Python over the decoded payments."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from paytally.operators import snapshot
from paytally.plans import batch
from paytally.schemas import ORDER
from paytally.sources import tables


def plain_summaries(payments, opening):
    """(customerId, paymentType, useTime) -> total, attributes and emission time, key by key in order."""
    by_key = defaultdict(list)
    for row in payments:
        by_key[row.customerId, row.paymentType].append(row)
    found = {}
    for key, rows in by_key.items():
        rows.sort(key=lambda row: tuple(row[name] for name in ORDER))
        count, total = opening.get(key, (0, 0))
        for row, after in zip(rows, [*rows[1:], None]):
            count, total = count + 1, total + row.totalAmount
            if after is None or after.record_ts - row.record_ts > batch.DEFAULT_GAP:
                found[(*key, count)] = (total, row.brandID, row.transactionTypeId, row.record_ts + batch.DEFAULT_GAP)
    return found


def as_dict(summaries):
    return {(r.customerId, r.paymentType, r.useTime): (r.totalAmount, r.brandID, r.transactionTypeId, r.emit_ts) for r in summaries.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_summaries_from_messages(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    payments = batch.run_payment_decode(spark, tables_dir).collect()
    assert as_dict(batch.run_message_quiet_period_summaries(spark, tables_dir)) == plain_summaries(payments, {})


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_restart_counts_unconsumed_messages_on_stored_totals(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    committed = {row.src_partition: row.next_offset for row in tables.committed_offsets(spark, tables_dir).collect()}
    payments = [row for row in batch.run_payment_decode(spark, tables_dir).collect() if row.src_offset >= committed.get(row.src_partition, 0)]
    opening = {(r.customerId, r.paymentType): (r.useTime, r.totalAmount) for r in snapshot.import_snapshot(tables.stored_summaries(spark, tables_dir)).collect()}
    assert as_dict(batch.run_aggregation_restart_from_offsets(spark, tables_dir)) == plain_summaries(payments, opening)
