"""Feed reports against plain Python over the same payments and messages."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from paytally.operators import bursts, repeats
from paytally.plans import batch, reports
from paytally.schemas import MESSAGES, PAYMENTS
from paytally.sources import tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def landed(spark, folder):
    """Each landed payment once."""
    return list({(row.src_partition, row.src_offset, row.pos): row for row in tables.payment_rows(spark, folder).collect()}.values())


def repeated(payments: list[tuple], within: dt.timedelta) -> dict[tuple, tuple]:
    """By position: how many earlier payments of the order, and the last one's position."""
    found, by_order = {}, defaultdict(list)
    for order, ts, *place in sorted(payments, key=lambda row: row[1:]):
        if order is None:
            continue
        earlier = [other for other in by_order[order] if ts - other[0] <= within]
        if earlier:
            found[tuple(place)] = (len(earlier), tuple(earlier[-1][1]))
        by_order[order].append((ts, place))
    return found


@pytest.mark.parametrize("slice_seconds", [1, 60, 5000])
def test_repeated_payments_for_any_slice_width(spark, slice_seconds):
    """Made-up order ids, one of them in a third of all payments, with payments exactly one period apart."""
    draw, start = random.Random(slice_seconds), dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = []
    for offset in range(300):
        order = draw.choice(["0000", "0000", *(str(draw.randint(1, 60)) for _ in range(3)), None])
        rows.append((draw.randint(1, 9), 1, order, 1, 1, 0, Decimal(offset), start + dt.timedelta(seconds=30 * draw.randint(0, 400)), 0, offset, 0))
    found = repeats.repeated_payments(spark.createDataFrame(rows, PAYMENTS), dt.timedelta(minutes=10), slice_seconds).collect()
    want = repeated([(row[2], row[7], *row[8:]) for row in rows], dt.timedelta(minutes=10))
    assert {(r.src_partition, r.src_offset, r.pos): (r.earlier_payments, (r.previous_partition, r.previous_offset, r.previous_pos)) for r in found} == want
    assert all(r.totalAmount == r.src_offset and r.previous_amount == r.previous_offset for r in found)


def test_orders_on_the_tables(spark, folder):
    payments = batch.run_payment_decode(spark, folder).collect()
    want = repeated([(row.saleOrderId, row.record_ts, row.src_partition, row.src_offset, row.pos) for row in payments], repeats.HOUR)
    found = reports.run_repeated_order_payments(spark, folder).collect()
    assert {(r.src_partition, r.src_offset, r.pos): (r.earlier_payments, (r.previous_partition, r.previous_offset, r.previous_pos)) for r in found} == want

    counts = Counter(row.saleOrderId for row in payments if row.saleOrderId is not None)
    top = sorted(counts, key=lambda order: (-counts[order], order))[:100]
    customers = {order: len({row.customerId for row in payments if row.saleOrderId == order}) for order in top}
    ranked = sorted(tuple(row) for row in reports.run_most_frequent_order_ids(spark, folder).collect())
    assert ranked == [(rank, order, counts[order], customers[order]) for rank, order in enumerate(top, 1)]


def test_takings_and_shared_customers(spark, folder, landed):
    sums = defaultdict(lambda: [0, set(), Decimal(0)])
    for row in landed:
        day = row.record_ts.date()
        for level in [(day, row.brandID, row.paymentType), (day, row.brandID, None), (day, None, None), (None, None, None)]:
            held = sums[level]
            held[0] += 1
            held[1].add(row.customerId)
            held[2] += row.totalAmount
    found = {tuple(row)[:3]: tuple(row)[3:] for row in reports.run_daily_brand_takings(spark, folder).collect()}
    assert found == {level: (n, len(customers), amount) for level, (n, customers, amount) in sums.items()}

    brands = defaultdict(set)
    for row in landed:
        if row.customerId and row.brandID:
            brands[row.brandID].add(row.customerId)
    shared = {(a, b): len(brands[a] & brands[b]) for a, b in combinations(sorted(brands), 2)}
    want = {(a, b, n, len(brands[a]), len(brands[b])) for (a, b), n in shared.items() if n}
    assert {tuple(row) for row in reports.run_brand_shared_customers(spark, folder).collect()} == want


def test_quantiles_keep_their_error_bound(spark, folder, landed):
    amounts = defaultdict(list)
    for row in landed:
        amounts[row.customerId, row.paymentType, str(row.record_ts.date())].append(row.totalAmount)
        amounts[row.customerId, row.paymentType, "all"].append(row.totalAmount)
    found = reports.run_amount_quantiles(spark, folder).collect()
    assert len(found) == len(amounts)
    for row in found:
        held = amounts[row.customerId, row.paymentType, row.period]
        assert row.payments == len(held) and row.p50 <= row.p90 <= row.p99
        for name, q in reports.QUANTILES.items():
            assert row[name] in held
            assert sum(x < row[name] for x in held) <= (q + 0.02) * len(held)
            assert sum(x <= row[name] for x in held) >= (q - 0.02) * len(held)


def test_quantiles_of_a_busy_key(spark):
    """Enough amounts, many of them equal, that the sketch has to forget most."""
    start, draw = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), random.Random(4)
    amounts = [Decimal(draw.choice([150000, int(draw.lognormvariate(9, 2))])) for _ in range(40_000)]
    rows = [(7, 1, None, 1, 1, 0, amount, start + dt.timedelta(days=k % 7), 0, k, 0) for k, amount in enumerate(amounts)]
    payments = spark.createDataFrame(rows, PAYMENTS).repartition(8)
    row = reports.quantiles_by_period(reports.amount_sketches(payments)).filter("period = 'all'").first()
    assert row.payments == len(amounts)
    for name, q in reports.QUANTILES.items():
        assert sum(x < row[name] for x in amounts) / len(amounts) <= q + 0.02
        assert sum(x <= row[name] for x in amounts) / len(amounts) >= q - 0.02


@pytest.mark.parametrize("busy", [bursts.BUSY, 20, 0])
def test_publication_delays(spark, folder, landed, busy):
    """The same for keys in one piece and for keys cut into slices."""
    by_key = defaultdict(list)
    for row in landed:
        by_key[row.customerId, row.paymentType].append(row.record_ts)
    want = {}
    for key, times in by_key.items():
        times.sort()
        waits, end = [], None
        for time, after in reversed(list(zip(times, [*times[1:], None]))):
            if after is None or after - time > bursts.DEFAULT_GAP:
                end = time + bursts.DEFAULT_GAP
            waits.append((end - time).total_seconds())
        want[key] = (len(waits), max(waits), sum(waits) / len(waits))
    found = {tuple(row)[:2]: tuple(row)[2:] for row in reports.publication_delays(spark.createDataFrame(landed, PAYMENTS), busy=busy).collect()}
    assert found.keys() == want.keys()
    assert all(found[key] == pytest.approx(want[key], abs=1e-5) for key in want)


def plain_health(messages: list[tuple], payments: Counter, rejected: Counter) -> dict[int, tuple]:
    """``messages`` holds (partition, offset, record time) per row."""
    found = {}
    for partition in {row[0] for row in messages}:
        rows = [row for row in messages if row[0] == partition]
        once = sorted({(offset, ts) for _, offset, ts in rows})
        lags, greatest = [], once[0][1]
        for _, ts in once:
            lags.append((greatest - ts).total_seconds())
            greatest = max(greatest, ts)
        late = [lag for lag in lags if lag > 0]
        gaps = once[-1][0] - once[0][0] + 1 - len(once)
        found[partition] = (len(once), len(rows) - len(once), gaps, rejected[partition], payments[partition], len(late), max(late, default=0.0))
    return found


def test_feed_health(spark, folder, monkeypatch):
    payments = Counter(row.src_partition for row in batch.run_payment_decode(spark, folder).collect())
    rejected = Counter(row.src_partition for row in batch.run_malformed_message_quarantine(spark, folder).collect())
    rows = [(row.src_partition, row.src_offset, row.record_ts) for row in tables.payment_messages(spark, folder).collect()]
    want = plain_health(rows, payments, rejected)
    for width in (reports.OFFSET_SLICE, 10):
        monkeypatch.setattr(reports, "OFFSET_SLICE", width)
        found = {row.src_partition: tuple(row)[1:] for row in reports.run_payment_feed_health(spark, folder).collect()}
        assert {k: v[:6] for k, v in found.items()} == {k: v[:6] for k, v in want.items()}
        assert all(abs(found[k][6] - want[k][6]) < 1e-6 for k in want)


def test_feed_health_with_lost_messages(spark):
    at = lambda second: dt.datetime(2026, 6, 1, 0, 0, second, tzinfo=dt.timezone.utc)
    rows = [("[{}]", at(5), 0, 3), ("[{}]", at(5), 0, 3), ("bad", at(2), 0, 7), ("[]", at(4), 0, 8), ("[{},{}]", at(9), 0, 9)]
    found = reports.feed_health(spark.createDataFrame(rows, MESSAGES)).first()
    assert tuple(found) == (0, 4, 1, 3, 1, 3, 2, 3.0)
