"""Properties of the sliced scan against a brute-force model, on random small feeds."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paytally.operators import bursts, decode, totals
from paytally.schemas import PAYMENTS

BASE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
GAP_MS = 10_000

# Random payments: few keys (one of them dominant), times on a coarse grid so
# that ties and exact-gap steps are common, and copies of earlier rows.
payment = st.tuples(
    st.sampled_from([(7, 1), (7, 1), (7, 1), (1, 2), (0, 0), (3, 9)]),
    st.integers(min_value=0, max_value=60).map(lambda k: k * 2500),
    st.integers(min_value=0, max_value=2),
    st.integers(min_value=-5, max_value=5000),
    st.integers(min_value=1, max_value=3),
)


def _rows(draws):
    rows = []
    for offset, (key, ms, partition, cents, brand) in enumerate(draws):
        amount = decimal.Decimal(cents).scaleb(-2)
        rows.append((key[0], brand, None, key[1], brand * 2, 0, amount,
                     BASE + dt.timedelta(milliseconds=ms), partition, offset // 3, offset % 3))
    return rows


def _model(rows):
    """Quiet-period summaries written out directly from the rules."""
    unique = {(r[8], r[9], r[10]): r for r in rows}.values()
    by_key = defaultdict(list)
    for r in unique:
        by_key[(r[0], r[3])].append(r)
    out = set()
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[7], r[8], r[9], r[10]))
        count, total = 0, decimal.Decimal("0.00")
        for i, r in enumerate(items):
            count += 1
            total += r[6]
            nxt = items[i + 1][7] if i + 1 < len(items) else None
            if nxt is None or (nxt - r[7]) > dt.timedelta(milliseconds=GAP_MS):
                out.add((key[0], key[1], r[1], r[4], count, total, (r[7] + dt.timedelta(milliseconds=GAP_MS)).replace(tzinfo=None)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    draws=st.lists(payment, min_size=1, max_size=40),
    copies=st.lists(st.integers(min_value=0, max_value=39), max_size=5),
    slice_ms=st.sampled_from([1, 2500, 7000, 60_000, 3_600_000]),
    partitions=st.integers(min_value=1, max_value=5),
)
def test_summaries_match_model(spark, draws, copies, slice_ms, partitions):
    rows = _rows(draws)
    rows += [rows[i] for i in copies if i < len(rows)]
    df = spark.createDataFrame(rows, PAYMENTS).repartition(partitions)
    got = bursts.quiet_period_summaries(df, dt.timedelta(milliseconds=GAP_MS), slice_width=dt.timedelta(milliseconds=slice_ms))
    got_set = {
        (r.customerId, r.paymentType, r.brandID, r.transactionTypeId, r.useTime, r.totalAmount, r.emit_ts.replace(tzinfo=None))
        for r in got.collect()
    }
    assert got_set == _model(rows)
    # A key's last summary holds its lifetime totals; useTime rises strictly.
    lifetime = {(r.customerId, r.paymentType): (r.useTime, r.totalAmount) for r in totals.totals_by_key(df).collect()}
    last = {}
    for s in sorted(got_set, key=lambda s: s[4]):
        assert last.get(s[:2], (0,))[0] < s[4]
        last[s[:2]] = (s[4], s[5])
    assert last == lifetime
