"""A small hand-made payment timeline exercising gap boundaries, ties and resets.

The gap is 10 s; times are milliseconds after epoch ms 1,700,000,000,000.
"""

from __future__ import annotations

import datetime as dt
import decimal

from paytally.schemas import PAYMENTS

BASE_MS = 1_700_000_000_000
GAP = dt.timedelta(seconds=10)

# (src_offset, ms after base, customerId, paymentType, brandID, transactionTypeId, totalAmount)
TIMELINE = [
    (0, 0, 1, 1, 10, 3, 150000),  # opens a burst
    (1, 4000, 1, 1, 11, 4, 200000),  # extends it
    (2, 5000, 1, 2, 20, -1, 300000),  # same customer, other key
    (3, 13999, 1, 1, 12, 5, 250000),  # gap less 1 ms: merges
    (4, 24000, 1, 1, 13, 6, 400000),  # gap plus 1 ms: new burst
    (5, 26000, 1, 1, 14, 7, 500000),  # second payment of a later burst
    (6, 30000, 2, 1, 30, 1, 160000),  # new key
    (7, 40000, 2, 1, 31, 2, 170000),  # exactly one gap: merges
    (8, 40000, 2, 1, 29, 9, 180000),  # tied time: the higher offset wins
]

# (emit ms after base, customerId, paymentType, brandID, transactionTypeId, useTime, totalAmount)
EXPECTED = [
    (15000, 1, 2, 20, -1, 1, 300000),
    (23999, 1, 1, 12, 5, 3, 600000),
    (36000, 1, 1, 14, 7, 5, 1500000),
    (50000, 2, 1, 29, 9, 3, 510000),
]


def ts(ms_after_base: int) -> dt.datetime:
    return dt.datetime.fromtimestamp((BASE_MS + ms_after_base) / 1000, tz=dt.timezone.utc)


def payment_rows(timeline=TIMELINE, copies=()):
    """Timeline rows in the landed-payments layout; ``copies`` repeats offsets."""
    out = []
    for offset, ms, customer, ptype, brand, ttype, amount in timeline:
        row = (customer, brand, str(100000 + offset), ptype, ttype, BASE_MS + ms,
               decimal.Decimal(amount).quantize(decimal.Decimal("0.01")), ts(ms), 0, offset, 0)
        out.append(row)
        if offset in copies:
            out.append(row)
    return out


def payments_df(spark, timeline=TIMELINE, copies=()):
    return spark.createDataFrame(payment_rows(timeline, copies), PAYMENTS)


def expected_rows(expected=EXPECTED):
    return sorted(
        (customer, ptype, brand, ttype, use_time, decimal.Decimal(amount).quantize(decimal.Decimal("0.01")), ts(emit).replace(tzinfo=None))
        for emit, customer, ptype, brand, ttype, use_time, amount in expected
    )
