"""Message decoding against hand-made cases and a plain-Python decoder of the same rules."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from paytally.operators import decode
from paytally.plans import batch
from paytally.schemas import MESSAGES, PAYMENT_FIELDS

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
INT_FIELDS = {"customerId": "int", "brandID": "int", "paymentType": "int", "transactionTypeId": "int", "payTime": "bigint"}
AMOUNT_LIMIT = decimal.Decimal(10) ** 16


class Reject(Exception):
    pass


def _number(value) -> decimal.Decimal:
    if isinstance(value, bool) or not isinstance(value, (int, decimal.Decimal, str)):
        raise Reject
    try:
        d = decimal.Decimal(value.strip() if isinstance(value, str) else value)
    except decimal.InvalidOperation as exc:
        raise Reject from exc
    if not d.is_finite():
        raise Reject
    return d


def python_decode(value):
    """The decoding rules written out plainly; returns payments or raises Reject."""
    if value is None or not re.match(r"[ \t\r\n]*\[", value):
        raise Reject
    text = value.lstrip(" \t\r\n")

    def no_constants(name):
        raise Reject

    try:
        items, _ = json.JSONDecoder(parse_float=decimal.Decimal, parse_constant=no_constants).raw_decode(text)
    except json.JSONDecodeError as exc:
        raise Reject from exc
    out = []
    for item in items:
        if not isinstance(item, dict) or not set(item) <= set(PAYMENT_FIELDS):
            raise Reject
        row = {}
        for name, sql_type in INT_FIELDS.items():
            raw = item.get(name)
            if raw is None:
                row[name] = 0
                continue
            n = int(_number(raw))
            lo, hi = INT_RANGE[sql_type]
            if not lo <= n <= hi:
                raise Reject
            row[name] = n
        raw = item.get("totalAmount")
        amount = decimal.Decimal("0.00") if raw is None else _number(raw).quantize(
            decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP
        )
        if abs(amount) >= AMOUNT_LIMIT:
            raise Reject
        row["totalAmount"] = amount
        order = item.get("saleOrderId")
        if order is None or isinstance(order, str):
            row["saleOrderId"] = order
        elif isinstance(order, int) and not isinstance(order, bool):
            row["saleOrderId"] = str(order)
        else:
            raise Reject
        out.append(tuple(row[f] for f in PAYMENT_FIELDS))
    return out


# Message texts and expected payment counts; None means the message is rejected.
CASES = [
    ('[{"customerId":1,"totalAmount":150000.0}]', 1),
    ('[{"customerId":1},{"customerId":2}]', 2),
    ("[]", 0),
    ("[{}]", 1),
    ('[{"customerId":null}]', 1),
    ('[{"customerId":"7"}]', 1),
    ('[{"customerId":7.9}]', 1),
    ('[{"saleOrderId":123456}]', 1),
    ('[{"totalAmount":1.2E7}]', 1),
    ('[{"customerId":1}] junk', 1),
    ('  [{"customerId":1}]', 1),
    ('{"customerId":1}', None),
    ('[{"brandId":1}]', None),
    ('[{"customerId":1},{"customerId":"abc"}]', None),
    ('[{"customerId":3000000000}]', None),
    ("[{'customerId':1}]", None),
    ('[{"customerId":1},', None),
    ("[1]", None),
    ("", None),
    ("null", None),
    ("[null]", None),
    ('﻿[{"customerId":1}]', None),
    ("not json", None),
    (None, None),
    ('[{"paymentType":"card-4"}]', None),
    ('[{"totalAmount":1e400}]', None),
    ('[{"saleOrderId":{"a":1}}]', None),
    ('[{"saleOrderId":true}]', None),
    ('[{"saleOrderId":"true"}]', 1),
    ('[{"saleOrderId":"{x}"}]', 1),
]


def _messages(spark, values):
    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    data = [(v, base, 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(data, MESSAGES)


def test_decoding_cases(spark):
    messages = _messages(spark, [v for v, _ in CASES])
    decoded = decode.with_decoded(messages).cache()
    counts = {r.src_offset: r.n for r in decode.decoded_payments(decoded).groupBy("src_offset").count().withColumnRenamed("count", "n").collect()}
    rejected = {r.src_offset for r in decode.rejected_messages(decoded).collect()}
    for i, (value, expected) in enumerate(CASES):
        if expected is None:
            assert i in rejected, value
        else:
            assert i not in rejected, value
            assert counts.get(i, 0) == expected, value
    decoded.unpersist()


def test_values_and_positions(spark):
    messages = _messages(spark, ['[{"customerId":"7","brandID":7.9,"saleOrderId":"  7\\u00a0Ω","payTime":-3.5,"totalAmount":"1.005"},{"paymentType":2}]'])
    got = decode.decode_messages(messages).orderBy("pos").collect()
    assert [r.pos for r in got] == [0, 1]
    first = got[0]
    assert (first.customerId, first.brandID, first.saleOrderId, first.payTime) == (7, 7, "  7 Ω", -3)
    assert first.totalAmount == decimal.Decimal("1.01")
    assert got[1].paymentType == 2 and got[1].saleOrderId is None and got[1].totalAmount == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_plain_python_decoder(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    got = {
        (r.src_partition, r.src_offset, r.pos): tuple(r[f] for f in PAYMENT_FIELDS)
        for r in batch.run_payment_decode(spark, tables_dir).collect()
    }
    quarantined = {(r.src_partition, r.src_offset) for r in batch.run_malformed_message_quarantine(spark, tables_dir).collect()}
    expected, rejected = {}, set()
    table = pq.read_table(os.path.join(tables_dir, "payment_messages.parquet")).to_pylist()
    for m in table:
        position = (m["src_partition"], m["src_offset"])
        try:
            for pos, values in enumerate(python_decode(m["value"])):
                expected[(*position, pos)] = values
        except Reject:
            rejected.add(position)
    assert quarantined == rejected
    assert got == expected
