"""Amounts keep every cent, and odd but clear messages are judged by their JSON alone."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytally.functions import json_codec


@pytest.mark.parametrize(
    ("message", "amount"),
    [
        ('[{"totalAmount":1234567890123456.78}]', "1234567890123456.78"),
        ('[{"totalAmount":99999999999999.99}]', "99999999999999.99"),
        ('[{"totalAmount":"12.345"}]', "12.35"),
        ('[{"totalAmount":1.2345678E7}]', "12345678.00"),
        ('[{"totalAmount":1.23456789012345678E15}]', "1234567890123456.78"),
        ('[{"totalAmount":" 12.5 "}]', "12.50"),
        ('[{"totalAmount":"1,000"}]', None),
        ('[{"totalAmount":true}]', None),
        ('[{"totalAmount":12345678901234567.5}]', None),
        ('[{"saleOrderId":[1]}]', None),
        ('[{"saleOrderId":"[1]"}]', "0.00"),
        ('[{"saleOrderId":"true"},{"saleOrderId":false}]', None),
        ('[{"customerId":1}] {"saleOrderId":true}', "0.00"),
        ('[{"saleOrderId":true}]', None),
        ('[{"saleOrderId":{"a":1}}]', None),
        ('[{"saleOrderId":NaN}]', None),
        ("[1]", None),
    ],
)
def test_message_amounts(spark, message, amount):
    parsed = spark.createDataFrame([(message,)], "value string").withColumn("items", json_codec.payment_items(F.col("value")))
    row = parsed.select("items", json_codec.message_accepted(F.col("value"), F.col("items")).alias("accepted")).first()
    assert row.accepted == (amount is not None)
    if row.accepted:
        assert row["items"][0].totalAmount == Decimal(amount)


def test_long_order_numbers_keep_their_digits(spark):
    digits = "12345678901234567890123456789012345678901"
    item = spark.createDataFrame([(f'[{{"saleOrderId":{digits}}}]',)], "value string").select(json_codec.decode_payment_array(F.col("value")).alias("items")).first()["items"][0]
    assert item.saleOrderId == digits


@pytest.mark.parametrize(("text", "total"), [("957355000001234.56", "957355000001234.56"), ("9.573550000012345678E14", "957355000001234.57"), ("9.57355E10", "95735500000.00")])
def test_stored_totals_keep_their_cents(spark, text, total):
    doc = (
        '{"customerPaymentId":"000001","customerId":1,"brandID":2,"paymentType":1,'
        f'"transactionTypeId":3,"useTime":4,"totalAmount":{text}}}'
    )
    row = spark.createDataFrame([(doc,)], "doc string").select(json_codec.parse_summary_object(F.col("doc")).alias("s")).first()
    assert row.s.ok and row.s.totalAmount == Decimal(total)
