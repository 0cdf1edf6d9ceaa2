"""Schemas and column groups shared by every job.

A payment feed is keyed by KEY = (customerId, paymentType).  Payments of a
key are ordered by ORDER = (record_ts, src_partition, src_offset, pos): the
record timestamp first, then the position of the payment in the topic, which
makes the order total and repeatable however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["customerId", "paymentType"]
POSITION = ["src_partition", "src_offset", "pos"]
MESSAGE_POSITION = ["src_partition", "src_offset"]
ORDER = ["record_ts", "src_partition", "src_offset", "pos"]

# Field names of a payment object, in the producer's field order.
PAYMENT_FIELDS = [
    "customerId",
    "brandID",
    "saleOrderId",
    "paymentType",
    "transactionTypeId",
    "payTime",
    "totalAmount",
]

# Field names of a summary object, in the summary's field order.
SUMMARY_FIELDS = [
    "customerPaymentId",
    "customerId",
    "brandID",
    "paymentType",
    "transactionTypeId",
    "useTime",
    "totalAmount",
]

AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

MESSAGES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("src_partition", T.LongType()),
        T.StructField("src_offset", T.LongType()),
    ]
)

PAYMENT_VALUES = T.StructType(
    [
        T.StructField("customerId", T.IntegerType()),
        T.StructField("brandID", T.IntegerType()),
        T.StructField("saleOrderId", T.StringType()),
        T.StructField("paymentType", T.IntegerType()),
        T.StructField("transactionTypeId", T.IntegerType()),
        T.StructField("payTime", T.LongType()),
        T.StructField("totalAmount", AMOUNT),
    ]
)

PAYMENTS = T.StructType(
    PAYMENT_VALUES.fields
    + [
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("src_partition", T.LongType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

SNAPSHOT = T.StructType(
    [
        T.StructField("customerPaymentId", T.StringType()),
        T.StructField("customerId", T.IntegerType()),
        T.StructField("brandID", T.IntegerType()),
        T.StructField("paymentType", T.IntegerType()),
        T.StructField("transactionTypeId", T.IntegerType()),
        T.StructField("useTime", T.LongType()),
        T.StructField("totalAmount", TOTAL),
    ]
)

SUMMARIES = T.StructType(SNAPSHOT.fields + [T.StructField("emit_ts", T.TimestampType())])

STORED_SUMMARIES = T.StructType(
    [
        T.StructField("entry_key", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("updated_ts", T.TimestampType()),
    ]
)

COMMITTED_OFFSETS = T.StructType(
    [
        T.StructField("src_partition", T.LongType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_ts", T.TimestampType()),
    ]
)

TOPIC_READS = T.StructType(
    [
        T.StructField("src_partition", T.LongType()),
        T.StructField("read_ts", T.TimestampType()),
        T.StructField("next_offset", T.LongType()),
    ]
)
