"""Snapshot import, export, upsert and lookup; message encoders; the generator."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

from pyspark.sql import functions as F
from timeline import payments_df

from paytally.functions.json_codec import parse_summary_message
from paytally.operators import decode, snapshot
from paytally.plans import batch
from paytally.schemas import STORED_SUMMARIES
from paytally.sources.snapshot_store import SnapshotTable

NOW = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

# Store entries made up for the test: good ones, and ones to set aside.
STORE = [
    ("(7,1)", '{"customerPaymentId":"364328","customerId":7,"brandID":10,"paymentType":1,"transactionTypeId":9,"useTime":250000,"totalAmount":9.57355E10}', NOW),
    ("(3,2)", '{"customerPaymentId":"100000","customerId":3,"brandID":1,"paymentType":2,"transactionTypeId":-1,"useTime":2,"totalAmount":-5.5}', NOW),
    ("(4,2)", '{"customerPaymentId":"100000","customerId":5,"brandID":1,"paymentType":2,"transactionTypeId":-1,"useTime":2,"totalAmount":1.0}', NOW),
    ("(6,1)", "not json", NOW),
    ("(8,1)", '[{"customerPaymentId":"1","customerId":8,"brandID":1,"paymentType":1,"transactionTypeId":1,"useTime":1,"totalAmount":1.0}]', NOW),
    ("(9,1)", '{"customerId":9,"paymentType":1}', NOW),
    ("9,1", '{"customerPaymentId":"1","customerId":9,"brandID":1,"paymentType":1,"transactionTypeId":1,"useTime":1,"totalAmount":1.0}', NOW),
]


def test_import_quarantine_and_scan(spark):
    stored = spark.createDataFrame(STORE, STORED_SUMMARIES)
    imported = {(r.customerId, r.paymentType): r for r in snapshot.import_snapshot(stored).collect()}
    assert set(imported) == {(7, 1), (3, 2)}
    assert imported[(7, 1)].totalAmount == decimal.Decimal("95735500000.00")
    assert imported[(3, 2)].totalAmount == decimal.Decimal("-5.50")
    assert snapshot.quarantine_snapshot(stored).count() == 5
    scanned = snapshot.scan_snapshot(stored).collect()
    assert len(scanned) == len(STORE)
    assert {r.doc for r in scanned} == {d for _, d, _ in STORE}


def test_export_round_trip(spark):
    stored = spark.createDataFrame(STORE, STORED_SUMMARIES)
    imported = snapshot.import_snapshot(stored)
    exported = snapshot.export_snapshot(imported)
    for r in exported.collect():
        assert r.entry_key.startswith("(") and " " not in r.entry_key
        assert isinstance(json.loads(r.doc), dict)
    again = snapshot.import_snapshot(exported.withColumn("updated_ts", F.lit(NOW)))
    cols = snapshot.SNAPSHOT_COLUMNS
    assert sorted(again.select(*cols).collect()) == sorted(imported.select(*cols).collect())


def test_upsert_is_idempotent_and_never_deletes(spark, tmp_path):
    stored = snapshot.import_snapshot(spark.createDataFrame(STORE, STORED_SUMMARIES)).drop("updated_ts")
    cols = snapshot.SNAPSHOT_COLUMNS
    summaries = spark.createDataFrame(
        [("111111", 7, 2, 1, 3, 250001, decimal.Decimal("95735500001.00")),
         ("222222", 7, 5, 1, 4, 250003, decimal.Decimal("95735500009.00")),
         ("333333", 1, 5, 4, -1, 1, decimal.Decimal("2.00"))],
        "customerPaymentId string, customerId int, brandID int, paymentType int, transactionTypeId int, useTime bigint, totalAmount decimal(28,2)",
    )
    once = snapshot.upsert_snapshot(stored, summaries)
    twice = snapshot.upsert_snapshot(once, summaries)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {(r.customerId, r.paymentType): r for r in once.collect()}
    assert set(got) == {(7, 1), (3, 2), (1, 4)}
    assert got[(7, 1)].useTime == 250003 and got[(7, 1)].brandID == 5
    store = SnapshotTable(spark, str(tmp_path / "snap"))
    store.write_version(0, stored)
    store.write_version(1, summaries.limit(1))
    store.write_version(2, summaries)
    store.write_version(1, summaries.limit(1))
    assert sorted(store.read().select(*cols).collect()) == sorted(once.select(*cols).collect())
    store.compact(3)
    assert sorted(store.read().select(*cols).collect()) == sorted(once.select(*cols).collect())
    assert store.base_version() == 3
    store.write_version(4, summaries.limit(1))
    store.compact(3)
    assert sorted(store.read().select(*cols).collect()) == sorted(once.select(*cols).collect())


def test_prior_totals_lookup_keeps_every_payment(spark):
    payments = payments_df(spark)
    stored = snapshot.import_snapshot(spark.createDataFrame(STORE, STORED_SUMMARIES))
    opening = spark.createDataFrame([(1, 1, 10, decimal.Decimal("1.00"))], "customerId int, paymentType int, useTime bigint, totalAmount decimal(28,2)")
    got = snapshot.prior_totals_lookup(payments, opening).collect()
    assert len(got) == payments.count()
    assert {(r.customerId, r.paymentType, r.opening_use_time) for r in got} == {(1, 1, 10), (1, 2, 0), (2, 1, 0)}
    assert stored.count() == 2


def test_payment_encode_decodes_back(spark, data_dir):
    tables_dir = os.path.join(data_dir, "odd")
    encoded = batch.run_payment_encode(spark, tables_dir)
    # One message per payment: the payment's index joins the offset.
    messages = encoded.select(
        "value",
        F.lit(NOW).alias("record_ts"),
        "src_partition",
        (F.col("src_offset") * 1000 + F.col("pos")).alias("src_offset"),
    )
    assert decode.quarantine_messages(messages).count() == 0
    fields = ["customerId", "brandID", "saleOrderId", "paymentType", "transactionTypeId", "payTime", "totalAmount"]
    decoded = decode.decode_messages(messages)
    landed = spark.read.parquet(os.path.join(tables_dir, "payment_rows.parquet")).dropDuplicates(
        ["src_partition", "src_offset", "pos"]
    )
    assert decoded.count() == landed.count()
    rows_out = sorted(decoded.select(*fields).collect(), key=repr)
    rows_in = sorted(landed.select(*fields).collect(), key=repr)
    assert rows_in == rows_out


def test_summary_encode_parses_back(spark, data_dir):
    encoded = batch.run_summary_encode(spark, os.path.join(data_dir, "sf0.01"))
    parsed = encoded.select("useTime", parse_summary_message(F.col("value")).alias("s"))
    assert parsed.filter(~F.col("s.ok") | (F.col("s.useTime") != F.col("useTime"))).count() == 0
    first = json.loads(encoded.first().value)
    assert list(first[0]) == ["customerPaymentId", "customerId", "brandID", "paymentType", "transactionTypeId", "useTime", "totalAmount"]
