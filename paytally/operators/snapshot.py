"""The summary store as a table: import, export, lookup and upsert.

The store maps KEY to the key's newest summary.  Here it is a table with one
row per KEY, which jobs join to (opening totals) and merge into (upsert).
Store dumps hold text: a key such as ``(7,1)`` and a JSON summary document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.json_codec import parse_summary_object, summary_object
from paytally.functions.keys import entry_key, entry_key_parts
from paytally.schemas import KEY, POSITION, SNAPSHOT, TOTAL

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]


def _parsed_entries(stored: DataFrame) -> DataFrame:
    customer, payment_type = entry_key_parts(F.col("entry_key"))
    doc = parse_summary_object(F.col("doc"))
    return stored.select(
        "entry_key",
        "doc",
        "updated_ts",
        customer.alias("_key_customer"),
        payment_type.alias("_key_type"),
        doc.alias("_doc"),
    ).withColumn(
        "_accepted",
        F.coalesce(
            F.col("_doc.ok")
            & (F.col("_doc.customerId") == F.col("_key_customer"))
            & (F.col("_doc.paymentType") == F.col("_key_type")),
            F.lit(False),
        ),
    )


def import_snapshot(stored: DataFrame) -> DataFrame:
    """Typed snapshot rows of the entries whose document reads and matches its key."""
    parsed = _parsed_entries(stored).filter("_accepted")
    return parsed.select(
        *[F.col(f"_doc.{c}").alias(c) for c in SNAPSHOT_COLUMNS],
        "updated_ts",
    )


def quarantine_snapshot(stored: DataFrame) -> DataFrame:
    """Store entries that cannot be read, or whose document disagrees with its key."""
    return _parsed_entries(stored).filter(~F.col("_accepted")).select("entry_key", "doc", "updated_ts")


def scan_snapshot(stored: DataFrame) -> DataFrame:
    """Every store entry as stored: the key's two integers and the document text."""
    customer, payment_type = entry_key_parts(F.col("entry_key"))
    return stored.select(
        customer.alias("customerId"), payment_type.alias("paymentType"), "doc"
    )


def export_snapshot(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as store entries: key text and a bare JSON summary object."""
    return snapshot.select(
        entry_key("customerId", "paymentType").alias("entry_key"),
        summary_object().alias("doc"),
    )


def opening_totals(snapshot: DataFrame) -> DataFrame:
    """Per stored KEY, the count and sum later runs continue from."""
    return snapshot.select(
        *KEY,
        F.col("useTime").cast("bigint").alias("opening_use_time"),
        F.col("totalAmount").cast(TOTAL).alias("opening_total"),
    )


def prior_totals_lookup(payments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each payment with its key's opening count and total, 0 when not stored.

    A left equi-join on KEY.  The snapshot has one row per key, so it can
    neither drop nor repeat a payment; adaptive execution broadcasts it when
    its measured size allows and falls back to a shuffle join otherwise.
    """
    opening = opening_totals(snapshot)
    return payments.select(*POSITION, *KEY).join(opening, on=KEY, how="left").select(
        *POSITION,
        *KEY,
        F.coalesce("opening_use_time", F.lit(0)).cast("bigint").alias("opening_use_time"),
        F.coalesce("opening_total", F.lit(0)).cast(TOTAL).alias("opening_total"),
    )


def upsert_snapshot(snapshot: DataFrame, summaries: DataFrame) -> DataFrame:
    """Insert or replace each key's row with its newest summary; never delete.

    The newest row of a key is the one with the largest ``useTime``; on a tie
    the summary replaces the stored row.  Counts only grow, so replaying the
    same summaries, or applying them in batches in order, gives the same
    snapshot.  One grouped ``max_by``, which Spark combines map-side, so a
    key with many summaries costs one partial row per map task.
    """
    cols = SNAPSHOT_COLUMNS
    values = [c for c in cols if c not in KEY]
    stored = snapshot.select(*cols).withColumn("_src", F.lit(0))
    fresh = summaries.select(*cols).withColumn("_src", F.lit(1))
    newest = F.max_by(F.struct(*values), F.struct("useTime", "_src"))
    return (
        stored.unionByName(fresh)
        .groupBy(*KEY)
        .agg(newest.alias("_s"))
        .select(*[F.col(c) if c in KEY else F.col(f"_s.{c}").alias(c) for c in cols])
    )
