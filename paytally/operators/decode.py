"""Decode payment messages into typed payments; set rejected messages aside.

Decoding is a narrow transformation (no shuffle): each message is parsed on
the executor that read it, and its elements are exploded in array order with
their index as ``pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.json_codec import message_accepted, payment_items
from paytally.schemas import PAYMENT_FIELDS

_ITEMS = "_items"
_ACCEPTED = "_accepted"


def with_decoded(messages: DataFrame) -> DataFrame:
    """Messages with their decoded payments and verdict.

    Two projections: the first parses each message once into ``_items``;
    the second derives ``_accepted`` from that column, so the parse is not
    repeated (Catalyst does not merge projections that would duplicate it).
    """
    parsed = messages.select("*", payment_items(F.col("value")).alias(_ITEMS))
    return parsed.select("*", message_accepted(F.col("value"), F.col(_ITEMS)).alias(_ACCEPTED))


def decoded_payments(decoded: DataFrame) -> DataFrame:
    """Payments of the accepted messages of ``with_decoded`` output, one row per element.

    A rejected message explodes to nothing, so no filter is needed; a filter
    here would be pushed below the parse and make Spark parse twice.
    """
    exploded = decoded.select(
        "record_ts",
        "src_partition",
        "src_offset",
        F.posexplode(F.when(F.col(_ACCEPTED), F.col(_ITEMS))).alias("pos", "_p"),
    )
    return exploded.select(
        *[F.col(f"_p.{f}").alias(f) for f in PAYMENT_FIELDS],
        "record_ts",
        "src_partition",
        "src_offset",
        F.col("pos").cast("int").alias("pos"),
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """The rejected messages of ``with_decoded`` output, unchanged."""
    return decoded.filter(~F.col(_ACCEPTED)).select("value", "record_ts", "src_partition", "src_offset")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed payments of every accepted message; rejected messages give none."""
    return decoded_payments(with_decoded(messages))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Every message that cannot be decoded, whole, with its position."""
    return rejected_messages(with_decoded(messages))
