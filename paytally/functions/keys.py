"""Key text, repeatable summary ids and seeded pseudo-random values.

Everything here is a deterministic function of column values, so results do
not depend on partitioning, retries or the number of tasks.  ``md5`` is used
instead of ``rand(seed)`` because ``rand`` changes with the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Summary ids are six-digit text in this range, both ends included.
SUMMARY_ID_LOW = 100000
SUMMARY_ID_HIGH = 999998


def hash32(*parts: Column | str) -> Column:
    """An unsigned 32-bit integer from the first 8 hex digits of md5 of the parts."""
    text = F.concat_ws(":", *[(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform_int(low: int, high: int, *parts: Column | str) -> Column:
    """A pseudo-random integer in ``[low, high]``, both ends included."""
    return (F.lit(low) + hash32(*parts) % (high - low + 1)).cast("int")


def summary_id(customer: Column | str, payment_type: Column | str, use_time: Column | str) -> Column:
    """Six-digit summary id; equal for equal (customerId, paymentType, useTime).

    Different triples may share an id, so the id never identifies a row.
    """
    span = SUMMARY_ID_HIGH - SUMMARY_ID_LOW + 1
    return (F.lit(SUMMARY_ID_LOW) + hash32(customer, payment_type, use_time) % span).cast("string")


def entry_key(customer: Column | str, payment_type: Column | str) -> Column:
    """Store key text ``(customerId,paymentType)``, without spaces."""
    return F.concat(
        F.lit("("),
        F.col(customer).cast("string") if isinstance(customer, str) else customer.cast("string"),
        F.lit(","),
        F.col(payment_type).cast("string") if isinstance(payment_type, str) else payment_type.cast("string"),
        F.lit(")"),
    )


# Store key text: two integers in parentheses, separated by a comma.
_ENTRY_KEY = r"^\((-?[0-9]+),(-?[0-9]+)\)$"


def entry_key_parts(text: Column) -> tuple[Column, Column]:
    """The two integers of a store key, or nulls when the text is not a key."""
    customer = F.regexp_extract(text, _ENTRY_KEY, 1)
    payment_type = F.regexp_extract(text, _ENTRY_KEY, 2)
    return (
        F.when(customer != "", customer.try_cast("int")),
        F.when(payment_type != "", payment_type.try_cast("int")),
    )
