"""Remove redelivered copies.

A topic may deliver the same record twice: copies share their position
(partition and offset, plus the index inside the message for payments) and
are equal in every column.  ``dropDuplicates`` runs as a hash aggregate with
a map-side partial step, so even a record copied a million times crosses the
shuffle at most once per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paytally.schemas import MESSAGE_POSITION, POSITION


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment position (src_partition, src_offset, pos)."""
    return payments.dropDuplicates(POSITION)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position (src_partition, src_offset)."""
    return messages.dropDuplicates(MESSAGE_POSITION)
