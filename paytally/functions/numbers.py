"""Strict text-to-number conversions for decoded JSON fields.

Each converter returns a pair: the converted column and a flag that is true
when the text is acceptable.  Missing or JSON null text converts to 0 and is
acceptable; text that is not a number, or a number that does not fit, is not.
All of it stays in JVM expressions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for every bigint, with room for a fraction to truncate.
_WIDE_DECIMAL = "decimal(38,18)"


def integral_or_null(text: Column, sql_type: str) -> Column:
    """The whole part of a number, or null if there is none that fits ``sql_type``."""
    return F.coalesce(text.try_cast(sql_type), text.try_cast(_WIDE_DECIMAL).try_cast(sql_type))


def integral(text: Column, sql_type: str) -> tuple[Column, Column]:
    """Integer field: fractions drop toward zero, the value must fit ``sql_type``."""
    parsed = integral_or_null(text, sql_type)
    return F.coalesce(parsed, F.lit(0).cast(sql_type)), text.isNull() | parsed.isNotNull()


def amount(text: Column, precision: int = 18, scale: int = 2) -> tuple[Column, Column]:
    """Decimal field: rounded half up to ``scale`` places, must fit ``precision``."""
    sql_type = f"decimal({precision},{scale})"
    parsed = text.try_cast(sql_type)
    return F.coalesce(parsed, F.lit(0).cast(sql_type)), text.isNull() | parsed.isNotNull()
