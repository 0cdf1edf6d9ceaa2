"""Time arithmetic in whole microseconds, so no float ever rounds a timestamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_GAP = dt.timedelta(seconds=10)


def micros(delta: dt.timedelta | float | int) -> int:
    """A duration as whole microseconds; numbers are taken as seconds."""
    if isinstance(delta, dt.timedelta):
        return delta // dt.timedelta(microseconds=1)
    return int(round(float(delta) * 1_000_000))


def ts_micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def plus(ts: Column | str, delta: dt.timedelta | float | int) -> Column:
    """``ts`` shifted by ``delta``."""
    return F.timestamp_micros(ts_micros(ts) + F.lit(micros(delta)))


def interval_text(delta: dt.timedelta | float | int) -> str:
    """A duration as Spark interval text, such as ``'10000 milliseconds'``."""
    us = micros(delta)
    if us % 1000 == 0:
        return f"{us // 1000} milliseconds"
    return f"{us} microseconds"
