"""Helpers shared by tests: DuckDB views of the tables and row normalisation."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["payment_messages", "payment_rows", "stored_summaries", "committed_offsets"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables_dir, t)}.parquet'")
    return con


def normalise(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return decimal.Decimal(repr(value))
    return value


def rows(records) -> list[tuple]:
    """Rows as sorted tuples with comparable values."""
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)
