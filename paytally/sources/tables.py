"""Readers for the feed's tables, stored as Parquet under one folder.

Each reader selects and casts to the documented schema, so later jobs see the
same types whatever wrote the files, and Catalyst can prune the scan to the
columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and conform it to ``schema``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return conform(df, schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, cast to its types, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_messages", schemas.MESSAGES)


def payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_rows", schemas.PAYMENTS)


def stored_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_summaries", schemas.STORED_SUMMARIES)


def committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "committed_offsets", schemas.COMMITTED_OFFSETS)


def topic_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_reads", schemas.TOPIC_READS)


def schema_of(spark: SparkSession, tables_dir: str, name: str) -> T.StructType:
    """The stored schema of a table, read from its footer without scanning rows."""
    return spark.read.parquet(table_path(tables_dir, name)).schema
