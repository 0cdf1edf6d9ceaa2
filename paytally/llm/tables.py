"""Small helpers the corpus operators share: landed tables and free column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paytally import session


def land(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The written table cuts the lineage (a lost executor recomputes nothing
    before it), and its size on disk lets Spark decide by itself whether a
    later join may broadcast it.
    """
    return _written(df, session.new_work_dir(df.sparkSession, job))


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``land`` for tables that nothing reads after the block, which removes them."""
    made = []

    def land_here(df: DataFrame, job: str) -> DataFrame:
        made.append(session.new_work_dir(spark, job))
        return _written(df, made[-1])

    try:
        yield land_here
    finally:
        for folder in made:
            session.remove_folder(spark, folder)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
