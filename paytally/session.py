"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or sink output put
them under the folder the cluster names in ``spark.checkpoint.dir``: a shared
file system every executor can reach, so a lost executor loses nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# The state store that transformWithState needs, and that keeps large keyed
# state off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without that setting uses a folder under its SQL warehouse.  On a
    cluster the setting is required, since a default folder may lie on one machine only.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_paytally_work")
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """The path of a new folder for one run of ``job`` under the shared checkpoint folder.

    The folder comes into being with the first table written to it, on whatever
    file system the path names.
    """
    return f"{checkpoint_root(spark)}/paytally/{job}-{uuid.uuid4().hex[:12]}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless one is already configured."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if current != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def local_session(app: str = "paytally", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests, sized for one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder, on whatever file system it names; callers pass only folders they have made in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a streaming checkpoint already holds committed progress."""
    return path_exists(spark, os.path.join(checkpoint, "offsets"))


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Use ``partitions`` shuffle partitions while a stream starts.

    A streaming query copies the session settings when it starts and keeps
    its state partitioning for the life of its checkpoint, so the count is
    chosen here once: enough for the cluster, not hundreds of near-empty
    state stores per micro-batch.  ``None`` leaves the session setting.
    """
    if partitions is None:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let each query free its shuffle files when it ends, for jobs that write a table after every large shuffle."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if previous is None else spark.conf.set(name, previous)


def land(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    For tables that a job reads more than once; it also cuts the lineage.
    """
    path = os.path.join(new_work_dir(df.sparkSession, job), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
