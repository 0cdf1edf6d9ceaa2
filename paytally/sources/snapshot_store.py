"""A snapshot table that later runs can read and that survives replayed batches.

Each batch writes only the keys it changed, into its own ``version=<n>``
folder, overwriting that folder if the batch runs again.  Readers take, per
KEY, the row with the largest ``useTime`` across all versions (ties go to the
higher version), which is the same answer however often a batch was written.
``compact`` folds the versions into a fresh folder and points a marker at
it; readers then take that folder plus the versions written after it, so
reads stay one snapshot plus recent changes.  The ``_``-prefixed folders are
hidden from the version listing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.operators.snapshot import SNAPSHOT_COLUMNS
from paytally.schemas import KEY, SNAPSHOT

VERSION = "version"
# Folder holding the newest compaction: its version and folder, as one line of text.
BASE_MARKER = "_base_version"
_VERSIONED = T.StructType(SNAPSHOT.fields + [T.StructField(VERSION, T.LongType())])


class SnapshotTable:
    """A versioned snapshot table at ``path`` on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version_path(self, version: int) -> str:
        return os.path.join(self.path, f"{VERSION}={version}")

    def write_version(self, version: int, rows: DataFrame) -> None:
        """Write the changed rows of one batch; rewriting a version replaces it."""
        rows.select(*SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(self.version_path(version))

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_VERSIONED).option("basePath", self.path).parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _marker(self) -> tuple[int, str] | None:
        marker = os.path.join(self.path, BASE_MARKER)
        try:
            text = self.spark.read.text(marker).first()[0]
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        version, folder = text.split(" ", 1)
        return int(version), folder

    def base_version(self) -> int:
        """The version the newest compaction covers; readers need no version up to it."""
        marker = self._marker()
        return marker[0] if marker else 0

    def read(self) -> DataFrame:
        """The current snapshot: the newest compaction plus the versions written after it.

        The version filter prunes whole version folders, so a read costs one
        compacted snapshot plus the changes since, not the whole history.
        """
        versions = self._versions()
        if versions is None:
            return self.spark.createDataFrame([], SNAPSHOT)
        marker = self._marker()
        if marker is None:
            return resolve_versions(versions)
        return resolve_versions(self._since(versions, *marker))

    def _since(self, versions: DataFrame, base: int, folder: str) -> DataFrame:
        """A compacted folder with the versions written after it."""
        compacted = self.spark.read.schema(SNAPSHOT).parquet(folder).withColumn(VERSION, F.lit(base).cast("bigint"))
        return compacted.unionByName(versions.filter(F.col(VERSION) > base))

    def compact(self, version: int) -> None:
        """Fold every version up to ``version`` into a new compacted folder.

        Each compaction writes a folder of its own and then points the marker
        at it, so readers never see a half-written snapshot, and compacting
        again (after a replayed batch) writes an equal one.  Every version is
        kept, which makes the fold the same however often it runs.
        """
        versions = self._versions()
        if versions is None:
            return
        versions = versions.filter(F.col(VERSION) <= version)
        marker = self._marker()
        if marker is not None and marker[0] < version:
            versions = self._since(versions, *marker)
        folder = os.path.join(self.path, "_compacted", f"{version:012d}-{uuid.uuid4().hex[:8]}")
        resolve_versions(versions).write.parquet(folder)
        marker = self.spark.createDataFrame([(f"{version} {folder}",)], "value string")
        marker.coalesce(1).write.mode("overwrite").text(os.path.join(self.path, BASE_MARKER))


def resolve_versions(versions: DataFrame) -> DataFrame:
    """Per KEY, the row with the largest (useTime, version)."""
    values = [c for c in SNAPSHOT_COLUMNS if c not in KEY]
    newest = F.max_by(F.struct(*values), F.struct("useTime", VERSION))
    return (
        versions.groupBy(*KEY)
        .agg(newest.alias("_s"))
        .select(*[F.col(c) if c in KEY else F.col(f"_s.{c}").alias(c) for c in SNAPSHOT_COLUMNS])
    )
