"""A keyed table on plain Parquet in which an upsert writes only the rows that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.operators.frames import empty_frame, union_all
from wardlight.sources.folders import PathLike
from wardlight.sources.versions import VersionedFolder

SNAPSHOT_TABLE = "rows"
CHANGES_TABLE = "changes"


class UpsertTable:
    """A merge-on-read table of a snapshot plus increments. Reads return the latest row per key.

    After ``max_increments`` upserts, the increments are compacted into a new snapshot to keep reads
    cheap. Upserts are idempotent, and key matching is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: PathLike,
        key: str,
        schema: str,
        max_increments: int = 16,
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)
        self.key = key
        self.schema = schema
        self.max_increments = max_increments

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace the rows in ``updates_df``, whose keys must be unique."""
        prior_version_count = len(self.versions.in_force())
        if not prior_version_count:
            self.versions.publish({SNAPSHOT_TABLE: updates_df})
            return
        self.versions.publish({CHANGES_TABLE: updates_df}, increment=True)
        if prior_version_count >= self.max_increments:
            self.versions.publish({SNAPSHOT_TABLE: self.read()})
            # Retain the versions that were just compacted, as a reader may still be using them.
            self.versions.discard_own(keep=prior_version_count + 2)

    def read(self) -> DataFrame:
        active_versions = self.versions.in_force()
        if not active_versions:
            return empty_frame(self.spark, self.schema)
        *increments, snapshot = active_versions
        snapshot_df = snapshot.read(SNAPSHOT_TABLE, self.schema)
        if not increments:
            return snapshot_df
        changes_df = union_all(
            version.read(CHANGES_TABLE, self.schema).withColumn(
                "_version", F.lit(version.number)
            )
            for version in increments
        )
        max_version = F.max("_version").over(Window.partitionBy(self.key))
        latest_df = changes_df.withColumn("_newest", max_version).filter(
            "_version = _newest"
        )
        changed_keys_df = changes_df.selectExpr(f"{self.key} AS _replaced")
        unchanged_df = snapshot_df.join(
            changed_keys_df, F.expr(f"{self.key} <=> _replaced"), "left_anti"
        )
        return unchanged_df.unionByName(latest_df.drop("_version", "_newest"))
