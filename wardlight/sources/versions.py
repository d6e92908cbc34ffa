"""Atomic publishing of one or more Parquet tables.

Each version is written to a new subfolder and committed by a marker file. Readers use the highest
committed version, so they never see a partial refresh and a failed job leaves the previous output
active. Commits do not rely on folder renames, which are not atomic on object stores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.concurrency import run_concurrently
from wardlight.operators.frames import empty_frame
from wardlight.sources.folders import OwnedFolder, Location, PathLike

PUBLISHED_MARKER = "_PUBLISHED"
# Marks an incremental version, which adds to earlier versions instead of replacing them.
INCREMENT_MARKER = "_INCREMENT"
# Followed by a database name, marks a version to which that database's views have been pointed.
READER_MARKER = "_READ-BY-"
_VERSION_NAME = re.compile(r"v(-?\d+)-[0-9a-f]{32}")


def table_location(folder: Location, table: str) -> Location:
    return folder / f"{table}.parquet"


@dataclass(frozen=True)
class Version:
    number: int
    folder: Location

    @property
    def is_increment(self) -> bool:
        return (self.folder / INCREMENT_MARKER).exists()

    def path(self, table: str) -> str:
        return table_location(self.folder, table).path

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.folder.spark.read
        return (reader if schema is None else reader.schema(schema)).parquet(
            self.path(table)
        )


class VersionedFolder:
    """The published versions under one root. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: PathLike):
        self.root = Location(spark, root)
        self._own: list[OwnedFolder] = []

    def latest(self) -> Version | None:
        return next(self._published(), None)

    def latest_number(self) -> int | None:
        latest = self.latest()
        return latest.number if latest else None

    def in_force(self) -> list[Version]:
        """Return the active versions, from the latest back to the most recent full snapshot."""
        versions = []
        for version in self._published():
            versions.append(version)
            if not version.is_increment:
                break
        return versions

    def readers(self) -> dict[str, Version]:
        """Map each database with views on this folder to the version those views read."""
        return {
            marker.name.removeprefix(READER_MARKER): version
            for version in reversed(self._started())
            for marker in version.folder.children(f"{READER_MARKER}*")
        }

    def superseded(self) -> list[str]:
        """List the folders that can be expired: replaced or abandoned, and read by no database."""
        active_versions = self.in_force()
        if not active_versions:
            return []
        retained_paths = {
            version.folder.path
            for version in [*active_versions, *self.readers().values()]
        }
        return [
            version.folder.path
            for version in self._started()
            if version.number <= active_versions[0].number
            and version.folder.path not in retained_paths
        ]

    def current_rows(self, table: str, schema: str) -> DataFrame:
        """Return the latest version of ``table``, or an empty DataFrame if nothing is published."""
        latest = self.latest()
        return (
            latest.read(table, schema)
            if latest
            else empty_frame(self.root.spark, schema)
        )

    @contextmanager
    def publishing(self, version_number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to. Commit it on success and delete it on error."""
        if version_number is None:
            version_number = (self.latest_number() or 0) + 1
        folder = OwnedFolder(self.root, f"v{version_number}")
        try:
            yield Version(version_number, folder)
        except BaseException:
            folder.remove()
            raise
        (folder / PUBLISHED_MARKER).touch()
        self._own.append(folder)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        version_number: int | None = None,
        increment: bool = False,
        markers: Sequence[str] = (),
    ) -> Version:
        """Write ``tables`` concurrently as one new version, by default with the next number."""
        with self.publishing(version_number) as version:
            run_concurrently(
                self.root.spark,
                lambda name: tables[name].write.parquet(version.path(name)),
                tables,
            )
            for marker in [*markers, INCREMENT_MARKER] if increment else markers:
                (version.folder / marker).touch()
        return version

    def discard_own(self, keep: int = 2) -> None:
        """Delete all but the last ``keep`` versions published by this instance.

        This stops a long-running job from filling the disk. The default retains the previous
        version, which readers may still have open. Versions from other runs are never deleted.
        """
        while len(self._own) > keep:
            self._own.pop(0).remove()

    def _published(self) -> Iterator[Version]:
        return (
            version
            for version in self._started()
            if (version.folder / PUBLISHED_MARKER).exists()
        )

    def _started(self) -> list[Version]:
        """List all versions, committed or not, newest first."""
        versions = [
            Version(int(match[1]), child)
            for child in self.root.children("v*-*")
            if (match := _VERSION_NAME.fullmatch(child.name))
        ]
        return sorted(versions, key=lambda v: (v.number, v.folder.name), reverse=True)


def read_published(spark: SparkSession, root: PathLike, table: str) -> DataFrame:
    """Read ``table`` from the latest version published under ``root``."""
    version = VersionedFolder(spark, root).latest()
    if version is None:
        raise FileNotFoundError(
            f"Nothing has been published under {Location(spark, root).path}"
        )
    return version.read(table)
