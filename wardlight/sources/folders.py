"""Paths on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

PathLike = str | os.PathLike


class Location:
    """A file or folder path, which may not exist."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __fspath__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._call("exists")

    def is_file(self) -> bool:
        return self._call("isFile")

    def size(self) -> int:
        return self._call("getFileStatus").getLen()

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically in every session."""
        return self._call("makeQualified").toString()

    def children(self, pattern: str = "*") -> list[Location]:
        """Return the entries matching a glob pattern, or an empty list if the folder is missing."""
        statuses = (self / pattern)._call("globStatus") or []
        return [self / status.getPath().getName() for status in statuses]

    def touch(self) -> None:
        self._call("createNewFile")

    def _call(self, method: str, *args):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return getattr(hadoop_path.getFileSystem(hadoop_conf), method)(
            hadoop_path, *args
        )


class OwnedFolder(Location):
    """A uniquely named folder created by this run. Only these locations support deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")
        self._call("mkdirs")

    def remove(self) -> None:
        self._call("delete", True)

    def remove_at_exit(self) -> None:
        self._call("deleteOnExit")
