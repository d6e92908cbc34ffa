"""The eight typed tables that every analysis reads."""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.measures import DERIVED_COLUMNS, alias_expressions
from wardlight.schema import VISITS, Table
from wardlight.sources.folders import Location, PathLike
from wardlight.sources.targets import is_target_of
from wardlight.sources.versions import VersionedFolder, table_location

LOAD_JOB = "warehouse-load"
UPDATE_JOB = "warehouse-update"
# Prefix of the empty marker file that records the last delivery loaded into a version.
DELIVERY_MARKER = "_DELIVERY-"


class Warehouse:
    """A consistent snapshot of the warehouse.

    ``root`` is either the target of a load, whose latest version is opened, or any folder that
    holds the tables as ``<table name>.parquet``. A later load does not affect an open warehouse.

    An instance can be passed wherever a path is expected. Queries then share its file listings
    and its ``summaries``: aggregates over all visits, keyed by their grouping columns.
    """

    def __init__(self, spark: SparkSession, root: PathLike):
        if isinstance(root, Warehouse):
            vars(self).update(vars(root))
            return
        self.spark = spark
        self.root = self.folder = Location(spark, root)
        if any(is_target_of(self.root, job) for job in (LOAD_JOB, UPDATE_JOB)):
            latest = VersionedFolder(spark, root).latest()
            self.folder = latest.folder if latest else self.folder
        self.summaries: dict[tuple[str, ...], DataFrame] = {}
        self._tables: dict[Table, DataFrame] = {}

    def __fspath__(self) -> str:
        return self.folder.path

    def held_delivery(self) -> int | None:
        """Return the id of the last delivery loaded into these tables, or None if unknown."""
        for marker in self.folder.children(f"{DELIVERY_MARKER}*"):
            return int(marker.name.removeprefix(DELIVERY_MARKER))
        return None

    def exists(self) -> bool:
        return self.location(VISITS).exists()

    def location(self, table: Table) -> Location:
        return table_location(self.folder, table.name)

    def table(self, table: Table) -> DataFrame:
        """Return a table as stored. The DataFrame is memoized so its files are listed only once."""
        if table not in self._tables:
            reader = self.spark.read.schema(table.ddl)
            self._tables[table] = reader.parquet(self.location(table).path)
        return self._tables[table]

    def with_table(self, dimension: Table, df: DataFrame) -> Warehouse:
        """Return a copy of the warehouse with one dimension table replaced by ``df``."""
        warehouse_copy = copy(self)
        warehouse_copy._tables = {**self._tables, dimension: df}
        return warehouse_copy

    @cached_property
    def visits(self) -> DataFrame:
        """The visits with their derived columns."""
        return with_derived_columns(self.table(VISITS))


def with_derived_columns(visits_df: DataFrame) -> DataFrame:
    return visits_df.selectExpr("*", *alias_expressions(DERIVED_COLUMNS))
