"""File source, trigger and checkpoint setup shared by all streaming jobs."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlight.functions.measures import IS_DATED
from wardlight.operators.skew import fits_broadcast
from wardlight.schema import PATIENTS, VISITS
from wardlight.sources.folders import Location, PathLike
from wardlight.sources.targets import open_target
from wardlight.sources.warehouse import Warehouse, with_derived_columns

# By default Spark ignores files a week older than the newest. Late files must never be skipped.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run every ``interval`` or, if unset, process available data and stop."""

    interval: str | None = None
    max_files_per_batch: int = 1_000


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class TableStream:
    """A streaming source over a Parquet table's existing and new files."""

    table: Location
    schema: str
    pace: TriggerConfig

    def rows(self) -> DataFrame:
        path = self.table.path
        if self.table.is_file():
            # The file source only accepts folders and globs, so turn a single file path into a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return (
            self.table.spark.readStream.schema(self.schema)
            .options(
                maxFilesPerTrigger=self.pace.max_files_per_batch,
                maxFileAge=MAX_FILE_AGE,
            )
            .parquet(path)
        )

    def start(
        self, writer: DataStreamWriter, target: PathLike, job: str
    ) -> StreamingQuery:
        """Start or resume the query checkpointed under ``target``.

        The target is bound to this table's path, since switching to a refreshed table would
        reprocess all files and double-count their rows.
        """
        source_hash = hashlib.sha256(self.table.qualified().encode()).hexdigest()[:16]
        root = open_target(self.table.spark, target, f"{job}-on-table-{source_hash}")
        interval = self.pace.interval
        trigger_kwargs = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        return writer.trigger(**trigger_kwargs).start(
            checkpointLocation=(root / "checkpoint").path
        )


class DatedVisitStream(TableStream):
    """A stream of a warehouse's dated visits, with their derived columns."""

    def __init__(self, warehouse: Warehouse, pace: TriggerConfig):
        super().__init__(warehouse.location(VISITS), VISITS.ddl, pace)

    def rows(self) -> DataFrame:
        return with_derived_columns(super().rows()).filter(IS_DATED)


def prune_patients_to_batch(batch_df: DataFrame, warehouse: Warehouse) -> Warehouse:
    """Return the warehouse with patients filtered to those in a small ``batch_df``.

    A left join cannot broadcast its left side, so every batch would shuffle all patients. If the
    batch's ids are small enough to broadcast and the patient table is not, a semi join filters the
    patients during the scan instead.
    """
    patients_df = warehouse.table(PATIENTS)
    batch_ids_df = batch_df.select(PATIENTS.key)
    if fits_broadcast(patients_df) or not fits_broadcast(batch_ids_df):
        return warehouse
    pruned_df = patients_df.join(F.broadcast(batch_ids_df), PATIENTS.key, "left_semi")
    return warehouse.with_table(PATIENTS, pruned_df)
