"""A rolling emergency rate per region, updated as visits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.measures import MEASURES, AGGREGATES
from wardlight.operators.frames import aggregate, sum_aggregates
from wardlight.operators.star import aggregate_by_attributes
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import new_scratch_path
from wardlight.sources.versions import VersionedFolder
from wardlight.sources.warehouse import Warehouse
from wardlight.streaming.runner import (
    AVAILABLE_NOW,
    DatedVisitStream,
    TriggerConfig,
    prune_patients_to_batch,
)

JOB = "emergency-rate"
TABLE = "emergency_rate"
SCHEMA = (
    "region string, window_end date, total_visits bigint, emergency_visits bigint, "
    "emergency_pct decimal(5,1)"
)
COUNT_AGGREGATES = {
    name: AGGREGATES[name] for name in ("total_visits", "emergency_visits")
}
WINDOW_DAYS = 7


def window_counts(warehouse: Warehouse, visits_df: DataFrame) -> DataFrame:
    """Return the counts that a batch of dated visits adds to each region's sliding windows.

    Visits are pre-aggregated by patient and day before the patient join, and by region and day
    before being exploded into windows. A stream-static join could do neither, and would be skewed
    by sending all visits of the shared walk-in record to one task.
    """
    daily_df = aggregate_by_attributes(
        prune_patients_to_batch(visits_df, warehouse),
        visits_df,
        ["region", "date_of_visit"],
        COUNT_AGGREGATES,
    )
    return daily_df.withColumn(
        "later", F.expr(f"explode(sequence(0, {WINDOW_DAYS - 1}))")
    ).selectExpr(
        "region", "date_add(date_of_visit, later) AS window_end", *COUNT_AGGREGATES
    )


def start_emergency_rate(
    spark: SparkSession,
    warehouse_dir: PathLike,
    target: PathLike,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that merges each micro-batch of visits into the stored window counts.

    The output table holds the state. Each version is numbered with its batch id, so a batch
    replayed after a restart is skipped rather than double-counted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = VersionedFolder(spark, target)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.latest_number()
        if last_batch_id is not None and last_batch_id >= batch_id:
            return
        stored_df = table.current_rows(TABLE, SCHEMA).drop("emergency_pct")
        counts_df = window_counts(warehouse, batch_df).unionByName(stored_df)
        totals_df = aggregate(
            counts_df, ["region", "window_end"], sum_aggregates(COUNT_AGGREGATES)
        )
        rates_df = totals_df.withColumn(
            "emergency_pct", F.expr(MEASURES["emergency_pct"])
        )
        table.publish({TABLE: rates_df}, batch_id)
        table.discard_own()

    stream = DatedVisitStream(warehouse, trigger)
    visits_df = stream.rows().select("patient_id", "date_of_visit", "emergency_visit")
    return stream.start(visits_df.writeStream.foreachBatch(merge_batch), target, JOB)


def read_emergency_rate(spark: SparkSession, target: PathLike) -> DataFrame:
    return VersionedFolder(spark, target).current_rows(TABLE, SCHEMA)


def stream_emergency_rate(
    spark: SparkSession,
    warehouse_dir: PathLike,
    target: PathLike | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Process new visits and return the trailing seven-day emergency rate by region and day."""
    target = target or new_scratch_path(spark, JOB)
    start_emergency_rate(spark, warehouse_dir, target, trigger).awaitTermination()
    return read_emergency_rate(spark, target)
