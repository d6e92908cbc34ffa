"""Monthly department metrics, updated as visits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.measures import measure_expressions, required_aggregates
from wardlight.operators.frames import aggregate, sum_aggregates
from wardlight.operators.star import aggregate_by_attributes
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import new_scratch_path
from wardlight.sources.versions import VersionedFolder
from wardlight.sources.warehouse import Warehouse
from wardlight.streaming.runner import AVAILABLE_NOW, DatedVisitStream, TriggerConfig

JOB = "monthly-departments"
TABLE = "monthly_departments"
SCHEMA = (
    "department string, visit_month date, total_visits bigint, total_billed bigint, "
    "avg_satisfaction double, emergency_visits bigint, pending_payments bigint"
)
MEASURE_NAMES = [
    "total_visits",
    "total_billed",
    "avg_satisfaction",
    "emergency_visits",
    "pending_payments",
]
STATE_AGGREGATES = required_aggregates(*MEASURE_NAMES)


def start_monthly_departments(
    spark: SparkSession,
    warehouse_dir: PathLike,
    target: PathLike,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that republishes all monthly department metrics after each micro-batch.

    The streaming state is one row of aggregates per department id and month, so a late visit simply
    updates its month. A replayed batch publishes the same metrics again.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = VersionedFolder(spark, target)
    group_cols = ["department", "visit_month"]

    def publish_batch(state_df: DataFrame, batch_id: int) -> None:
        metrics_df = aggregate_by_attributes(
            warehouse, state_df, group_cols, sum_aggregates(STATE_AGGREGATES)
        )
        table.publish(
            {
                TABLE: metrics_df.selectExpr(
                    *group_cols, *measure_expressions(*MEASURE_NAMES)
                )
            }
        )
        table.discard_own()

    stream = DatedVisitStream(warehouse, trigger)
    totals_df = aggregate(
        stream.rows(), ["department_id", "visit_month"], STATE_AGGREGATES
    )
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return stream.start(writer, target, JOB)


def read_monthly_departments(spark: SparkSession, target: PathLike) -> DataFrame:
    return VersionedFolder(spark, target).current_rows(TABLE, SCHEMA)


def stream_monthly_departments(
    spark: SparkSession,
    warehouse_dir: PathLike,
    target: PathLike | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Process new visits and return the metrics by department and month.

    The metrics cover visits, billing, satisfaction, emergencies and pending payments.
    """
    target = target or new_scratch_path(spark, JOB)
    start_monthly_departments(spark, warehouse_dir, target, trigger).awaitTermination()
    return read_monthly_departments(spark, target)
