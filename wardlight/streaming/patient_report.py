"""The patient report, maintained incrementally as visits arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.dates import YEAR_END_CLOSE
from wardlight.functions.measures import BASE_AGGREGATES
from wardlight.operators.frames import aggregate, cached
from wardlight.plans.reports import patient_report_columns, recency_months
from wardlight.schema import PATIENTS
from wardlight.session import setting
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import new_scratch_path
from wardlight.sources.upserts import UpsertTable
from wardlight.sources.warehouse import Warehouse
from wardlight.streaming.runner import (
    AVAILABLE_NOW,
    DatedVisitStream,
    TriggerConfig,
    prune_patients_to_batch,
)

JOB = "patient-report"
SCHEMA = (
    "patient_id bigint, patient_name string, gender string, age int, age_group string, "
    "race string, total_visits bigint, total_spend bigint, avg_satisfaction double, "
    "distinct_departments bigint, distinct_diagnoses bigint, first_visit date, last_visit date, "
    "recency_months int, avg_cost_per_visit bigint, value_segment string"
)

# Per-patient streaming state. The two sets are bounded by the number of lookup codes, not by the
# patient's visit count. Everything is partially aggregated within each task before the shuffle.
PATIENT_STATE_AGGREGATES = {
    **BASE_AGGREGATES,
    "first_visit": "min(date_of_visit)",
    "last_visit": "max(date_of_visit)",
    "distinct_departments": "bigint(size(collect_set(department_id)))",
    "distinct_diagnoses": "bigint(size(collect_set(diagnosis_id)))",
}

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _report_table(spark: SparkSession, target: PathLike) -> UpsertTable:
    return UpsertTable(spark, target, "patient_id", SCHEMA)


def start_patient_report(
    spark: SparkSession,
    warehouse_dir: PathLike,
    target: PathLike,
    trigger: TriggerConfig = AVAILABLE_NOW,
    as_of: date | None = None,
) -> StreamingQuery:
    """Start a query that upserts the report rows of the patients in each micro-batch.

    The rows hold lifetime values, not increments, so replaying a batch is idempotent.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = _report_table(spark, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            patients_df = prune_patients_to_batch(batch_df, warehouse).table(PATIENTS)
            enriched_df = batch_df.join(patients_df, "patient_id", "left")
            table.upsert(enriched_df.selectExpr(*patient_report_columns(as_of)))

    stream = DatedVisitStream(warehouse, trigger)
    totals_df = aggregate(stream.rows(), ["patient_id"], PATIENT_STATE_AGGREGATES)
    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    # Patient state can exceed the heap, so use RocksDB unless the session sets a state store.
    state_store_provider = spark.conf.get(
        STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER
    )
    with setting(spark, STATE_STORE_SETTING, state_store_provider):
        return stream.start(writer, target, JOB)


def read_patient_report(
    spark: SparkSession, target: PathLike, as_of: date | None = None
) -> DataFrame:
    """Read the report, recomputing recency at ``as_of`` since it grows even without new visits."""
    report_df = _report_table(spark, target).read()
    return report_df.withColumn("recency_months", F.expr(recency_months(as_of)))


def stream_patient_report(
    spark: SparkSession,
    warehouse_dir: PathLike,
    target: PathLike | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    as_of: date | None = YEAR_END_CLOSE,
) -> DataFrame:
    """Update and return the stored patient report. The result matches ``report_patients``."""
    target = target or new_scratch_path(spark, JOB)
    start_patient_report(
        spark, warehouse_dir, target, trigger, as_of
    ).awaitTermination()
    return read_patient_report(spark, target, as_of)
