"""Warehouse-wide summary metrics. Every query returns its rows even if the tables are empty.

Single-metric queries select from the combined ones; Spark prunes the unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.arithmetic import integer_quotient
from wardlight.functions.dates import month_boundaries
from wardlight.functions.measures import MEASURES, AGGREGATES, measure_expressions
from wardlight.operators.frames import aggregate
from wardlight.operators.star import aggregate_all_visits
from wardlight.schema import PATIENTS
from wardlight.sources.folders import PathLike
from wardlight.sources.warehouse import Warehouse

VISIT_SPAN_AGGREGATES = {
    "first_visit": "min(date_of_visit)",
    "last_visit": "max(date_of_visit)",
    "activity_span_months": month_boundaries(
        "min(date_of_visit)", "max(date_of_visit)"
    ),
}
AGE_AGGREGATES = {
    "youngest_patient": "min(age)",
    "oldest_patient": "max(age)",
    "average_age": integer_quotient("sum(age)", "count(age)"),
}
ADMISSION_SPAN_AGGREGATES = {
    "first_admission": "min(admitted_date)",
    "last_discharge": "max(discharge_date)",
    "admissions_with_dates": "count(admitted_date)",
}

# KPI expressions keyed by published label. When there are no visits, the last two are
# null rather than zero.
KPIS = {
    "Total Visits": "total_visits",
    "Total Patients Seen": "total_patients_seen",
    "Total Billed (Treat+Med)": "total_billed",
    "Avg Visit Cost": MEASURES["avg_visit_cost"],
    "Avg Satisfaction (1-10)": MEASURES["rounded_satisfaction"],
    "Emergency Visits": "IF(total_visits > 0, emergency_visits, NULL)",
    "Pending Payments": "IF(total_visits > 0, pending_payments, NULL)",
}


def _compute_totals(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return one row with all aggregates and the exact distinct patient count.

    Patients are counted in a scalar subquery, which reads a separate column and shuffles only IDs.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    patient_count = total_patients_seen(spark, warehouse).scalar()
    return aggregate_all_visits(warehouse, [], AGGREGATES).withColumn(
        "total_patients_seen", patient_count
    )


def _select_measures(
    spark: SparkSession, warehouse_dir: PathLike, *names: str
) -> DataFrame:
    return _compute_totals(spark, warehouse_dir).selectExpr(
        *measure_expressions(*names)
    )


def kpi_summary(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the seven KPIs, unpivoted to name/value rows."""
    stack_args = ", ".join(
        f"'{label}', CAST({expr} AS DECIMAL(18, 2))" for label, expr in KPIS.items()
    )
    return _compute_totals(spark, warehouse_dir).selectExpr(
        f"stack({len(KPIS)}, {stack_args}) AS (measure_name, measure_value)"
    )


def headline_measures(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return billing, visit and patient totals with mean cost, satisfaction and length of stay."""
    return _select_measures(
        spark,
        warehouse_dir,
        "total_billed",
        "total_visits",
        "total_patients_seen",
        "avg_visit_cost",
        "avg_satisfaction",
        "avg_length_of_stay_days",
    )


def total_billed(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return treatment plus medication cost, summed over the visits that have both."""
    return _select_measures(spark, warehouse_dir, "total_billed")


def total_visits(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the total visit count."""
    return _select_measures(spark, warehouse_dir, "total_visits")


def total_patients_seen(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the exact count of distinct patient IDs in visits, including orphaned IDs."""
    patients = aggregate_all_visits(Warehouse(spark, warehouse_dir), ["patient_id"])
    return patients.selectExpr("count(patient_id) AS total_patients_seen")


def avg_visit_cost(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the mean visit cost, truncated to whole currency units."""
    return _select_measures(spark, warehouse_dir, "avg_visit_cost")


def avg_satisfaction(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the unrounded mean satisfaction score."""
    return _select_measures(spark, warehouse_dir, "avg_satisfaction")


def avg_length_of_stay(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the mean time from admission to discharge, truncated to whole days."""
    return _select_measures(spark, warehouse_dir, "avg_length_of_stay_days")


def visit_date_range(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the first and last visit dates and the number of month boundaries between them."""
    return aggregate(Warehouse(spark, warehouse_dir).visits, [], VISIT_SPAN_AGGREGATES)


def patient_age_range(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the minimum, maximum and truncated mean age of all patients."""
    return aggregate(
        Warehouse(spark, warehouse_dir).table(PATIENTS), [], AGE_AGGREGATES
    )


def admission_window(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the first admission, last discharge and count of visits with an admission date."""
    return aggregate(
        Warehouse(spark, warehouse_dir).visits, [], ADMISSION_SPAN_AGGREGATES
    )


def activity_ranges(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the visit date range, patient age range and admission window in one row."""
    warehouse = Warehouse(spark, warehouse_dir)
    age_stats = aggregate(warehouse.table(PATIENTS), [], AGE_AGGREGATES).selectExpr(
        "struct(*)"
    )
    date_ranges = aggregate(
        warehouse.visits, [], VISIT_SPAN_AGGREGATES | ADMISSION_SPAN_AGGREGATES
    )
    return date_ranges.select("*", age_stats.scalar().alias("ages")).select(
        *VISIT_SPAN_AGGREGATES, "ages.*", *ADMISSION_SPAN_AGGREGATES
    )
