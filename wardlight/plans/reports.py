"""The three standard reports on patients, providers and departments.

Reports are written in SQL so that one definition serves as both a DataFrame and a catalog view.
``{table_name}`` is a placeholder for that warehouse table. The patient and provider reports
aggregate by id before joining, so each join key appears once and hot keys cannot skew the join.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.functions.bands import AGE_GROUPS, QUALITY_TIERS, VALUE_TIERS
from wardlight.functions.dates import YEAR_END_CLOSE, date_literal, month_boundaries
from wardlight.functions.measures import (
    DERIVED_COLUMNS,
    IS_DATED,
    MEASURES,
    AGGREGATES,
    alias_expressions,
)
from wardlight.operators.comparisons import share_of_total, top
from wardlight.operators.frames import union_all
from wardlight.schema import DEPARTMENTS, PATIENTS, PROVIDERS, VISITS
from wardlight.sources.catalog import define_table_views, define_view
from wardlight.sources.folders import PathLike
from wardlight.sources.warehouse import Warehouse

PATIENT_REPORT = "report_patients"
PROVIDER_REPORT = "report_providers"
DEPARTMENT_REPORT = "report_departments"
REPORT_SOURCE_TABLES = (VISITS, PATIENTS, PROVIDERS, DEPARTMENTS)
# The column each report is sorted by, in descending order. The views themselves are unordered.
REPORT_SORT_COLUMNS = {
    PROVIDER_REPORT: "total_visits",
    DEPARTMENT_REPORT: "total_billed",
}
BILLING_COLUMNS = {
    PATIENT_REPORT: "total_spend",
    PROVIDER_REPORT: "total_billed",
    DEPARTMENT_REPORT: "total_billed",
}

_VISITS_SQL = (
    f"(SELECT *, {', '.join(alias_expressions(DERIVED_COLUMNS))} FROM {{fact_visits}})"
)
_AGGREGATES_SQL = ", ".join(alias_expressions(AGGREGATES))
_DISPLAY_SATISFACTION_SQL = (
    f"try_cast({MEASURES['rounded_satisfaction']} AS DECIMAL(4, 2))"
)

PROVIDER_REPORT_SQL = f"""
    SELECT provider_id, provider_name, nationality, age AS provider_age,
        total_visits, unique_patients, total_billed,
        {MEASURES["avg_billed_per_visit"]} AS avg_billed_per_visit,
        {_DISPLAY_SATISFACTION_SQL} AS avg_satisfaction,
        {MEASURES["emergency_pct"]} AS emergency_pct,
        inpatient_visits,
        {MEASURES["avg_length_of_stay_days"]} AS avg_los_days,
        {QUALITY_TIERS.label(MEASURES["avg_satisfaction"])} AS quality_tier
    FROM (
        SELECT provider_id, {_AGGREGATES_SQL}, count(DISTINCT patient_id) AS unique_patients
        FROM {_VISITS_SQL}
        GROUP BY provider_id
    )
    LEFT JOIN {{dim_providers}} USING (provider_id)
"""

# Grouping by the dimension's key merges all unknown departments into one null row. Distinct patient
# counts are not additive, so the join must precede the aggregation. Spark broadcasts the
# departments if they are small enough, and otherwise splits the skewed partitions of the join.
DEPARTMENT_REPORT_SQL = f"""
    SELECT department_id, department, total_visits, unique_patients, total_billed,
        {MEASURES["avg_billed_per_visit"]} AS avg_billed_per_visit,
        {_DISPLAY_SATISFACTION_SQL} AS avg_satisfaction,
        {MEASURES["emergency_pct"]} AS emergency_pct,
        {MEASURES["pending_payment_pct"]} AS pending_payment_pct,
        {share_of_total("total_billed", 2)} AS pct_of_total_billed
    FROM (
        SELECT known.department_id, department, {_AGGREGATES_SQL},
            count(DISTINCT patient_id) AS unique_patients
        FROM {_VISITS_SQL} AS visit
        LEFT JOIN {{dim_departments}} AS known ON known.department_id = visit.department_id
        GROUP BY ALL
    )
"""


def recency_months(as_of: date | None) -> str:
    return month_boundaries("last_visit", date_literal(as_of))


def patient_report_columns(as_of: date | None) -> list[str]:
    """Return the report's select list over per-patient totals joined to the patient dimension."""
    return [
        "patient_id",
        "patient_name",
        "gender",
        "age",
        f"{AGE_GROUPS.label('age')} AS age_group",
        "race",
        "total_visits",
        "total_billed AS total_spend",
        f"{MEASURES['avg_satisfaction']} AS avg_satisfaction",
        "distinct_departments",
        "distinct_diagnoses",
        "first_visit",
        "last_visit",
        f"{recency_months(as_of)} AS recency_months",
        f"{MEASURES['avg_billed_per_visit']} AS avg_cost_per_visit",
        f"{VALUE_TIERS.label('total_billed')} AS value_segment",
    ]


def patient_report_sql(as_of: date | None) -> str:
    return f"""
        SELECT {", ".join(patient_report_columns(as_of))}
        FROM (
            SELECT patient_id, {_AGGREGATES_SQL},
                min(date_of_visit) AS first_visit, max(date_of_visit) AS last_visit,
                count(DISTINCT department_id) AS distinct_departments,
                count(DISTINCT diagnosis_id) AS distinct_diagnoses
            FROM {_VISITS_SQL}
            WHERE {IS_DATED}
            GROUP BY patient_id
        )
        LEFT JOIN {{dim_patients}} USING (patient_id)
    """


def report_definitions(as_of: date | None = None) -> dict[str, str]:
    return {
        PATIENT_REPORT: patient_report_sql(as_of),
        PROVIDER_REPORT: PROVIDER_REPORT_SQL,
        DEPARTMENT_REPORT: DEPARTMENT_REPORT_SQL,
    }


def report(warehouse: Warehouse, name: str, as_of: date | None = None) -> DataFrame:
    """Return one report, unsorted, without modifying the catalog. ``as_of`` defaults to today."""
    query = report_definitions(as_of)[name]
    sources = [table for table in REPORT_SOURCE_TABLES if f"{{{table.name}}}" in query]
    return warehouse.spark.sql(
        query, **{table.name: warehouse.table(table) for table in sources}
    )


def define_report_views(
    warehouse: Warehouse, as_of: date | None = None, database: str | None = None
) -> dict[str, str]:
    """Create or replace the three report views and return their SQL identifiers by report name.

    The views are not materialized, so they reflect the tables at query time, including later loads.
    Without ``as_of``, recency is relative to the query date. If ``database`` is given, views of all
    eight tables are also created in it.
    """
    if database is not None:
        define_table_views(warehouse, database)
    definitions = report_definitions(as_of)

    def create_report_view(name: str) -> tuple[str, str]:
        return name, define_view(warehouse, name, definitions[name], database)

    return dict(run_concurrently(warehouse.spark, create_report_view, definitions))


def publish_reports(
    spark: SparkSession,
    warehouse_dir: PathLike,
    as_of: date | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the three report views and return control totals queried from them.

    The provider and department totals must match the totals of all visits. The patient totals must
    match those of visits with a non-null date.
    """
    views = define_report_views(Warehouse(spark, warehouse_dir), as_of, database)

    def compute_control_totals(name: str) -> DataFrame:
        return spark.table(views[name]).selectExpr(
            f"'{name}' AS view_name",
            "count(*) AS row_count",
            "sum(total_visits) AS total_visits",
            f"sum({BILLING_COLUMNS[name]}) AS total_billed",
        )

    return union_all(run_concurrently(spark, compute_control_totals, views))


def sort_report(name: str, report_df: DataFrame) -> DataFrame:
    return report_df.orderBy(F.desc(REPORT_SORT_COLUMNS[name]))


def _load_report_and_register_view(
    spark: SparkSession, warehouse_dir: PathLike, name: str, as_of: date | None = None
) -> DataFrame:
    """Return a report on the current files and register a temporary view that tracks new loads."""
    warehouse = Warehouse(spark, warehouse_dir)
    tasks = [
        partial(report, warehouse, name, as_of),
        partial(define_view, warehouse, name, report_definitions(as_of)[name]),
    ]
    report_df, _ = run_concurrently(spark, lambda task: task(), tasks)
    return report_df


def report_patients(
    spark: SparkSession, warehouse_dir: PathLike, as_of: date | None = None
) -> DataFrame:
    """Return lifetime spend, department and diagnosis counts, recency and value tier by patient id.

    Visits with a null date are excluded. Recency is relative to ``as_of``, which defaults to today.
    Also registers the temporary view ``report_patients``.
    """
    return _load_report_and_register_view(spark, warehouse_dir, PATIENT_REPORT, as_of)


def report_providers(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return workload, revenue, emergency rate, inpatient stays and quality tier by provider id.

    Rows are sorted by visit count descending. The tier is based on the unrounded mean score. Also
    registers the temporary view ``report_providers``.
    """
    return sort_report(
        PROVIDER_REPORT,
        _load_report_and_register_view(spark, warehouse_dir, PROVIDER_REPORT),
    )


def report_departments(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit volume, satisfaction, pending payment rate and billing share by department.

    Rows are sorted by billing descending. Also registers the temporary view ``report_departments``.
    """
    report_df = _load_report_and_register_view(spark, warehouse_dir, DEPARTMENT_REPORT)
    return sort_report(DEPARTMENT_REPORT, report_df)


def highest_spenders(patient_report: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` rows of the patient report by spend.

    The report is read in two cheap passes. The first selects only spend, which avoids the distinct
    counts. The second reads all columns for the top patients, with their ids pushed down to the
    scans.
    """
    patient_spend = patient_report.select("patient_id", "total_spend")
    top_n = top(patient_spend, n, "total_spend", ["patient_id"])
    id_col = F.col("patient_id")
    is_candidate = (
        id_col.isin([row.patient_id for row in top_n.collect()]) | id_col.isNull()
    )
    return top(patient_report.filter(is_candidate), n, "total_spend", ["patient_id"])


def top_patients_by_spend(
    spark: SparkSession,
    warehouse_dir: PathLike,
    n: int = 20,
    as_of: date | None = YEAR_END_CLOSE,
) -> DataFrame:
    """Return the report rows for the ``n`` patients with the highest lifetime spend."""
    return highest_spenders(
        report(Warehouse(spark, warehouse_dir), PATIENT_REPORT, as_of), n
    )


def providers_by_visits(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the provider report sorted by visit count descending, without registering a view."""
    report_df = report(Warehouse(spark, warehouse_dir), PROVIDER_REPORT)
    return sort_report(PROVIDER_REPORT, report_df)


def departments_by_billed(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the department report sorted by billing descending, without registering a view."""
    report_df = report(Warehouse(spark, warehouse_dir), DEPARTMENT_REPORT)
    return sort_report(DEPARTMENT_REPORT, report_df)
