"""Warehouse profiling: table row counts, column statistics and distinct category values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.measures import required_aggregates
from wardlight.operators.frames import aggregate, union_all
from wardlight.operators.star import aggregate_all_visits
from wardlight.plans.reports import DEPARTMENT_REPORT, PATIENT_REPORT, PROVIDER_REPORT
from wardlight.schema import (
    CITIES,
    DEPARTMENTS,
    DIAGNOSES,
    INSURERS,
    PATIENTS,
    PROCEDURES,
    PROVIDERS,
    SCHEMA_NAME,
    TABLES,
    VISITS,
    Table,
)
from wardlight.sources.folders import PathLike
from wardlight.sources.warehouse import Warehouse

# Categorical columns used in visit breakdowns, mapped to their source tables.
CATEGORIES = {
    "department": DEPARTMENTS,
    "diagnosis": DIAGNOSES,
    "procedure_name": PROCEDURES,
    "insurance_provider": INSURERS,
    "service_type": VISITS,
    "referral_source": VISITS,
    "gender": PATIENTS,
    "race": PATIENTS,
}


def load_row_counts(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return patient, provider, city and visit row counts as a post-load sanity check."""
    warehouse = Warehouse(spark, warehouse_dir)
    return union_all(
        warehouse.table(table).selectExpr(f"'{table.name}' AS tbl", "count(*) AS rows")
        for table in (PATIENTS, PROVIDERS, CITIES, VISITS)
    )


def table_inventory(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """List the eight tables and three report views with their row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    relations = [
        *((table.name, "BASE TABLE", warehouse.table(table)) for table in TABLES),
        *((name, "VIEW", df) for name, df in _report_keys(warehouse).items()),
    ]
    counts = union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"'{table_type}' AS table_type",
            "count(*) AS row_count",
        )
        for name, table_type, df in relations
    )
    return counts.selectExpr(
        "current_catalog() AS table_catalog", f"'{SCHEMA_NAME}' AS table_schema", "*"
    )


def _report_keys(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return each report's keys, so its rows can be counted without computing the full report."""
    patients = aggregate_all_visits(
        warehouse, ["patient_id"], required_aggregates("dated_visits")
    )
    department_ids = warehouse.table(DEPARTMENTS).selectExpr(
        "department_id", "department_id AS known_id"
    )
    departments = aggregate_all_visits(warehouse, ["department_id"]).join(
        department_ids, "department_id", "left"
    )
    return {
        PATIENT_REPORT: patients.filter("dated_visits > 0"),
        PROVIDER_REPORT: aggregate_all_visits(warehouse, ["provider_id"]),
        DEPARTMENT_REPORT: departments.select("known_id").distinct(),
    }


def column_profile(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each column's declared type, nullability and null count, using a single scan."""
    null_counts = aggregate(
        warehouse.table(table),
        [],
        {name: f"count(*) - count({name})" for name in table.columns},
    )
    stack_args = ", ".join(
        f"'{name}', '{sql_type}', '{'NO' if name == table.key else 'YES'}', {name}"
        for name, sql_type in table.columns.items()
    )
    return null_counts.selectExpr(
        f"stack({len(table.columns)}, {stack_args}) AS (column_name, data_type, is_nullable, null_count)"
    )


def profile_visit_columns(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the type, nullability and null count of each visit column."""
    return column_profile(Warehouse(spark, warehouse_dir), VISITS)


def profile_patient_columns(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the type, nullability and null count of each patient column."""
    return column_profile(Warehouse(spark, warehouse_dir), PATIENTS)


def profile_columns(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the union of the visit and patient column profiles."""
    warehouse = Warehouse(spark, warehouse_dir)
    return union_all(
        column_profile(warehouse, table).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in (VISITS, PATIENTS)
    )


def count_category_values(
    warehouse: Warehouse, categories: Mapping[str, Table]
) -> DataFrame:
    """Count rows for each distinct value (``member``) of each given column (``attribute``)."""

    def count_values(name: str, table: Table) -> DataFrame:
        if table is VISITS:
            return aggregate_all_visits(warehouse, [name]).withColumnRenamed(
                "total_visits", "row_count"
            )
        return aggregate(warehouse.table(table), [name], {"row_count": "count(*)"})

    return union_all(
        count_values(name, table).selectExpr(
            f"'{name}' AS attribute", f"{name} AS member", "row_count"
        )
        for name, table in categories.items()
    )


def dimension_members(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the distinct values of every category, exactly as stored."""
    counts = count_category_values(Warehouse(spark, warehouse_dir), CATEGORIES)
    return counts.drop("row_count").orderBy("attribute", "member")


def _distinct_category_values(
    spark: SparkSession, warehouse_dir: PathLike, category: str
) -> DataFrame:
    """Return the sorted distinct values of a column in ``CATEGORIES``."""
    df = Warehouse(spark, warehouse_dir).table(CATEGORIES[category])
    return df.select(category).distinct().orderBy(category)


def distinct_departments(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the distinct department names, including those with no visits."""
    return _distinct_category_values(spark, warehouse_dir, "department")


def distinct_diagnoses(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the distinct diagnosis names, including those with no visits."""
    return _distinct_category_values(spark, warehouse_dir, "diagnosis")


def distinct_procedures(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the distinct procedure names, including those with no visits."""
    return _distinct_category_values(spark, warehouse_dir, "procedure_name")


def distinct_insurers(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the distinct insurer names, including those with no visits."""
    return _distinct_category_values(spark, warehouse_dir, "insurance_provider")


def distinct_service_types(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the distinct service types that occur in visits."""
    return _distinct_category_values(spark, warehouse_dir, "service_type")


def distinct_referral_sources(
    spark: SparkSession, warehouse_dir: PathLike
) -> DataFrame:
    """Return the distinct referral sources that occur in visits."""
    return _distinct_category_values(spark, warehouse_dir, "referral_source")


def distinct_genders(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the distinct genders recorded for patients."""
    return _distinct_category_values(spark, warehouse_dir, "gender")


def distinct_races(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the distinct races recorded for patients."""
    return _distinct_category_values(spark, warehouse_dir, "race")


def cities_per_region(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the number of city rows in each region."""
    cities = Warehouse(spark, warehouse_dir).table(CITIES)
    return aggregate(cities, ["region"], {"cities_in_region": "count(*)"}).orderBy(
        "region"
    )


def provider_roster(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """List all providers by name, including those with no visits. Names are not deduplicated."""
    providers = Warehouse(spark, warehouse_dir).table(PROVIDERS)
    return providers.drop("image_url").orderBy("provider_name", "provider_id")
