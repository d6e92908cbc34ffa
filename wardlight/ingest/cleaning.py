"""Parse raw CSV lines into typed rows.

Every data line with the expected field count produces a row, regardless of content. Unparseable
values become null, and strings keep their case and whitespace. Rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.conversions import convert_field
from wardlight.functions.lines import (
    SPLIT_FIELDS,
    IS_DATA_LINE,
    IS_WELL_FORMED,
    field,
    is_table_row,
)
from wardlight.functions.measures import alias_expressions
from wardlight.operators.frames import union_all
from wardlight.schema import (
    CITIES,
    DEPARTMENTS,
    DIAGNOSES,
    INSURERS,
    LOOKUPS,
    PATIENTS,
    PROCEDURES,
    PROVIDERS,
    VISITS,
    Table,
)
from wardlight.sources.deliveries import open_deliveries
from wardlight.sources.folders import PathLike

LINEAGE_COLUMNS = ("delivery_id", "line_no")


def typed_columns(table: Table) -> dict[str, str]:
    """Map each source column of ``table`` to the expression that parses it from ``fields``."""
    return {
        column: convert_field(table, column, field(table, column))
        for column in table.columns
        if column in table.file_fields
    }


def parse_lines(lines: DataFrame, table: Table, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line into ``table``'s typed columns, preceded by the ``keep`` columns."""
    split_df = lines.selectExpr(*keep, f"{SPLIT_FIELDS} AS fields")
    return split_df.selectExpr(*keep, *alias_expressions(typed_columns(table)))


def clean_lines(
    lines: DataFrame, table: Table, keep: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Parse the well-formed data lines of ``table``'s file. Supports batch and streaming input."""
    return parse_lines(lines.filter(is_table_row(table)), table, keep)


def stage_csv(spark: SparkSession, source: PathLike) -> DataFrame:
    """Split the data lines of all eight files into raw fields and flag incorrect field counts.

    Empty fields become null and nothing is trimmed, so each line can be reconstructed exactly.
    """
    lines = open_deliveries(spark, source).lines(VISITS, PATIENTS, PROVIDERS, *LOOKUPS)
    return lines.filter(IS_DATA_LINE).selectExpr(
        "delivery_id",
        "file_name",
        "line_no",
        f"transform({SPLIT_FIELDS}, text -> IF(text = '', NULL, text)) AS fields",
        f"{IS_WELL_FORMED} AS well_formed",
    )


def _clean_file(spark: SparkSession, source: PathLike, table: Table) -> DataFrame:
    return clean_lines(open_deliveries(spark, source).lines(table), table)


def clean_visits(spark: SparkSession, source: PathLike) -> DataFrame:
    """Return typed visit rows from all deliveries, before surrogate keys are assigned."""
    return _clean_file(spark, source, VISITS)


def clean_patients(spark: SparkSession, source: PathLike) -> DataFrame:
    """Return typed patient rows from all deliveries, including null and duplicate ids."""
    return _clean_file(spark, source, PATIENTS)


def clean_providers(spark: SparkSession, source: PathLike) -> DataFrame:
    """Return typed provider rows from all deliveries, including null and duplicate ids."""
    return _clean_file(spark, source, PROVIDERS)


def clean_cities(spark: SparkSession, source: PathLike) -> DataFrame:
    """Return typed city rows from all deliveries."""
    return _clean_file(spark, source, CITIES)


def clean_departments(spark: SparkSession, source: PathLike) -> DataFrame:
    """Return typed department rows from all deliveries."""
    return _clean_file(spark, source, DEPARTMENTS)


def clean_diagnoses(spark: SparkSession, source: PathLike) -> DataFrame:
    """Return typed diagnosis rows from all deliveries."""
    return _clean_file(spark, source, DIAGNOSES)


def clean_procedures(spark: SparkSession, source: PathLike) -> DataFrame:
    """Return typed procedure rows from all deliveries."""
    return _clean_file(spark, source, PROCEDURES)


def clean_insurance(spark: SparkSession, source: PathLike) -> DataFrame:
    """Return typed insurer rows from all deliveries."""
    return _clean_file(spark, source, INSURERS)


def clean_lookups(spark: SparkSession, source: PathLike) -> DataFrame:
    """Union the rows of all five lookup files. ``region`` is populated only for cities."""
    lines = open_deliveries(spark, source).lines(*LOOKUPS)
    return union_all(
        clean_lines(lines.filter(f"file_name = '{table.file_name}'"), table).selectExpr(
            "delivery_id",
            f"'{table.name}' AS table_name",
            "line_no",
            f"{table.key} AS member_id",
            f"{table.attributes[0]} AS member_name",
            "region" if table is CITIES else "CAST(NULL AS STRING) AS region",
        )
        for table in LOOKUPS
    )


def assign_visit_ids(spark: SparkSession, source: PathLike) -> DataFrame:
    """Assign each visit line a surrogate key: 1 to N in file order within each delivery.

    Visits have no unique natural key, and identical lines count as separate visits.
    """
    return (
        open_deliveries(spark, source)
        .numbered_visit_lines()
        .select(*LINEAGE_COLUMNS, "visit_id")
    )
