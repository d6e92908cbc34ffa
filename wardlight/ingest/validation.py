"""Validate deliveries before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.conversions import convert_field, is_blank, to_number
from wardlight.functions.dates import month_start
from wardlight.functions.lines import (
    SPLIT_FIELDS,
    FIRST_FIELD,
    IS_DATA_LINE,
    IS_WELL_FORMED,
    field,
    is_table_row,
    lookup_by_file,
)
from wardlight.ingest.cleaning import clean_lines
from wardlight.operators.frames import aggregate
from wardlight.operators.skew import lookup
from wardlight.schema import TABLES, VISITS
from wardlight.sources.deliveries import Deliveries, open_deliveries
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize

# Errors that cause a delivery to be rejected, keyed by the audit column that counts them.
VALIDATION_ERRORS = {
    "malformed_lines": "line(s) with the wrong number of fields",
    "null_keys": "row(s) without a readable id",
    "duplicate_keys": "id(s) used more than once",
}


def audit_deliveries(deliveries: Deliveries) -> DataFrame:
    """Count rows and validation errors per delivery and table in a single pass over the lines.

    Visit lines have no key, so partial aggregation reduces them to a few counts before the shuffle.
    """
    has_key = f"file_name != '{VISITS.file_name}'"
    lines = deliveries.lines().selectExpr(
        "delivery_id",
        f"{lookup_by_file(lambda table: table.name)} AS loads_into",
        f"IF({IS_DATA_LINE}, {IS_WELL_FORMED}, NULL) AS is_row",
        f"IF({has_key}, {to_number(FIRST_FIELD, 'bigint')}, NULL) AS id",
    )
    id_counts = aggregate(
        lines, ["delivery_id", "loads_into", "is_row", "id"], {"lines": "count(*)"}
    )
    count_exprs = {
        "row_count": "sum(lines) FILTER (WHERE is_row)",
        "malformed_lines": "sum(lines) FILTER (WHERE NOT is_row)",
        "null_keys": (
            f"sum(lines) FILTER (WHERE is_row AND id IS NULL AND loads_into != '{VISITS.name}')"
        ),
        "duplicate_keys": "count(id) FILTER (WHERE is_row AND lines > 1)",
    }
    file_counts = aggregate(id_counts, ["delivery_id", "loads_into"], count_exprs)
    # Pair each received file with all eight tables so that missing files are reported too.
    expected_tables = ", ".join(f"'{table.name}', '{table.key}'" for table in TABLES)
    return aggregate(
        file_counts.selectExpr(
            "*", f"stack({len(TABLES)}, {expected_tables}) AS (table_name, key_column)"
        ),
        ["delivery_id", "table_name", "key_column"],
        {
            "file_present": "bool_or(loads_into <=> table_name)",
            **{
                name: f"coalesce(sum({name}) FILTER (WHERE loads_into = table_name), 0)"
                for name in count_exprs
            },
        },
    )


def get_rejection_reasons(audit_results: DataFrame) -> DataFrame:
    """Return the rejection ``reasons`` for each audited delivery, or an empty array if it is valid."""
    error_exprs = [
        "IF(file_present, NULL, 'the file is missing or empty')",
        *(
            f"IF({column} > 0, concat({column}, ' {message}'), NULL)"
            for column, message in VALIDATION_ERRORS.items()
        ),
    ]
    reasons = ", ".join(
        f"concat(table_name, ': ', {error_expr})" for error_expr in error_exprs
    )
    return aggregate(
        audit_results,
        ["delivery_id"],
        {
            "reasons": f"array_sort(array_compact(flatten(collect_list(array({reasons})))))"
        },
    )


def check_primary_keys(spark: SparkSession, source: PathLike) -> DataFrame:
    """Check each delivery and table for a missing file, malformed lines and null or duplicate ids.

    Parquet does not enforce primary keys, so this check is what prevents joins from duplicating
    visits.
    """
    return audit_deliveries(open_deliveries(spark, source))


def conversion_losses(spark: SparkSession, source: PathLike) -> DataFrame:
    """Count blank, converted and lost values per delivery and non-string visit column.

    A lost value is a non-blank value that the load silently converted to null. A spike in losses
    is usually the first sign that an export format has changed.
    """
    columns = [name for name in VISITS.file_fields if VISITS.columns[name] != "string"]
    count_exprs = {"lines": "count(*)"}
    for column in columns:
        raw_value = field(VISITS, column)
        count_exprs[f"blank_{column}"] = f"sum(int({is_blank(raw_value)}))"
        count_exprs[f"converted_{column}"] = (
            f"count({convert_field(VISITS, column, raw_value)})"
        )
    lines = open_deliveries(spark, source).lines(VISITS).filter(is_table_row(VISITS))
    split_lines = lines.selectExpr("delivery_id", f"{SPLIT_FIELDS} AS fields")
    delivery_counts = aggregate(split_lines, ["delivery_id"], count_exprs)
    stack_args = ", ".join(
        f"'{column}', blank_{column}, converted_{column}" for column in columns
    )
    return delivery_counts.selectExpr(
        "delivery_id",
        "lines",
        f"stack({len(columns)}, {stack_args}) AS (column_name, blank_values, converted_values)",
    ).selectExpr(
        "delivery_id",
        "column_name",
        "blank_values",
        "converted_values",
        "lines - blank_values - converted_values AS lost_values",
    )


def refresh_changes(spark: SparkSession, source: PathLike) -> DataFrame:
    """Count visits kept, added and removed since the previous delivery, per delivery and month.

    This shows which published months a full refresh would restate. Visits have no key, so they are
    matched one-to-one on their cleaned values, including duplicates. A revised visit counts as one
    removal and one addition. All visits in the first delivery count as added.
    """
    lines = open_deliveries(spark, source).lines(VISITS)
    next_deliveries = materialize(
        lines.select("delivery_id")
        .distinct()
        .selectExpr(
            "*", "lead(delivery_id) OVER (ORDER BY delivery_id) AS next_delivery_id"
        ),
        "deliveries",
    )
    visits = lookup(
        clean_lines(lines, VISITS),
        next_deliveries,
        ["delivery_id"],
        row_id="line_no",
        counted=lines,
    )
    # Emit each visit twice: as a current row of its own delivery and as the baseline for the next.
    comparison_rows = visits.selectExpr(
        "stack(2, delivery_id, true, next_delivery_id, false) AS (delivery_id, is_current)",
        *VISITS.attributes,
    ).filter("delivery_id IS NOT NULL")
    visit_counts = aggregate(
        comparison_rows,
        ["delivery_id", *VISITS.attributes],
        {
            "copies_now": "count_if(is_current)",
            "copies_before": "count_if(NOT is_current)",
        },
    )
    return aggregate(
        visit_counts.withColumn("visit_month", F.expr(month_start("date_of_visit"))),
        ["delivery_id", "visit_month"],
        {
            "kept_visits": "sum(least(copies_now, copies_before))",
            "added_visits": "sum(greatest(copies_now - copies_before, 0))",
            "removed_visits": "sum(greatest(copies_before - copies_now, 0))",
        },
    )
