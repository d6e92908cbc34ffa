"""Incrementally upsert the patient dimension between full refreshes."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.conversions import to_number
from wardlight.functions.lines import FIRST_FIELD, IS_DATA_LINE, is_table_row
from wardlight.ingest.cleaning import clean_lines
from wardlight.operators.frames import aggregate
from wardlight.schema import PATIENTS, Table
from wardlight.sources.deliveries import open_deliveries
from wardlight.sources.folders import Location, PathLike
from wardlight.sources.targets import open_target
from wardlight.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

HISTORY_SCHEMA = "first_delivery_id bigint, last_delivery_id bigint, revisions bigint"
MERGED_SCHEMA = f"{PATIENTS.ddl}, {HISTORY_SCHEMA}"
REJECTED_TABLE = "rejected_lines"
REJECTED_SCHEMA = "delivery_id bigint, line_no bigint, line_text string, reason string"


def _attributes_struct(table: Table) -> str:
    return f"struct({', '.join(table.attributes)})"


def _get_latest_attributes(
    lines: DataFrame, keys: Sequence[str], table: Table = PATIENTS
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last line's attributes as the ``delivered`` struct."""
    valid_df = clean_lines(lines, table).filter(f"{table.key} IS NOT NULL")
    return aggregate(
        valid_df, keys, {"delivered": f"max_by({_attributes_struct(table)}, line_no)"}
    )


def apply_delivery(
    stored: DataFrame, lines: DataFrame, delivery_id: int, table: Table = PATIENTS
) -> DataFrame:
    """Upsert one delivery into the ``stored`` dimension rows and return the result."""
    updates_df = _get_latest_attributes(
        lines.filter(f"delivery_id = {delivery_id}"), [table.key], table
    )
    joined_df = stored.join(updates_df, table.key, "full")
    return joined_df.selectExpr(*upserted_columns(table, delivery_id))


def upserted_columns(table: Table, delivery_id: int) -> list[str]:
    """Build the select list that merges a row's existing values with the ``delivered`` struct."""
    is_changed = (
        f"delivered IS NOT NULL AND NOT delivered <=> {_attributes_struct(table)}"
    )
    return [
        table.key,
        *(
            f"IF(delivered IS NULL, {column}, delivered.{column}) AS {column}"
            for column in table.attributes
        ),
        f"coalesce(first_delivery_id, {delivery_id}) AS first_delivery_id",
        f"IF(delivered IS NULL, last_delivery_id, {delivery_id}) AS last_delivery_id",
        f"coalesce(revisions + IF({is_changed}, 1, 0), 0) AS revisions",
    ]


def find_invalid_lines(lines: DataFrame, table: Table = PATIENTS) -> DataFrame:
    """Return the data lines that cannot be merged, each with its rejection reason."""
    reason = f"""CASE
        WHEN NOT {is_table_row(table)} THEN 'wrong number of fields'
        WHEN {table.key not in table.file_fields} THEN NULL
        WHEN {to_number(FIRST_FIELD, "bigint")} IS NULL THEN 'unreadable id'
    END"""
    return (
        lines.filter(IS_DATA_LINE)
        .selectExpr("delivery_id", "line_no", "line_text", f"{reason} AS reason")
        .filter("reason IS NOT NULL")
    )


def merge_patients(
    spark: SparkSession, source: PathLike, target: PathLike | None = None
) -> DataFrame:
    """Upsert the patients of each new delivery into the table at ``target`` and return the table.

    New ids are inserted, matched ids have all attributes overwritten, and other rows are unchanged.
    ``revisions`` counts the deliveries that changed a patient. Each delivery is committed with its
    id as the version number, so an interrupted run resumes after the last committed delivery.
    """
    root = open_target(spark, target, "patient-merge")
    table = VersionedFolder(spark, root)
    lines = open_deliveries(spark, source, after=table.latest_number()).lines(PATIENTS)
    pending_ids = sorted(
        row.delivery_id for row in lines.select("delivery_id").distinct().collect()
    )
    if pending_ids:
        append_rejects(
            find_invalid_lines(lines),
            VersionedFolder(spark, root / REJECTED_TABLE),
            pending_ids[-1],
        )
    else:
        log.warning(
            "No delivery of patients is newer than those merged into %s", root.path
        )

    for delivery_id in pending_ids:
        stored = table.current_rows(PATIENTS.name, MERGED_SCHEMA)
        merged_df = apply_delivery(stored, lines, delivery_id)
        table.publish({PATIENTS.name: merged_df}, delivery_id)
        table.discard_own()
        log.info("Merged the patients of delivery %d", delivery_id)
    return table.current_rows(PATIENTS.name, MERGED_SCHEMA)


def append_rejects(
    invalid_df: DataFrame, rejects: VersionedFolder, last_delivery_id: int
) -> None:
    """Append invalid lines to the rejects table, skipping any an interrupted run already wrote."""
    committed_id = rejects.latest_number()
    if committed_id is None or committed_id < last_delivery_id:
        new_df = (
            invalid_df
            if committed_id is None
            else invalid_df.filter(f"delivery_id > {committed_id}")
        )
        rejects.publish({REJECTED_TABLE: new_df}, last_delivery_id, increment=True)


def rejected_patient_lines(spark: SparkSession, target: PathLike) -> DataFrame:
    """Return all lines rejected by patient merges into ``target``."""
    rejects = VersionedFolder(spark, Location(spark, target) / REJECTED_TABLE)
    paths = [version.path(REJECTED_TABLE) for version in rejects.in_force()]
    return spark.read.schema(REJECTED_SCHEMA).parquet(*paths)


def patient_record_history(spark: SparkSession, source: PathLike) -> DataFrame:
    """Build the SCD Type 2 history of each patient record, with validity ranges by delivery id.

    The warehouse keeps no history, so use this to trace the data behind an earlier report. Each
    version is valid from ``from_delivery_id`` (inclusive) to ``until_delivery_id`` (exclusive),
    which is null for the current version.
    """
    lines = open_deliveries(spark, source).lines(PATIENTS)
    patient_window = Window.partitionBy("patient_id").orderBy("delivery_id")
    changes_df = (
        _get_latest_attributes(lines, ["patient_id", "delivery_id"])
        .withColumn("before", F.lag("delivered").over(patient_window))
        .filter("NOT delivered <=> before")
    )
    return changes_df.select(
        "patient_id",
        F.row_number().over(patient_window).alias("version_no"),
        "delivered.*",
        F.col("delivery_id").alias("from_delivery_id"),
        F.lead("delivery_id").over(patient_window).alias("until_delivery_id"),
    )
