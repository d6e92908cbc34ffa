"""Incremental load: upsert overlapping or partial deliveries into the existing warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.ingest.cleaning import clean_lines
from wardlight.ingest.merge import (
    HISTORY_SCHEMA,
    REJECTED_TABLE,
    apply_delivery,
    append_rejects,
    find_invalid_lines,
    upserted_columns,
)
from wardlight.operators.frames import union_all
from wardlight.operators.ordered import accumulate, position
from wardlight.schema import DIMENSIONS, TABLES, VISITS, Table, get_referencing_table
from wardlight.sources.catalog import repoint_views
from wardlight.sources.deliveries import Deliveries, open_deliveries
from wardlight.sources.folders import Location, PathLike
from wardlight.sources.scratch import materialize, release
from wardlight.sources.targets import open_target
from wardlight.sources.versions import VersionedFolder
from wardlight.sources.warehouse import DELIVERY_MARKER, UPDATE_JOB, Warehouse

log = logging.getLogger(__name__)

# This key is not unique, so visits are matched on it plus their occurrence number (``copy_no``).
VISIT_NATURAL_KEY = [
    "date_of_visit",
    *(table.key for table in DIMENSIONS if get_referencing_table(table) is VISITS),
]


def update_warehouse(
    spark: SparkSession, source: PathLike, target: PathLike | None = None
) -> DataFrame:
    """Upsert each new delivery, valid or not, into ``target`` and return the visits table.

    Matched visits keep their ``visit_id`` and take the incoming values. New visits get the next ids
    in file order, and existing visits missing from a delivery are retained. Dimensions are upserted
    as in ``merge_patients``. Invalid lines are rejected; see ``rejected_lines``. Each delivery
    commits all eight tables atomically, so an interrupted run resumes after the last commit.
    """
    root = open_target(spark, target, UPDATE_JOB)
    versions = VersionedFolder(spark, root)
    deliveries = open_deliveries(spark, source, after=versions.latest_number())
    delivery_ids_df = deliveries.lines().select("delivery_id").distinct()
    pending_ids = sorted(row.delivery_id for row in delivery_ids_df.collect())
    if pending_ids:
        invalid_df = union_all(
            find_invalid_lines(deliveries.lines(table), table).withColumn(
                "file_name", F.lit(table.file_name)
            )
            for table in TABLES
        )
        append_rejects(
            invalid_df, VersionedFolder(spark, root / REJECTED_TABLE), pending_ids[-1]
        )
    for delivery_id in pending_ids:
        _apply_delivery(versions, deliveries, delivery_id)
        repoint_views(Warehouse(spark, root))
        versions.discard_own()
        log.info("Applied delivery %d", delivery_id)
    return _read_current_table(versions, VISITS).drop("copy_no")


def rejected_lines(spark: SparkSession, target: PathLike) -> DataFrame:
    """Return all lines rejected by updates to ``target``, with file name and rejection reason."""
    rejects = VersionedFolder(spark, Location(spark, target) / REJECTED_TABLE)
    return spark.read.parquet(
        *[version.path(REJECTED_TABLE) for version in rejects.in_force()]
    )


def _read_current_table(versions: VersionedFolder, table: Table) -> DataFrame:
    copy_no_ddl = ", copy_no bigint" if table is VISITS else ""
    return versions.current_rows(
        table.name, f"{table.ddl}, {HISTORY_SCHEMA}{copy_no_ddl}"
    )


def _apply_delivery(
    versions: VersionedFolder, deliveries: Deliveries, delivery_id: int
) -> None:
    stored = _read_current_table(versions, VISITS)
    delivered = clean_lines(
        deliveries.lines(VISITS).filter(f"delivery_id = {delivery_id}"), VISITS
    )
    joined_df = materialize(_match_visits(stored, delivered), "matched-visits")
    inserts_df = accumulate(
        joined_df.filter("visit_id IS NULL"),
        ["visit_id"],
        ["line_no"],
        {"place": position()},
    ).withColumn("visit_id", F.col("place") + stored.count())
    visits_df = joined_df.filter("visit_id IS NOT NULL").unionByName(
        inserts_df.drop("place")
    )
    tables = {
        VISITS.name: visits_df.selectExpr(
            *upserted_columns(VISITS, delivery_id), "copy_no"
        )
    }
    for table in DIMENSIONS:
        lines = deliveries.lines(table)
        tables[table.name] = apply_delivery(
            _read_current_table(versions, table), lines, delivery_id, table
        )
    versions.publish(tables, delivery_id, markers=[f"{DELIVERY_MARKER}{delivery_id}"])
    release(joined_df)


def _match_visits(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Full outer join ``stored`` and ``delivered`` visits. ``copy_no`` makes join keys unique."""
    key_expr = f"struct({', '.join(VISIT_NATURAL_KEY)}) AS identity"
    numbered_df = accumulate(
        delivered, VISIT_NATURAL_KEY, ["line_no"], {"copy_no": position()}
    )
    updates_df = numbered_df.selectExpr(
        key_expr,
        "copy_no",
        "line_no",
        f"struct({', '.join(VISITS.attributes)}) AS delivered",
    )
    return stored.selectExpr("*", key_expr).join(
        updates_df, ["identity", "copy_no"], "full"
    )
