"""Full refresh: validate the deliveries, then atomically replace all eight tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlight.concurrency import run_concurrently
from wardlight.functions.measures import DERIVED_COLUMNS
from wardlight.ingest.cleaning import clean_lines, parse_lines
from wardlight.ingest.validation import audit_deliveries, get_rejection_reasons
from wardlight.operators.frames import empty_frame, union_all
from wardlight.plans.profiles import load_row_counts
from wardlight.plans.reports import (
    BILLING_COLUMNS,
    DEPARTMENT_REPORT,
    define_report_views,
    sort_report,
)
from wardlight.schema import DIMENSIONS, SCHEMA_NAME, TABLES, VISITS
from wardlight.sources.catalog import (
    define_table_views,
    quote_identifier,
    repoint_views,
)
from wardlight.sources.deliveries import Deliveries, open_deliveries
from wardlight.sources.folders import Location, PathLike
from wardlight.sources.scratch import materialize
from wardlight.sources.targets import open_target
from wardlight.sources.versions import VersionedFolder
from wardlight.sources.warehouse import DELIVERY_MARKER, LOAD_JOB, Warehouse

log = logging.getLogger(__name__)

SNAPSHOT_METRICS_SCHEMA = (
    "delivery_id bigint, table_name string, held_delivery_id bigint, row_count bigint, "
    "total_billed bigint"
)


@dataclass(frozen=True)
class LoadReport:
    """Result of a full refresh. ``loaded_delivery`` is ``None`` if no delivery was loaded."""

    loaded_delivery: int | None
    refused: dict[int, list[str]]
    row_counts: dict[str, int]

    @property
    def is_current(self) -> bool:
        """Whether the latest delivery was loaded."""
        loaded_id = self.loaded_delivery
        return loaded_id is not None and all(
            rejected_id < loaded_id for rejected_id in self.refused
        )


def typed_tables(deliveries: Deliveries, delivery_id: int) -> dict[str, DataFrame]:
    """Parse one delivery into the eight warehouse tables, keyed by table name."""
    visit_lines = deliveries.numbered_visit_lines(delivery_id)
    tables = {VISITS.name: parse_lines(visit_lines, VISITS, keep=["visit_id"])}
    for table in DIMENSIONS:
        lines = deliveries.lines(table).filter(f"delivery_id = {delivery_id}")
        tables[table.name] = clean_lines(lines, table, keep=())
    return tables


def load_warehouse(
    spark: SparkSession,
    source: PathLike,
    target: PathLike,
    after: int | None = None,
    database: str | None = None,
) -> LoadReport:
    """Overwrite the warehouse at ``target`` with the latest valid delivery in ``source``.

    A delivery is valid if it has all eight files, every line has the expected field count and
    every dimension row has a unique, non-null id. Each valid delivery is a full snapshot, so only
    the latest is written. If there is none, the warehouse is left unchanged, or created empty if
    missing. Lines are parsed directly into typed tables without staging on disk. Rolling back to
    an older delivery is allowed but logs a warning.

    Warehouse views are repointed after every load. If ``database`` is set, the tables are
    registered there. Pass the last processed delivery id as ``after`` to skip revalidating older
    deliveries.
    """
    deliveries = open_deliveries(spark, source, after)
    root = open_target(spark, target, LOAD_JOB)
    results = _validate_deliveries(deliveries)
    rejected = {
        delivery_id: reasons for delivery_id, reasons in results.items() if reasons
    }
    loaded_id = max(results.keys() - rejected.keys(), default=None)
    if loaded_id is not None:
        _overwrite_warehouse(root, deliveries, loaded_id)
    elif not Warehouse(spark, root).exists():
        empty_tables = {table.name: empty_frame(spark, table.ddl) for table in TABLES}
        VersionedFolder(spark, root).publish(empty_tables)

    warehouse = Warehouse(spark, root)
    if database is not None:
        define_table_views(warehouse, database)
    repoint_views(warehouse)
    row_counts = dict(load_row_counts(spark, warehouse).collect())
    log.info("Rows in the warehouse: %s", row_counts)
    return LoadReport(loaded_id, rejected, row_counts)


def _validate_deliveries(deliveries: Deliveries) -> dict[int, list[str]]:
    """Map each delivery id, in ascending order, to its rejection reasons (empty if valid)."""
    results = dict(
        sorted(get_rejection_reasons(audit_deliveries(deliveries)).collect())
    )
    for delivery_id, reasons in results.items():
        if reasons:
            log.warning("Refused delivery %d: %s", delivery_id, "; ".join(reasons))
    return results


def _overwrite_warehouse(
    root: Location, deliveries: Deliveries, delivery_id: int
) -> None:
    loaded_id = Warehouse(root.spark, root).held_delivery()
    if loaded_id is not None and delivery_id < loaded_id:
        log.warning(
            "Delivery %d replaces the later delivery %d", delivery_id, loaded_id
        )
    tables = typed_tables(deliveries, delivery_id)
    marker = f"{DELIVERY_MARKER}{delivery_id}"
    VersionedFolder(root.spark, root).publish(tables, markers=[marker])
    log.info("Loaded delivery %d", delivery_id)


def build_warehouse(
    spark: SparkSession,
    source: PathLike,
    target: PathLike | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a full refresh and return the resulting visits table."""
    target = open_target(spark, target, LOAD_JOB)
    load_warehouse(spark, source, target, database=database)
    return Warehouse(spark, target).table(VISITS)


def refresh_and_report(
    spark: SparkSession,
    source: PathLike,
    target: PathLike | None = None,
    as_of: date | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a full refresh, define the report views and return the department scorecard.

    If a delivery is rejected, the views show the previous state of the warehouse.
    """
    target = open_target(spark, target, LOAD_JOB)
    load_warehouse(spark, source, target)
    views = define_report_views(Warehouse(spark, target), as_of, database)
    return sort_report(DEPARTMENT_REPORT, spark.table(views[DEPARTMENT_REPORT]))


def publish_warehouse(
    spark: SparkSession,
    source: PathLike,
    target: PathLike | None = None,
    database: str = SCHEMA_NAME,
) -> DataFrame:
    """Process deliveries in order and capture metrics from the views in ``database`` after each.

    The eight tables and three reports are registered as views after the first valid load and
    repointed after each later one. Each output row holds one view's row count and total billed.
    Without a ``target``, the views point to temporary data that lasts until the application exits.
    """
    deliveries = open_deliveries(spark, source)
    root = open_target(spark, target, LOAD_JOB)
    metric_dfs = [empty_frame(spark, SNAPSHOT_METRICS_SCHEMA)]
    loaded_id = None
    for delivery_id, reasons in _validate_deliveries(deliveries).items():
        if not reasons:
            _overwrite_warehouse(root, deliveries, delivery_id)
            repoint_views(Warehouse(spark, root))
            if loaded_id is None:
                define_report_views(Warehouse(spark, root), database=database)
            loaded_id = delivery_id
        if loaded_id is not None:
            metric_dfs.append(
                materialize(
                    _compute_snapshot_metrics(spark, database, delivery_id, loaded_id),
                    "reading",
                )
            )
    return union_all(metric_dfs)


def _compute_snapshot_metrics(
    spark: SparkSession, database: str, offered: int, held: int
) -> DataFrame:
    billing_exprs = {
        VISITS.name: DERIVED_COLUMNS["visit_cost"],
        **{table.name: "bigint(NULL)" for table in DIMENSIONS},
        **BILLING_COLUMNS,
    }

    def compute_view_metrics(name: str) -> DataFrame:
        return spark.table(f"{quote_identifier(database)}.{name}").selectExpr(
            f"{offered}L AS delivery_id",
            f"'{name}' AS table_name",
            f"{held}L AS held_delivery_id",
            "count(*) AS row_count",
            f"sum({billing_exprs[name]}) AS total_billed",
        )

    return union_all(run_concurrently(spark, compute_view_metrics, billing_exprs))
