"""Data marts for dashboards: a denormalised visit table and a cube of subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.measures import (
    BASE_AGGREGATES,
    HAS_PATIENT,
    measure_expressions,
    alias_expressions,
)
from wardlight.operators.frames import repartition_by_size, sum_aggregates
from wardlight.operators.skew import lookup
from wardlight.operators.star import (
    aggregate_visits,
    aggregate_by_attributes,
    with_attributes,
)
from wardlight.schema import CITIES, PATIENTS
from wardlight.sources.folders import PathLike
from wardlight.sources.targets import open_target
from wardlight.sources.versions import VersionedFolder
from wardlight.sources.warehouse import Warehouse

DETAIL_TABLE = "visit_detail"
DETAIL_COLUMNS = [
    "visit_id",
    "date_of_visit",
    "patient_id",
    "gender",
    "age",
    "race",
    "city",
    "region",
    "provider_id",
    "provider_name",
    "department",
    "diagnosis",
    "procedure_name",
    "insurance_provider",
    "service_type",
    "emergency_visit",
    "payment_status",
    "satisfaction_score",
    "visit_cost",
    "stay_days",
]

CUBE_DIMENSIONS = ["visit_year", "region", "department", "service_type"]
# Dimensions that can vary between a patient's visits. Region is fixed per patient, so distinct
# patient counts are additive across regions.
_VISIT_DIMENSIONS = ["visit_year", "department", "service_type"]
# Every subset of those dimensions is a prefix of one of these sort orders.
_SORT_ORDERS = [
    _VISIT_DIMENSIONS,
    ["department", "service_type"],
    ["service_type", "visit_year"],
]
# Target partition size in visits, limited because a task holds its aggregates once per sort order.
VISITS_PER_TASK = 400_000


def visit_detail(warehouse: Warehouse) -> DataFrame:
    """Return one denormalised row per visit. Null or unmatched keys yield null attributes."""
    return with_attributes(warehouse, warehouse.visits, *DETAIL_COLUMNS).select(
        *DETAIL_COLUMNS
    )


def visit_detail_mart(
    spark: SparkSession, warehouse_dir: PathLike, target: PathLike | None = None
) -> DataFrame:
    """Publish ``visit_detail`` to ``target``, replacing any previous version, and read it back."""
    df = visit_detail(Warehouse(spark, warehouse_dir))
    mart = VersionedFolder(spark, open_target(spark, target, "detail-mart"))
    return mart.publish({DETAIL_TABLE: df}).read(DETAIL_TABLE, df.schema)


def billing_cube(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Build a cube of visit counts, exact distinct patient counts, billing and satisfaction.

    Includes all sixteen grouping sets of year, region, department and service type. ``rolled_up`` is
    a bitmask of rolled-up dimensions: 8 for year, 4 for region, 2 for department, 1 for service type.

    A naive cube would shuffle every row sixteen times to count distinct patients. Instead, aggregates
    are repartitioned by patient once, and each patient's first row in each cube cell is flagged.
    The flags are additive, so the cube is built from a small pre-aggregated table. The partition
    count for flagging scales with the visit count, which keeps per-task memory bounded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    visits = with_attributes(warehouse, warehouse.visits, "department")
    patient_locations = lookup(
        warehouse.table(PATIENTS), warehouse.table(CITIES), ["city_id"], "patient_id"
    )
    patient_totals = aggregate_visits(visits, "patient_id", *_VISIT_DIMENSIONS)
    repartitioned = repartition_by_size(
        patient_totals, ["patient_id"], warehouse.visits.count(), VISITS_PER_TASK
    )
    with_region = repartitioned.join(
        patient_locations.select("patient_id", "region"), "patient_id", "left"
    )

    flag_exprs = _first_in_cell_exprs()
    flagged = with_region.selectExpr(
        "*",
        *(f"{expr} AS first_{grouping_id}" for grouping_id, expr in flag_exprs.items()),
    )
    patient_count_exprs = {
        f"patients_{grouping_id}": f"count_if({HAS_PATIENT} AND first_{grouping_id})"
        for grouping_id in flag_exprs
    }
    aggregates = sum_aggregates(BASE_AGGREGATES) | patient_count_exprs
    subtotal_exprs = alias_expressions(
        sum_aggregates(aggregates) | {"rolled_up": "int(grouping_id())"}
    )
    pre_aggregated = aggregate_by_attributes(
        warehouse, flagged, CUBE_DIMENSIONS, aggregates
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(*map(F.expr, subtotal_exprs))

    when_clauses = " ".join(
        f"WHEN {grouping_id} THEN patients_{grouping_id}" for grouping_id in flag_exprs
    )
    return cube.selectExpr(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "total_visits",
        f"CASE rolled_up | {_grouping_id(_VISIT_DIMENSIONS)} {when_clauses} END AS unique_patients",
        *measure_expressions("total_billed", "avg_satisfaction"),
    )


def _grouping_id(grouping_set: Sequence[str]) -> int:
    """Return the ``rolled_up`` bitmask for the given grouping set."""
    return sum(
        2**bit
        for bit, dimension in enumerate(reversed(CUBE_DIMENSIONS))
        if dimension not in grouping_set
    )


def _first_in_cell_exprs() -> dict[int, str]:
    """Map each grouping ID without region to SQL that flags a patient's first row in a cube cell."""
    flag_exprs = {}
    for sort_order in _SORT_ORDERS:
        window = f"OVER (PARTITION BY patient_id ORDER BY {', '.join(sort_order)})"
        conditions = [f"row_number() {window} = 1"]
        flag_exprs.setdefault(_grouping_id([]), conditions[0])
        for prefix_length, dimension in enumerate(sort_order, 1):
            conditions.append(f"NOT {dimension} <=> lag({dimension}) {window}")
            flag_exprs[_grouping_id(sort_order[:prefix_length])] = (
                f"({' OR '.join(conditions)})"
            )
    return flag_exprs
