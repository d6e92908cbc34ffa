"""Data quality checks for constraints that the warehouse assumes but does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.measures import DERIVED_COLUMNS, HAS_VALID_SCORE, IS_COSTED
from wardlight.operators.frames import aggregate, union_all
from wardlight.operators.ordered import accumulate, position, running_min
from wardlight.operators.quantiles import exact_percentiles
from wardlight.operators.skew import key_hash, lookup
from wardlight.plans.profiles import CATEGORIES, count_category_values
from wardlight.schema import (
    CITIES,
    DIMENSIONS,
    PROVIDERS,
    VISITS,
    Table,
    get_referencing_table,
)
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize
from wardlight.sources.warehouse import Warehouse

ALLOWED_CODES = {
    "service_type": ("Outpatient", "Inpatient", "Emergency"),
    "emergency_visit": ("Yes", "No"),
    "payment_status": ("Paid", "Pending"),
}
# Maps each rule name to its violation predicate. A null result is not a violation.
VISIT_RULES = {
    "score_range": f"NOT {HAS_VALID_SCORE}",
    **{column: f"{column} NOT IN {codes}" for column, codes in ALLOWED_CODES.items()},
    "stay_not_inpatient": (
        "coalesce(admitted_date, discharge_date) IS NOT NULL AND NOT service_type <=> 'Inpatient'"
    ),
    "room_without_admission": "room_type IS NOT NULL AND admitted_date IS NULL",
    "discharge_before_admission": "discharge_date < admitted_date",
}

# All string columns that queries use as grouping keys or in filters.
GROUPED_TEXT = {
    **CATEGORIES,
    **dict.fromkeys(["emergency_visit", "payment_status", "room_type"], VISITS),
    **dict.fromkeys(["city", "region"], CITIES),
    "provider_name": PROVIDERS,
}


def spelling_variants(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Find values that differ from the most frequent spelling only in case or surrounding spaces.

    String comparison is exact, so each variant forms a separate group in the results or fails to
    match a filter. Variants also explain discrepancies with a case-insensitive database.
    """
    value_counts = count_category_values(Warehouse(spark, warehouse_dir), GROUPED_TEXT)
    frequency_window = Window.partitionBy(
        "attribute", F.expr("lower(trim(member))")
    ).orderBy(F.desc("row_count"), "member")
    with_mode = value_counts.withColumn(
        "usual_member", F.first("member").over(frequency_window)
    )
    return with_mode.filter("member != usual_member")


def check_visit_rules(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return one row per visit and violated rule in ``VISIT_RULES``."""
    visits = Warehouse(spark, warehouse_dir).visits
    has_violation = " OR ".join(f"({condition})" for condition in VISIT_RULES.values())
    violations = ", ".join(
        f"IF({expr}, '{name}', NULL)" for name, expr in VISIT_RULES.items()
    )
    return (
        visits.filter(has_violation)
        .selectExpr("visit_id", f"explode(array({violations})) AS rule_name")
        .filter("rule_name IS NOT NULL")
    )


def check_references(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Count null and orphaned references for each foreign key in the star schema."""
    warehouse = Warehouse(spark, warehouse_dir)
    return union_all(
        _check_foreign_key(warehouse, dimension) for dimension in DIMENSIONS
    )


def _check_foreign_key(warehouse: Warehouse, dimension: Table) -> DataFrame:
    source = get_referencing_table(dimension)
    key = dimension.key
    key_counts = aggregate(warehouse.table(source), [key], {"uses": "count(*)"})
    dimension_keys = warehouse.table(dimension).selectExpr(key, "true AS is_member")
    is_orphan = f"{key} IS NOT NULL AND is_member IS NULL"
    return key_counts.join(dimension_keys, key, "left").selectExpr(
        f"'{source.name}' AS table_name",
        f"'{key}' AS column_name",
        "coalesce(sum(uses), 0) AS row_count",
        f"coalesce(sum(uses) FILTER (WHERE {key} IS NULL), 0) AS null_refs",
        f"coalesce(sum(uses) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_ids",
    )


def repeated_visits(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Find visits that duplicate an earlier one in all columns but the id and may be double-billed.

    Each row includes the original visit's id and a ``copy_no``, which is 2 for the first duplicate.
    """
    visits = Warehouse(spark, warehouse_dir).table(VISITS)
    # Sorting by a hash first avoids nearly all twenty-column comparisons. The columns stay in the
    # key, so a hash collision cannot produce a false duplicate.
    numbered = accumulate(
        visits.withColumn("fingerprint", F.expr(key_hash(VISITS.attributes))),
        keys=["fingerprint", *VISITS.attributes],
        order=["visit_id"],
        outputs={"first_visit_id": running_min("visit_id"), "copy_no": position()},
    )
    return numbered.filter("copy_no > 1").selectExpr(
        "visit_id",
        "first_visit_id",
        "copy_no",
        "patient_id",
        "date_of_visit",
        f"{DERIVED_COLUMNS['visit_cost']} AS visit_cost",
    )


def unusual_visit_costs(
    spark: SparkSession, warehouse_dir: PathLike, iqr_multiplier: int = 3
) -> DataFrame:
    """Find visit cost outliers within each diagnosis and service type.

    A cost is flagged if it lies more than ``iqr_multiplier`` interquartile ranges beyond its
    group's exact quartiles. This catches typos and billing reversals while staying robust to them.
    """
    keys = ["diagnosis_id", "service_type"]
    visits = Warehouse(spark, warehouse_dir).visits.filter(IS_COSTED)
    costs = visits.select("visit_id", *keys, "visit_cost")
    quartiles = exact_percentiles(
        costs, keys, "visit_cost", {"q1_cost": 25, "q3_cost": 75}
    )
    with_quartiles = lookup(
        costs,
        materialize(quartiles, "quartiles"),
        keys,
        row_id="visit_id",
        match_nulls=True,
    )
    margin = f"{iqr_multiplier} * (q3_cost - q1_cost)"
    return with_quartiles.filter(
        f"visit_cost NOT BETWEEN q1_cost - {margin} AND q3_cost + {margin}"
    )
