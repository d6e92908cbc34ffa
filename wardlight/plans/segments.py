"""Segmentation of visits and patients into fixed bands. Null values get the catch-all label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.bands import AGE_GROUPS, VALUE_TIERS
from wardlight.functions.measures import BASE_AGGREGATES, measure_expressions
from wardlight.operators.frames import aggregate, sum_aggregates
from wardlight.operators.star import aggregate_all_visits, aggregate_by_attributes
from wardlight.sources.folders import PathLike
from wardlight.sources.warehouse import Warehouse


def visit_cost_bands(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Count visits per billed cost band. Visits with a null cost fall into the last band."""
    bands = aggregate_all_visits(Warehouse(spark, warehouse_dir), ["cost_band"])
    return bands.selectExpr("cost_band", "total_visits AS visit_count").orderBy(
        "cost_band"
    )


def patient_value_segments(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return patient count and total spend per lifetime spend tier, sorted by spend descending.

    Unlike the patient report, this includes visits with a null date, so a patient's tier can
    differ between the two.
    """
    patients = aggregate_all_visits(Warehouse(spark, warehouse_dir), ["patient_id"])
    tiered = patients.withColumn(
        "patient_segment", F.expr(VALUE_TIERS.label("total_billed"))
    )
    segments = aggregate(
        tiered,
        ["patient_segment"],
        {"patient_count": "count(*)", "segment_spend": "sum(total_billed)"},
    )
    return segments.orderBy(F.desc("segment_spend"))


def age_group_summary(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit count, mean cost and satisfaction by patient age group. Null ages map to 60+."""
    warehouse = Warehouse(spark, warehouse_dir)
    totals_by_age = aggregate_by_attributes(warehouse, warehouse.visits, ["age"])
    banded = totals_by_age.withColumn("age_group", F.expr(AGE_GROUPS.label("age")))
    groups = aggregate(banded, ["age_group"], sum_aggregates(BASE_AGGREGATES))
    columns = measure_expressions(
        "age_group", "total_visits", "avg_visit_cost", "avg_satisfaction"
    )
    return groups.selectExpr(*columns).orderBy("age_group")
