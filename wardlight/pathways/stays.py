"""Hospital stay analyses: length of stay, continuous spells and bed occupancy.

A stay is a visit of any service type with a discharge date on or after its admission date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.measures import HAS_PATIENT, IS_STAY
from wardlight.operators.frames import aggregate
from wardlight.operators.intervals import daily_coverage, merge_intervals
from wardlight.operators.quantiles import percentile
from wardlight.operators.star import aggregate_by_attributes, with_attributes
from wardlight.sources.folders import PathLike
from wardlight.sources.warehouse import Warehouse


def inpatient_spells(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Merge each patient's stays into continuous inpatient spells.

    Transfers and overlapping stays are merged so that time in hospital is neither split nor
    double-counted. An admission on the day after a discharge starts a new spell.
    """
    spells = merge_intervals(
        Warehouse(spark, warehouse_dir).visits.filter(f"{HAS_PATIENT} AND {IS_STAY}"),
        keys=["patient_id"],
        start="admitted_date",
        end="discharge_date",
        tallies={"stays": "count(*)", "total_billed": "sum(visit_cost)"},
    )
    return spells.selectExpr(
        "patient_id",
        "admitted_date AS spell_start",
        "discharge_date AS spell_end",
        "datediff(discharge_date, admitted_date) AS spell_days",
        "stays",
        "total_billed",
    )


def daily_bed_occupancy(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Count occupied beds and distinct patients per department and night."""
    warehouse = Warehouse(spark, warehouse_dir)
    stays = with_attributes(warehouse, warehouse.visits.filter(IS_STAY), "department")
    census = daily_coverage(
        stays, ["department"], "patient_id", "admitted_date", "discharge_date"
    )
    return census.toDF("department", "night", "occupied_beds", "patients")


def stay_percentiles(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Compute exact median, p90 and maximum length of stay, and days beyond p90, per diagnosis.

    Stays are pre-aggregated into a histogram with at most one row per diagnosis and stay length.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    histogram = aggregate_by_attributes(
        warehouse,
        warehouse.visits.filter(IS_STAY),
        by=["diagnosis", "stay_days"],
        tallies={"stays": "count(*)"},
    )
    diagnosis_window = Window.partitionBy("diagnosis")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("stays").over(diagnosis_window.orderBy("stay_days")),
            "group_size": F.sum("stays").over(diagnosis_window),
        }
    )
    with_p90 = cumulative.withColumn(
        "p90", F.expr(percentile("stay_days", 90)).over(diagnosis_window)
    )
    return aggregate(
        with_p90,
        ["diagnosis"],
        {
            "stays": "sum(stays)",
            "median_days": percentile("stay_days", 50),
            "p90_days": "min(p90)",
            "max_days": "max(stay_days)",
            "excess_days": "sum(greatest(stay_days - p90, 0) * stays)",
        },
    )
