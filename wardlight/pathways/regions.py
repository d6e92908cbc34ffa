"""Regional health analyses: diagnosis surge detection and age-standardised admission rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.bands import AGE_GROUPS
from wardlight.functions.measures import HAS_PATIENT, IS_ADMITTED, IS_DATED
from wardlight.operators.frames import aggregate
from wardlight.operators.skew import left_join
from wardlight.operators.star import aggregate_by_attributes, with_attributes
from wardlight.schema import PATIENTS
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize
from wardlight.sources.warehouse import Warehouse


def diagnosis_surges(
    spark: SparkSession,
    warehouse_dir: PathLike,
    baseline_weeks: int = 8,
    deviations: int = 3,
    min_patients: int = 5,
) -> DataFrame:
    """Detect spikes in weekly patient counts by region and diagnosis.

    Weeks start on Monday. A week is flagged if its distinct patient count exceeds the mean of the
    preceding ``baseline_weeks`` by more than ``deviations`` population standard deviations. Weeks
    without visits count as 0. The earliest weeks on record lack a full baseline and are skipped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    series_keys = ["region", "diagnosis_id"]
    visits = warehouse.visits.filter(
        f"{IS_DATED} AND {HAS_PATIENT} AND diagnosis_id IS NOT NULL"
    )
    regional_visits = with_attributes(warehouse, visits, "region").selectExpr(
        *series_keys,
        "patient_id",
        "date_of_visit - weekday(date_of_visit) AS week_start",
    )
    weekly_counts = materialize(
        aggregate(
            regional_visits,
            [*series_keys, "week_start"],
            {"patients": "count(DISTINCT patient_id)"},
        ),
        "weeks",
    )
    baseline_window = f"""OVER (
        PARTITION BY {", ".join(series_keys)} ORDER BY unix_date(week_start)
        RANGE BETWEEN {7 * baseline_weeks} PRECEDING AND 7 PRECEDING
    )"""
    first_eligible_week = F.date_add(
        weekly_counts.selectExpr("min(week_start)").scalar(), 7 * baseline_weeks
    )
    # Scale by the number of weeks and square both sides to keep the comparison in whole numbers,
    # which avoids floating-point error at the threshold.
    return (
        weekly_counts.selectExpr("*", "CAST(patients AS DECIMAL(12)) AS n")
        .selectExpr(
            "*",
            f"nvl(sum(n) {baseline_window}, 0) AS total",
            f"nvl(sum(n * n) {baseline_window}, 0) AS squares",
        )
        .selectExpr(
            "*",
            f"{baseline_weeks} * n - total AS excess",
            f"{baseline_weeks} * squares - total * total AS spread",
        )
        .filter(F.col("week_start") >= first_eligible_week)
        .filter(
            f"patients >= {min_patients} AND excess * abs(excess) > {deviations**2} * spread"
        )
        .selectExpr(
            *series_keys,
            "week_start",
            "patients",
            f"double(total) / {baseline_weeks} AS baseline_mean",
            f"sqrt(spread) / {baseline_weeks} AS baseline_sd",
        )
    )


def standardised_admission_rates(
    spark: SparkSession, warehouse_dir: PathLike
) -> DataFrame:
    """Compute crude and age-standardised yearly admissions per 1,000 patients for each region.

    The standard population is all registered patients with a known age. The standardised rate
    weights a region's age-specific rates by that population's age distribution. Age groups with
    no patients in the region are skipped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    stratum_keys = ["region", "age_group"]

    def count_by_stratum(df: DataFrame, count_column: str, *keys: str) -> DataFrame:
        age_counts = aggregate_by_attributes(
            warehouse, df, ["region", "age", *keys], {count_column: "count(*)"}
        )
        known_age_counts = age_counts.filter("age IS NOT NULL")
        with_age_group = known_age_counts.withColumn(
            "age_group", F.expr(AGE_GROUPS.label("age"))
        )
        return aggregate(
            with_age_group,
            [*stratum_keys, *keys],
            {count_column: f"sum({count_column})"},
        )

    admitted_visits = warehouse.visits.filter(IS_ADMITTED).selectExpr(
        "patient_id", "year(admitted_date) AS admission_year"
    )
    admissions = materialize(
        count_by_stratum(admitted_visits, "admissions", "admission_year"), "admissions"
    )
    population = (
        count_by_stratum(warehouse.table(PATIENTS), "patients")
        .selectExpr("*", "sum(patients) OVER (PARTITION BY age_group) AS standard")
        .withColumn(
            "years", admissions.selectExpr("collect_set(admission_year)").scalar()
        )
        .selectExpr("*", "explode(years) AS admission_year")
    )
    return aggregate(
        left_join(
            population, admissions, [*stratum_keys, "admission_year"], match_nulls=True
        )
        .fillna({"admissions": 0})
        .withColumnsRenamed({"patients": "members", "admissions": "cases"}),
        ["region", "admission_year"],
        {
            "patients": "sum(members)",
            "admissions": "sum(cases)",
            "crude_rate": "1000 * sum(cases) / sum(members)",
            "standardised_rate": "1000 * sum(cases / members * standard) / sum(standard)",
        },
    )
