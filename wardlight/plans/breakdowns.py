"""Visit breakdowns by a single dimension. In each result, ``total_visits`` sums to all visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.comparisons import (
    direction,
    grand_total,
    share_of_total,
    truncated_grand_mean,
)
from wardlight.operators.star import compute_breakdown
from wardlight.sources.folders import PathLike
from wardlight.sources.warehouse import Warehouse

VOLUME_MEASURES = ["total_visits"]
BILLING_MEASURES = ["total_billed"]


def visits_by_department(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit counts, billing and satisfaction by department name, highest billing first."""
    measures = [*VOLUME_MEASURES, *BILLING_MEASURES, "avg_satisfaction"]
    df = compute_breakdown(Warehouse(spark, warehouse_dir), ["department"], measures)
    return df.orderBy(F.desc("total_billed"))


def visits_by_diagnosis(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit counts and billing by diagnosis name, most frequent first."""
    df = compute_breakdown(
        Warehouse(spark, warehouse_dir),
        ["diagnosis"],
        [*VOLUME_MEASURES, *BILLING_MEASURES],
    )
    return df.orderBy(F.desc("total_visits"))


def visits_by_procedure(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit counts by procedure name, most frequent first."""
    df = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["procedure_name"], VOLUME_MEASURES
    )
    return df.orderBy(F.desc("total_visits"))


def visits_by_service_type(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return counts, billing and satisfaction for outpatient, inpatient and emergency visits."""
    measures = [*VOLUME_MEASURES, *BILLING_MEASURES, "avg_satisfaction"]
    df = compute_breakdown(Warehouse(spark, warehouse_dir), ["service_type"], measures)
    return df.orderBy(F.desc("total_visits"))


def visits_by_region(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit counts and billing by the patient's home region, highest billing first."""
    df = compute_breakdown(
        Warehouse(spark, warehouse_dir),
        ["region"],
        [*VOLUME_MEASURES, *BILLING_MEASURES],
    )
    return df.orderBy(F.desc("total_billed"))


def visits_by_gender(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit counts (not patient counts) by patient gender."""
    return compute_breakdown(
        Warehouse(spark, warehouse_dir), ["gender"], VOLUME_MEASURES
    )


def visits_by_race(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit counts (not patient counts) by patient race, most frequent first."""
    df = compute_breakdown(Warehouse(spark, warehouse_dir), ["race"], VOLUME_MEASURES)
    return df.orderBy(F.desc("total_visits"))


def visits_by_insurer(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the payer mix: visits, billing and mean coverage by insurer, highest billing first."""
    measures = [*VOLUME_MEASURES, *BILLING_MEASURES, "avg_coverage"]
    df = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["insurance_provider"], measures
    )
    return df.orderBy(F.desc("total_billed"))


def visits_by_referral_source(
    spark: SparkSession, warehouse_dir: PathLike
) -> DataFrame:
    """Return visit counts by referral source, most frequent first."""
    df = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["referral_source"], VOLUME_MEASURES
    )
    return df.orderBy(F.desc("total_visits"))


def payment_status_share(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit counts by payment status, with each status's share of all visits."""
    df = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["payment_status"], VOLUME_MEASURES
    )
    return df.selectExpr("*", f"{share_of_total('total_visits', 1)} AS share")


def service_type_share(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return each service type's share of all visits, largest first."""
    df = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["service_type"], VOLUME_MEASURES
    )
    shares = df.selectExpr("*", f"{share_of_total('total_visits', 2)} AS pct_of_visits")
    return shares.orderBy(F.desc("total_visits"))


def department_share(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return each department's share of total billing, largest first."""
    df = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["department"], BILLING_MEASURES
    )
    return df.selectExpr(
        "*",
        f"{grand_total('total_billed')} AS overall_billed",
        f"{share_of_total('total_billed', 2)} AS pct_of_total",
    ).orderBy(F.desc("total_billed"))


def department_vs_average(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Compare each department's billing to the truncated mean of all departments, highest first."""
    df = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["department"], BILLING_MEASURES
    )
    performance_expr = direction(
        "diff_from_avg", "Above Average", "Below Average", "Average"
    )
    return (
        df.selectExpr("*", f"{truncated_grand_mean('total_billed')} AS avg_dept_billed")
        .selectExpr("*", "total_billed - avg_dept_billed AS diff_from_avg")
        .selectExpr("*", f"{performance_expr} AS performance")
        .orderBy(F.desc("total_billed"))
    )
