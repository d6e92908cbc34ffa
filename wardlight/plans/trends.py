"""Visit trends over time. Null visit dates are excluded, and empty months are not gap-filled.

Window functions run over monthly aggregates, so the calendar range bounds their input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.measures import BASE_AGGREGATES, IS_DATED, measure_expressions
from wardlight.operators.comparisons import direction
from wardlight.operators.frames import aggregate, sum_aggregates
from wardlight.operators.star import aggregate_all_visits, aggregate_by_attributes
from wardlight.sources.folders import PathLike
from wardlight.sources.warehouse import Warehouse


def aggregate_by_month(warehouse: Warehouse) -> DataFrame:
    return aggregate_all_visits(warehouse, ["visit_month"]).filter(
        "visit_month IS NOT NULL"
    )


def yearly_trend(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit count, distinct patients, billing and satisfaction per calendar year."""
    visits = Warehouse(spark, warehouse_dir).visits.filter(IS_DATED)
    patient_count_agg = {"patients": "count(DISTINCT patient_id)"}
    yearly = aggregate(visits, ["visit_year"], BASE_AGGREGATES | patient_count_agg)
    columns = measure_expressions(
        "visit_year", "total_visits", "patients", "total_billed", "avg_satisfaction"
    )
    return yearly.selectExpr(*columns).orderBy("visit_year")


def monthly_trend(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit count, billing and satisfaction per month, keyed by the month's first day."""
    monthly = aggregate_by_month(Warehouse(spark, warehouse_dir))
    columns = measure_expressions(
        "visit_month", "total_visits", "total_billed", "avg_satisfaction"
    )
    return monthly.selectExpr(*columns).orderBy("visit_month")


def seasonality(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit count and billing per month of the year, summed across all years."""
    monthly = aggregate_by_month(Warehouse(spark, warehouse_dir)).selectExpr(
        "*",
        "month(visit_month) AS month_no",
        "date_format(visit_month, 'MMMM') AS month_name",
    )
    sum_exprs = sum_aggregates(["total_visits", "total_billed"])
    seasonal_totals = aggregate(monthly, ["month_no", "month_name"], sum_exprs)
    return seasonal_totals.orderBy("month_no")


def running_billed(
    spark: SparkSession, warehouse_dir: PathLike, window: int = 3
) -> DataFrame:
    """Return cumulative billing and a moving average of the last ``window`` monthly mean costs."""
    monthly = aggregate_by_month(Warehouse(spark, warehouse_dir))
    running_window = Window.orderBy("visit_month")
    return (
        monthly.selectExpr(
            *measure_expressions("visit_month", "total_billed", "avg_cost")
        )
        .select(
            "*",
            F.sum("total_billed").over(running_window).alias("running_total_billed"),
            F.avg("avg_cost")
            .over(running_window.rowsBetween(1 - window, 0))
            .alias(f"moving_avg_{window}m_cost"),
        )
        .orderBy("visit_month")
    )


def month_over_month(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the billing change from the previous month with visits, flagged Up, Down or Flat.

    A month with no previous billing value is flagged First Month.
    """
    monthly = aggregate_by_month(Warehouse(spark, warehouse_dir))
    trend_expr = direction("mom_change", "Up", "Down", "Flat")
    return (
        monthly.select("visit_month", "total_billed")
        .withColumn(
            "prev_month_billed",
            F.lag("total_billed").over(Window.orderBy("visit_month")),
        )
        .selectExpr("*", "total_billed - prev_month_billed AS mom_change")
        .selectExpr(
            "*", f"IF(prev_month_billed IS NULL, 'First Month', {trend_expr}) AS trend"
        )
        .orderBy("visit_month")
    )


def department_monthly_scorecard(
    spark: SparkSession, warehouse_dir: PathLike
) -> DataFrame:
    """Return monthly billing per department with its running total, change, share and rank."""
    warehouse = Warehouse(spark, warehouse_dir)
    monthly = aggregate_by_attributes(
        warehouse, warehouse.visits.filter(IS_DATED), ["department", "visit_month"]
    )
    department_window = Window.partitionBy("department").orderBy("visit_month")
    month_window = Window.partitionBy("visit_month")
    billed = F.col("total_billed")
    return monthly.select(
        "department",
        "visit_month",
        "total_visits",
        billed,
        F.sum(billed).over(department_window).alias("running_total_billed"),
        (billed - F.lag(billed).over(department_window)).alias("mom_change"),
        F.try_divide(billed, F.sum(billed).over(month_window)).alias("share_of_month"),
        F.rank().over(month_window.orderBy(billed.desc())).alias("month_rank"),
    )
