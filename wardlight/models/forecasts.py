"""Twelve-month demand forecasts by department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.dates import (
    LAST_YEAR_START,
    date_literal,
    month_boundaries,
    month_start,
)
from wardlight.functions.measures import IS_DATED
from wardlight.operators.comparisons import grand_total
from wardlight.operators.frames import aggregate
from wardlight.operators.star import aggregate_visits
from wardlight.schema import DEPARTMENTS
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize
from wardlight.sources.warehouse import Warehouse

# Annual growth is clamped to these factors. Anything beyond is assumed to be a change in recording.
MIN_GROWTH, MAX_GROWTH = 0.5, 2.0
# Exponential decay that gives older years less weight.
_RECENCY_WEIGHT = "power(0.7, years_back)"


def forecast_department_visits(
    spark: SparkSession, warehouse_dir: PathLike, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Return forecast and actual visits per department for 12 months from the ``cutoff`` month.

    A single department's monthly counts are too noisy to estimate trend or seasonality, so both are
    estimated hospital-wide and the forecast is allocated by each department's recent share.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    first_month = month_start(date_literal(cutoff))
    months_ahead = month_boundaries(first_month, "visit_month")
    monthly_visits = materialize(
        aggregate_visits(
            warehouse.visits.filter(IS_DATED), "department_id", "visit_month"
        )
        .join(warehouse.table(DEPARTMENTS), "department_id", "left_semi")
        .selectExpr(
            "department_id",
            f"-floor({months_ahead} / 12) AS years_back",
            f"pmod({months_ahead}, 12) AS month_no",
            "total_visits AS visits",
        ),
        "monthly-visits",
    )
    history = monthly_visits.filter("years_back > 0")
    hospital_forecast = _forecast_hospital_demand(history)
    volumes = aggregate(
        history, ["department_id"], {"recent": f"sum(visits * {_RECENCY_WEIGHT})"}
    )
    shares = volumes.selectExpr(
        "department_id", f"try_divide(recent, {grand_total('recent')}) AS share"
    )
    observed = aggregate(
        monthly_visits,
        ["department_id", "month_no"],
        {
            "actual": "sum(visits) FILTER (WHERE years_back = 0)",
            "prior_year": "sum(visits) FILTER (WHERE years_back = 1)",
        },
    )
    return (
        shares.withColumn("month_no", F.expr("explode(sequence(0, 11))"))
        .join(hospital_forecast, "month_no", "left")
        .join(observed, ["department_id", "month_no"], "left")
        .withColumn(
            "usual_demand", hospital_forecast.selectExpr("avg(demand)").scalar()
        )
        .selectExpr(
            "department_id",
            f"add_months({first_month}, month_no) AS visit_month",
            "nvl(actual, 0) AS actual_visits",
            "nvl(prior_year, 0) AS prior_year_visits",
            "nvl(share * nvl(demand, usual_demand), 0) AS forecast_visits",
        )
    )


def _forecast_hospital_demand(history: DataFrame) -> DataFrame:
    """Forecast each month's ``demand`` from the same month in past years, adjusted for growth.

    Growth is the weighted median of the year-on-year ratios, and demand a weighted geometric mean.
    Months are weighted by recency and visit count, so sparse records that predate the warehouse
    distort neither estimate. Months with no history are omitted.
    """
    prior_year_visits = """sum(visits) OVER (
        PARTITION BY month_no ORDER BY years_back RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING
    )"""
    monthly_visits = aggregate(
        history, ["years_back", "month_no"], {"visits": "sum(visits)"}
    ).selectExpr(
        "*", f"{prior_year_visits} AS before", f"visits * {_RECENCY_WEIGHT} AS weight"
    )
    ratio_weight = f"ceil(1000 * least(visits, before) * {_RECENCY_WEIGHT})"
    median_ratio = f"percentile(visits / before, 0.5, {ratio_weight}) OVER ()"
    growth = f"least(greatest(nvl({median_ratio}, 1), {MIN_GROWTH}), {MAX_GROWTH})"
    projected = monthly_visits.selectExpr(
        "*", f"ln(visits) + years_back * ln({growth}) AS projected"
    )
    demand = "exp(try_divide(sum(projected * weight), sum(weight)))"
    return aggregate(projected, ["month_no"], {"demand": demand})
