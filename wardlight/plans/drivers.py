"""Price-volume-mix analysis of year-over-year billing changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.measures import IS_COSTED, IS_DATED
from wardlight.operators.frames import aggregate, sum_aggregates
from wardlight.operators.star import aggregate_by_attributes
from wardlight.sources.folders import PathLike
from wardlight.sources.warehouse import Warehouse

# Effects within this tolerance of zero are treated as rounding error and reported as zero.
NEGLIGIBLE_EFFECT = 0.001
EFFECTS = ("volume_effect", "mix_effect", "price_effect")


def billing_change_drivers(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Decompose each department's year-over-year billing change into volume, mix and price effects.

    The volume effect is the change in visit count times the prior year's mean cost. The price effect
    is the change in mean cost times the current year's visit count, summed over the diagnosis and
    service type combinations present in both years. The mix effect is the residual. Only visits with
    a date and a cost are included, and years with no data for the preceding year are omitted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    case_keys = ["department", "diagnosis_id", "service_type"]
    prior_mean_expr = "prior_billed / prior_visits"
    visits = warehouse.visits.filter(f"{IS_DATED} AND {IS_COSTED}")
    yearly_totals = aggregate(
        _with_prior_year(
            aggregate_by_attributes(warehouse, visits, [*case_keys, "visit_year"]),
            case_keys,
        ),
        ["department", "visit_year"],
        {
            **sum_aggregates(["total_visits", "total_billed"]),
            "price_effect": f"nvl(sum(total_billed - {prior_mean_expr} * total_visits), 0)",
        },
    )
    return (
        _with_prior_year(yearly_totals, ["department"])
        .filter("prior_visits IS NOT NULL")
        .selectExpr(
            "*", f"{prior_mean_expr} * (total_visits - prior_visits) AS volume_effect"
        )
        .selectExpr(
            "*",
            "total_billed - prior_billed - volume_effect - price_effect AS mix_effect",
        )
        .selectExpr(
            "department",
            "visit_year",
            "total_billed",
            "prior_billed",
            *(
                f"IF(abs({name}) <= {NEGLIGIBLE_EFFECT}, 0, {name}) AS {name}"
                for name in EFFECTS
            ),
        )
    )


def _with_prior_year(yearly_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    prior_year_window = f"""OVER (
        PARTITION BY {", ".join(keys)} ORDER BY visit_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    )"""
    return yearly_totals.selectExpr(
        "*",
        f"sum(total_visits) {prior_year_window} AS prior_visits",
        f"sum(total_billed) {prior_year_window} AS prior_billed",
    )
