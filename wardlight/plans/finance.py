"""Financial reports: room revenue, receivables ageing and case-mix benchmarks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import fraction
from wardlight.functions.bands import DEBT_AGING_BANDS
from wardlight.functions.dates import YEAR_END_CLOSE, date_literal
from wardlight.functions.measures import (
    IS_COSTED,
    IS_DATED,
    IS_PENDING,
    IS_STAY,
    measure_expressions,
)
from wardlight.operators.frames import aggregate
from wardlight.operators.skew import lookup
from wardlight.operators.star import aggregate_visits, aggregate_by_attributes
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize
from wardlight.sources.warehouse import Warehouse

CASE_TYPE_KEYS = ["diagnosis_id", "procedure_id", "service_type"]
# Upper bound on the floating-point summation error when expected costs cancel out exactly.
_ROUNDING_ERROR = f"count(*) * sum(abs(avg_cost)) * {2**-52}D"


def room_charges(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return room revenue and care billing for stays, by department and room type.

    Visit billing excludes room charges. Rooms are charged per night, so same-day stays incur none.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    aggregates = {
        "stays": "count(*)",
        "total_nights": "sum(stay_days)",
        "room_billed": "sum(CAST(stay_days AS BIGINT) * room_daily_charge)",
        "care_billed": "sum(visit_cost)",
    }
    group_keys = ["department", "room_type"]
    return aggregate_by_attributes(
        warehouse, warehouse.visits.filter(IS_STAY), group_keys, aggregates
    ).select(*group_keys, *aggregates)


def pending_payment_ageing(
    spark: SparkSession, warehouse_dir: PathLike, as_of: date | None = YEAR_END_CLOSE
) -> DataFrame:
    """Return unpaid bills by insurer and ageing band, split into covered and uncovered amounts.

    Amounts exclude visits without a cost. Coverage is used as recorded, even if it exceeds the bill.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    band_expr = DEBT_AGING_BANDS.label(
        f"datediff({date_literal(as_of)}, date_of_visit)"
    )
    unpaid_visits = warehouse.visits.filter(IS_PENDING).withColumn(
        "age_band", F.expr(f"IF({IS_DATED}, {band_expr}, 'Undated')")
    )
    aggregates = {
        "pending_visits": "count(*)",
        "pending_billed": "sum(visit_cost)",
        "covered": f"sum(coalesce(insurance_coverage, 0)) FILTER (WHERE {IS_COSTED})",
    }
    group_keys = ["insurance_provider", "age_band"]
    return aggregate_by_attributes(
        warehouse, unpaid_visits, group_keys, aggregates
    ).selectExpr(
        *group_keys,
        "pending_visits",
        "pending_billed",
        "CAST(covered AS DECIMAL(24, 2)) AS covered_amount",
        "CAST(pending_billed - covered AS DECIMAL(24, 2)) AS uncovered_amount",
    )


def provider_case_mix(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Compare each provider's billing to the average cost of the same case types across providers.

    A case type is a combination of diagnosis, procedure and service type. A ``cost_ratio`` above 1
    means the provider bills more than expected for their case mix.
    """
    visits = Warehouse(spark, warehouse_dir).visits.filter(IS_COSTED)
    avg_case_costs = aggregate_visits(visits, *CASE_TYPE_KEYS).selectExpr(
        *measure_expressions(*CASE_TYPE_KEYS, "avg_cost")
    )
    visits_with_avg_cost = lookup(
        visits,
        materialize(avg_case_costs, "tariff"),
        CASE_TYPE_KEYS,
        row_id="visit_id",
        match_nulls=True,
    )
    provider_totals = aggregate(
        visits_with_avg_cost,
        ["provider_id"],
        {
            "costed_visits": "count(*)",
            "total_billed": "sum(visit_cost)",
            "expected_billed": f"IF(abs(sum(avg_cost)) <= {_ROUNDING_ERROR}, 0, sum(avg_cost))",
        },
    )
    return provider_totals.withColumn(
        "cost_ratio", F.expr(fraction("total_billed", "expected_billed"))
    )
