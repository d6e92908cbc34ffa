"""Readmission rates, time to readmission and risk-adjusted provider ratios."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import fraction, rate
from wardlight.functions.dates import YEAR_END_CLOSE, date_literal
from wardlight.functions.measures import (
    HAS_PATIENT,
    HAS_PROVIDER,
    IS_ADMITTED,
    IS_EMERGENCY,
    IS_STAY,
)
from wardlight.operators.asof import with_next_event
from wardlight.operators.frames import aggregate, sum_aggregates
from wardlight.operators.skew import lookup
from wardlight.operators.star import aggregate_by_attributes
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize
from wardlight.sources.warehouse import Warehouse

READMISSION_DAYS = 30
OUTCOME_AGGREGATES = {"stays": "count(*)", "readmitted_stays": "count_if(readmitted)"}


def with_readmissions(visits: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Return patient stays with ``days_to_return`` and a ``readmitted`` flag.

    A readmission can be to any department. An admission on the discharge date is treated as a
    transfer and does not count.
    """
    stays = with_next_event(
        visits.filter(f"{HAS_PATIENT} AND {IS_ADMITTED}"),
        key="patient_id",
        row_id="visit_id",
        on_or_after=f"IF({IS_STAY}, discharge_date + 1, NULL)",
        event_day="admitted_date",
        name="next_admission",
    )
    return (
        stays.withColumn(
            "days_to_return", F.datediff("next_admission", "discharge_date")
        )
        .withColumn("readmitted", F.expr(f"nvl(days_to_return <= {days}, false)"))
        .drop("next_admission")
    )


def readmission_rates(
    spark: SparkSession, warehouse_dir: PathLike, days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute the share of stays followed by a readmission, by department and discharge year."""
    warehouse = Warehouse(spark, warehouse_dir)
    stays = with_readmissions(warehouse.visits, days).withColumn(
        "discharge_year", F.year("discharge_date")
    )
    group_keys = ["department", "discharge_year"]
    return aggregate_by_attributes(
        warehouse, stays, group_keys, OUTCOME_AGGREGATES
    ).selectExpr(
        *group_keys,
        *OUTCOME_AGGREGATES,
        f"{rate('readmitted_stays', 'stays')} AS readmission_pct",
    )


def provider_readmission_ratios(
    spark: SparkSession, warehouse_dir: PathLike, days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute each provider's observed-to-expected readmission ratio, adjusted for case mix.

    A stay's expected risk is the readmission rate of stays with the same diagnosis and emergency
    status. ``z_score`` is observed minus expected in standard deviations, so low-volume providers
    are not flagged for random variation.
    """
    case_mix_keys = ["diagnosis_id", "is_emergency"]
    stays = with_readmissions(Warehouse(spark, warehouse_dir).visits, days).withColumn(
        "is_emergency", F.expr(f"nvl({IS_EMERGENCY}, false)")
    )
    stay_counts = aggregate(
        stays.filter(HAS_PROVIDER), ["provider_id", *case_mix_keys], OUTCOME_AGGREGATES
    )
    stay_counts = materialize(stay_counts, "readmissions")
    expected_rates = aggregate(
        stay_counts, case_mix_keys, {"risk": "sum(readmitted_stays) / sum(stays)"}
    )
    provider_stats = aggregate(
        lookup(
            stay_counts,
            expected_rates,
            case_mix_keys,
            row_id="provider_id",
            match_nulls=True,
        ),
        ["provider_id"],
        {
            **sum_aggregates(OUTCOME_AGGREGATES),
            "expected_stays": "sum(stays * risk)",
            "variance": "sum(stays * risk * (1 - risk))",
        },
    )
    return provider_stats.selectExpr(
        "provider_id",
        *OUTCOME_AGGREGATES,
        "expected_stays",
        f"{fraction('readmitted_stays', 'expected_stays')} AS readmission_ratio",
        f"{fraction('readmitted_stays - expected_stays', 'sqrt(variance)')} AS z_score",
    )


def readmission_curves(
    spark: SparkSession, warehouse_dir: PathLike, as_of: date | None = YEAR_END_CLOSE
) -> DataFrame:
    """Estimate cumulative readmission risk by department and days since discharge (Kaplan-Meier).

    A crude rate counts recent discharges as not readmitted. Here stays are right-censored at
    ``as_of``, so they are ``at_risk`` only while observed. Only days with a readmission get a row.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    observed_days = f"datediff({date_literal(as_of)}, discharge_date)"
    stays = with_readmissions(warehouse.visits).withColumn(
        "days_after", F.expr(f"least(days_to_return, {observed_days})")
    )
    exit_aggs = {
        "exits": "count(*)",
        "readmissions": f"count_if(days_to_return <= {observed_days})",
    }
    forward_window = Window.partitionBy("department").orderBy("days_after")
    reverse_window = Window.partitionBy("department").orderBy(F.desc("days_after"))
    survival_probability = F.product(F.expr("1 - readmissions / at_risk")).over(
        forward_window
    )
    return (
        aggregate_by_attributes(
            warehouse, stays, ["department", "days_after"], exit_aggs
        )
        .withColumn("at_risk", F.sum("exits").over(reverse_window))
        .filter("readmissions > 0")
        .select("department", "days_after", "at_risk", "readmissions")
        .withColumn("cumulative_risk", 1 - survival_probability)
    )
