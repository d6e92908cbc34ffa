"""Patient-level analyses of hospital utilisation over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.bands import VALUE_TIERS
from wardlight.functions.dates import YEAR_END_CLOSE, date_literal, month_boundaries
from wardlight.functions.measures import HAS_PATIENT, IS_DATED, IS_EMERGENCY
from wardlight.operators.asof import with_next_event
from wardlight.operators.frames import aggregate
from wardlight.operators.ordered import accumulate, position, lag_value, running_sum
from wardlight.operators.star import aggregate_visits, with_attributes
from wardlight.sources.folders import PathLike
from wardlight.sources.warehouse import Warehouse

VISIT_ORDER = ["date_of_visit", "visit_id"]


def patient_visits(warehouse: Warehouse) -> DataFrame:
    """Return the visits that have both a patient id and a visit date."""
    return warehouse.visits.filter(f"{HAS_PATIENT} AND {IS_DATED}")


def patient_visit_history(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return each patient's visits with sequence number, gap in days, running spend and tier."""
    history = accumulate(
        patient_visits(Warehouse(spark, warehouse_dir)),
        keys=["patient_id"],
        order=VISIT_ORDER,
        outputs={
            "visit_no": position(),
            "previous_date": lag_value("date_of_visit"),
            "running_spend": running_sum("visit_cost"),
        },
    )
    return history.selectExpr(
        "visit_id",
        "patient_id",
        "date_of_visit",
        "visit_no",
        "datediff(date_of_visit, previous_date) AS days_since_previous",
        "running_spend",
        f"{VALUE_TIERS.label('running_spend')} AS value_segment",
    )


def patient_segment_moves(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return the yearly patient count and billed amount for each transition between value tiers.

    Tiers are based on cumulative spend at year end. A patient's first year starts from ``New``.
    """
    patient_years = aggregate_visits(
        patient_visits(Warehouse(spark, warehouse_dir)), "patient_id", "visit_year"
    )
    patient_window = Window.partitionBy("patient_id").orderBy("visit_year")
    transitions = (
        patient_years.withColumn("spend", F.sum("total_billed").over(patient_window))
        .withColumn("to_segment", F.expr(VALUE_TIERS.label("spend")))
        .withColumn(
            "from_segment", F.lag("to_segment", default="New").over(patient_window)
        )
    )
    return aggregate(
        transitions,
        ["visit_year", "from_segment", "to_segment"],
        {"patient_count": "count(*)", "year_billed": "sum(total_billed)"},
    )


def patient_cohorts(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by month of first visit."""
    patient_months = aggregate_visits(
        patient_visits(Warehouse(spark, warehouse_dir)), "patient_id", "visit_month"
    )
    with_cohort = patient_months.withColumn(
        "cohort_month", F.min("visit_month").over(Window.partitionBy("patient_id"))
    ).withColumn(
        "months_since", F.expr(month_boundaries("cohort_month", "visit_month"))
    )
    cohort_activity = aggregate(
        with_cohort,
        ["cohort_month", "months_since"],
        {"active_patients": "count(*)", "total_billed": "sum(total_billed)"},
    )
    # Every patient is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "active_patients",
        "cohort_size",
        "active_patients / cohort_size AS return_rate",
        "total_billed",
    )


def follow_up_attendance(
    spark: SparkSession,
    warehouse_dir: PathLike,
    grace_days: int = 7,
    as_of: date | None = YEAR_END_CLOSE,
) -> DataFrame:
    """Count kept, missed and open follow-up bookings per provider.

    A booking is kept if the patient has a later visit with any provider within ``grace_days`` of
    the booked date. Otherwise it stays open until the grace period has passed.
    """
    grace_start = f"greatest(date_of_visit + 1, follow_up_date - {grace_days})"
    bookings = with_next_event(
        patient_visits(Warehouse(spark, warehouse_dir)),
        key="patient_id",
        row_id="visit_id",
        on_or_after=f"IF(follow_up_date > date_of_visit, {grace_start}, NULL)",
        event_day="date_of_visit",
        name="next_visit",
    )
    grace_end = f"follow_up_date + {grace_days}"
    outcome_expr = f"""CASE
        WHEN next_visit <= {grace_end} THEN 'kept'
        WHEN {grace_end} < {date_literal(as_of)} THEN 'missed'
        ELSE 'open'
    END"""
    outcome_aggs = {
        f"{outcome}_bookings": f"count_if(outcome = '{outcome}')"
        for outcome in ("kept", "missed", "open")
    }
    outcomes = bookings.withColumn("outcome", F.expr(outcome_expr))
    return aggregate(
        outcomes, ["provider_id"], {"bookings": "count(*)", **outcome_aggs}
    )


def frequent_attenders(
    spark: SparkSession, warehouse_dir: PathLike, min_visits: int = 5, days: int = 365
) -> DataFrame:
    """Find patients with at least ``min_visits`` emergency visits in a rolling window of ``days``.

    These patients are candidates for a care plan. Each row has the peak rolling count and the
    first and last visit dates on which the patient met the threshold.
    """
    emergency_visits = patient_visits(Warehouse(spark, warehouse_dir)).filter(
        IS_EMERGENCY
    )
    rolling_window = (
        Window.partitionBy("patient_id")
        .orderBy(F.unix_date("date_of_visit"))
        .rangeBetween(1 - days, 0)
    )
    rolling_counts = aggregate_visits(
        emergency_visits, "patient_id", "date_of_visit"
    ).withColumn("recent_visits", F.sum("total_visits").over(rolling_window))
    return aggregate(
        rolling_counts.filter(F.col("recent_visits") >= min_visits),
        ["patient_id"],
        {
            "peak_visits": "max(recent_visits)",
            "first_flagged": "min(date_of_visit)",
            "last_flagged": "max(date_of_visit)",
        },
    )


def department_transitions(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Compute the share of each department's transitions and the average gap, by next department.

    Returns to the same department are included. A patient's last visit has no outgoing transition.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    visits = patient_visits(warehouse)
    lagged_visits = accumulate(
        with_attributes(warehouse, visits, "department"),
        keys=["patient_id"],
        order=VISIT_ORDER,
        outputs={
            "from_department": lag_value("department"),
            "left_on": lag_value("date_of_visit"),
        },
        counted=visits,
    )
    transitions = aggregate(
        lagged_visits.filter("left_on IS NOT NULL").withColumnRenamed(
            "department", "to_department"
        ),
        ["from_department", "to_department"],
        {
            "transitions": "count(*)",
            "avg_gap_days": "avg(datediff(date_of_visit, left_on))",
        },
    )
    total_departures = F.sum("transitions").over(Window.partitionBy("from_department"))
    return transitions.withColumn(
        "share_of_departures", F.col("transitions") / total_departures
    )
