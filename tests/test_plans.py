"""Tests for sort order, query parameters and the plan properties that affect scalability."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_spec,
    physical_plan,
    collect_rows,
    without_broadcasts,
    write_warehouse,
)
from wardlight.plans import marts
from wardlight.plans.analysis import STAGES
from wardlight.registry import named_queries
from wardlight.schema import CITIES, DEPARTMENTS, DIAGNOSES, PATIENTS, PROVIDERS

QUERIES = named_queries()
ASCENDING_SORT_KEYS = {
    "dimension_members": ["attribute", "member"],
    "distinct_diagnoses": ["diagnosis"],
    "cities_per_region": ["region"],
    "provider_roster": ["provider_name"],
    "yearly_trend": ["visit_year"],
    "monthly_trend": ["visit_month"],
    "seasonality": ["month_no"],
}
DESCENDING_SORT_KEYS = {
    **dict.fromkeys(
        [
            "visits_by_diagnosis",
            "visits_by_procedure",
            "visits_by_service_type",
            "visits_by_race",
            "visits_by_referral_source",
            "service_type_share",
            "provider_league",
            "report_providers",
            "providers_by_visits",
        ],
        ["total_visits"],
    ),
    **dict.fromkeys(
        [
            "visits_by_region",
            "visits_by_insurer",
            "department_share",
            "departments_by_billed",
        ],
        ["total_billed"],
    ),
    "top_patients_by_spend": ["total_spend"],
}


@pytest.mark.parametrize("name", [*ASCENDING_SORT_KEYS, *DESCENDING_SORT_KEYS])
def test_results_are_sorted_with_nulls_lowest(spark, awkward_dir, name):
    columns = (ASCENDING_SORT_KEYS | DESCENDING_SORT_KEYS)[name]
    sort_keys = [
        [(row[column] is not None, row[column]) for column in columns]
        for row in QUERIES[name](spark, awkward_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=name in DESCENDING_SORT_KEYS)


def test_provider_ranking_requires_min_visits(spark, tmp_path):
    scores = {1: [10] * 99, 2: [4] * 50 + [None] * 50, 3: [None] * 100, 4: [4] * 100}
    visits = [
        dict(provider_id=pid, satisfaction_score=s)
        for pid in scores
        for s in scores[pid]
    ]
    providers = list(enumerate(["Few", "Tied A", "Unscored", "Tied B"], 1))
    warehouse = write_warehouse(tmp_path, visits, {PROVIDERS: providers})
    rank_providers = QUERIES["best_and_worst_provider"]
    best, worst = collect_rows(rank_providers(spark, warehouse))
    assert best == ("Tied A", 4, "Best") and worst == ("Unscored", None, "Worst")
    assert (
        rank_providers(spark, warehouse, min_visits=99).first().provider_name == "Few"
    )
    assert rank_providers(spark, warehouse, min_visits=101).isEmpty()


def test_quality_tier_uses_unrounded_score(spark, tmp_path):
    scores = {1: [5] * 124 + [4] * 126, 2: [255], 3: [2] + [1] * 199}
    visits = [
        dict(provider_id=pid, satisfaction_score=s)
        for pid in scores
        for s in scores[pid]
    ]
    df = QUERIES["report_providers"](spark, write_warehouse(tmp_path, visits))
    assert sorted(
        collect_rows(df.select("provider_id", "avg_satisfaction", "quality_tier"))
    ) == [
        (1, Decimal("4.50"), "Mid satisfaction"),
        (2, None, "High satisfaction"),
        (3, Decimal("1.01"), "Low satisfaction"),
    ]


def test_shares_are_blank_when_total_billed_is_zero(spark, tmp_path):
    visits = [
        dict(
            department_id=cost,
            diagnosis_id=cost,
            treatment_cost=cost,
            medication_cost=0,
        )
        for cost in (5, -5)
    ]
    dim_rows = [(5, "Earning"), (-5, "Refunding")]
    warehouse = write_warehouse(
        tmp_path, visits, {DEPARTMENTS: dim_rows, DIAGNOSES: dim_rows}
    )
    shares = collect_rows(QUERIES["department_share"](spark, warehouse))
    assert shares == [("Earning", 5, 0, " %"), ("Refunding", -5, 0, " %")]
    assert collect_rows(QUERIES["top_diagnoses"](spark, warehouse, n=1)) == [
        ("Earning", 5)
    ]


@pytest.mark.parametrize(
    "as_of, counts", [(date(2024, 1, 17), (0, 1)), (date(2024, 1, 18), (1, 0))]
)
def test_booking_stays_open_until_grace_period_ends(spark, tmp_path, as_of, counts):
    booking = dict(
        patient_id=1, date_of_visit=date(2024, 1, 5), follow_up_date=date(2024, 1, 10)
    )
    warehouse = write_warehouse(tmp_path, [booking])
    attendance_df = QUERIES["follow_up_attendance"](spark, warehouse, as_of=as_of)
    assert collect_rows(attendance_df.select("missed_bookings", "open_bookings")) == [
        counts
    ]


def get_visit_scan_columns(plan):
    """Return the columns read by each fact_visits scan in a formatted plan."""
    scans = re.findall(
        r"Output \[\d+\]: \[(.*)\]\nBatched.*\nLocation: .*fact_visits", plan
    )
    return sorted(sorted(re.findall(r"(\w+)#", scan)) for scan in scans)


@pytest.mark.parametrize(
    "name, scans",
    [
        ("total_billed", [["medication_cost", "treatment_cost"]]),
        ("total_patients_seen", [["patient_id"]]),
        ("visits_by_gender", [["patient_id"]]),
        ("top_diagnoses", [["diagnosis_id", "medication_cost", "treatment_cost"]]),
        ("month_over_month", [["date_of_visit", "medication_cost", "treatment_cost"]]),
        ("dimension_members", [["referral_source"], ["service_type"]]),
        (
            "kpi_summary",
            [
                [
                    "emergency_visit",
                    "medication_cost",
                    "payment_status",
                    "satisfaction_score",
                    "treatment_cost",
                ],
                ["patient_id"],
            ],
        ),
    ],
)
def test_visit_columns_are_pruned_and_scanned_once(
    spark, small_dir, capsys, name, scans
):
    QUERIES[name](spark, small_dir).explain("formatted")
    assert get_visit_scan_columns(capsys.readouterr().out) == scans


def test_filters_are_pushed_down(spark, small_dir, capsys):
    QUERIES["pending_payment_ageing"](spark, small_dir).explain("formatted")
    assert "EqualTo(payment_status,Pending)" in capsys.readouterr().out
    QUERIES["top_patients_by_spend"](spark, small_dir).explain("formatted")
    assert capsys.readouterr().out.count("In(patient_id") == 2


@pytest.mark.parametrize(
    "name",
    [
        *(query.__name__ for queries in STAGES.values() for query in queries),
        "report_patients",
        "report_providers",
        "report_departments",
        "billing_cube",
        "clean_visits",
        "assign_visit_ids",
        "check_primary_keys",
        "repeated_visits",
        "patient_visit_history",
        "readmission_rates",
        "daily_bed_occupancy",
    ],
)
def test_large_tables_avoid_broadcast_cross_join_and_single_partition(
    spark, medium_dir, name
):
    with without_broadcasts(spark):
        plan = physical_plan(QUERIES[name](spark, medium_dir))
    assert not re.search("Broadcast|CartesianProduct|Python", plan)
    for child_node in re.findall(
        r"Exchange SinglePartition.*\n(?:.*- Project .*\n)*(.*)", plan
    ):
        assert re.search("Aggregate|WindowGroupLimit", child_node)


@pytest.mark.parametrize("count", [100, 200])
def test_cube_partition_count_scales_with_visit_count(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(marts, "VISITS_PER_TASK", 10)
    visits = [
        dict(patient_id=n % 41 or None, service_type="abc"[n % 3]) for n in range(count)
    ]
    patients = [dict(patient_id=n, city_id=n % 4 or None) for n in range(35)]
    cities = [(1, None, "North"), (2, None, "South")]
    warehouse = write_warehouse(tmp_path, visits, {PATIENTS: patients, CITIES: cities})
    with without_broadcasts(spark):
        df = marts.billing_cube(spark, warehouse)
        partition_counts = re.findall(
            r"hashpartitioning\(patient_id#\d+L, (\d+)\)", physical_plan(df)
        )
        assert set(partition_counts) == {str(count // 10)}
        assert_matches_spec(df, warehouse, "billing_cube")
