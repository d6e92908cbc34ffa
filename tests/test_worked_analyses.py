"""Tests against results hand-calculated from each query's rules on a small synthetic dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_rows, write_landing_tables, write_warehouse
from wardlight.registry import named_queries
from wardlight.schema import (
    CITIES,
    DEPARTMENTS,
    DIAGNOSES,
    INSURERS,
    PATIENTS,
    PROVIDERS,
)

QUERIES = named_queries()


def make_visit(day, patient, provider, department, cost, **fields):
    ids = dict(patient_id=patient, provider_id=provider, department_id=department)
    return dict(
        date_of_visit=day, **ids, treatment_cost=cost, medication_cost=0, **fields
    )


def make_stay(start_day, end_day, **fields):
    return dict(
        admitted_date=date(2024, 1, start_day),
        discharge_date=date(2024, 1, end_day),
        **fields,
    )


UNPAID = dict(payment_status="Pending", insurance_id=1)
WARD_STAY = make_stay(
    1,
    3,
    service_type="Inpatient",
    room_type="Ward",
    room_daily_charge=10,
    diagnosis_id=1,
)
# Departments 1 and 2 share a name. Visit 3 duplicates visit 2. Patient 9 and department 9 are
# missing from their dimension tables.
VISITS = [
    make_visit(
        date(2024, 1, 31),
        1,
        1,
        1,
        700,
        satisfaction_score=2,
        emergency_visit="Yes",
        **WARD_STAY,
    ),
    make_visit(date(2024, 3, 1), 1, 2, 2, 25, satisfaction_score=5),
    make_visit(date(2024, 3, 1), 1, 2, 2, 25, satisfaction_score=5),
    make_visit(
        date(2025, 1, 1), 1, 3, 9, 750, insurance_coverage=Decimal(800), **UNPAID
    ),
    make_visit(
        date(2025, 1, 2),
        None,
        4,
        1,
        750,
        emergency_visit="yes",
        **make_stay(5, 5, diagnosis_id=1),
    ),
    make_visit(
        date(2025, 12, 2),
        9,
        4,
        1,
        None,
        **UNPAID,
        **make_stay(5, 4, service_type="Inpatient"),
    ),
    make_visit(None, 2, 5, None, 50, satisfaction_score=11, room_type="Bay", **UNPAID),
]
DIMENSIONS = {
    PATIENTS: [(1, "Ann", "F", 30, 1), (2, "", "F", None, 1), (3, None, "f ", 5, 7)],
    PROVIDERS: [(1, "Dr A"), (2, "Dr A")],
    CITIES: [(1, "Aby", "North")],
    DEPARTMENTS: [(1, "Eyes"), (2, "Eyes"), (3, "Ears")],
    DIAGNOSES: [(1, "Flu")],
    INSURERS: [(1, "Alder")],
}
# Each key is a query name, optionally followed by a SQL filter that selects the rows to compare.
EXPECTED = {
    "yearly_trend": ["2024, 3, 1, 750, 4.0", "2025, 3, 2, 1500, None"],
    "monthly_trend": [
        "2024-01-01, 1, 700, 2.0",
        "2024-03-01, 2, 50, 5.0",
        "2025-01-01, 2, 1500, None",
        "2025-12-01, 1, None, None",
    ],
    "seasonality": ["1, January, 3, 2200", "3, March, 2, 50", "12, December, 1, None"],
    "department_monthly_scorecard": [
        "Eyes, 2024-01-01, 1, 700, 700, None, 1.0, 1",
        "Eyes, 2024-03-01, 2, 50, 750, -650, 1.0, 1",
        "Eyes, 2025-01-01, 1, 750, 1500, 700, 0.5, 1",
        "None, 2025-01-01, 1, 750, 750, None, 0.5, 1",
        "Eyes, 2025-12-01, 1, None, 1500, None, None, 1",
    ],
    "stream_monthly_departments": [
        "Eyes, 2024-01-01, 1, 700, 2.0, 1, 0",
        "Eyes, 2024-03-01, 2, 50, 5.0, 0, 0",
        "Eyes, 2025-01-01, 1, 750, None, 0, 0",
        "None, 2025-01-01, 1, 750, None, 0, 1",
        "Eyes, 2025-12-01, 1, None, None, 0, 1",
    ],
    "stream_emergency_rate day(window_end) = 6 OR day(window_end) = 8": [
        "North, 2024-02-06, 1, 1, 100.0",
        "North, 2024-03-06, 2, 0, 0.0",
        "North, 2025-01-06, 1, 0, 0.0",
        "None, 2025-01-06, 1, 0, 0.0",
        "None, 2025-01-08, 1, 0, 0.0",
        "None, 2025-12-06, 1, 0, 0.0",
        "None, 2025-12-08, 1, 0, 0.0",
    ],
    "table_inventory table_type = 'VIEW' OR table_name IN ('fact_visits', 'dim_procedures')": [
        "spark_catalog, gold, fact_visits, BASE TABLE, 7",
        "spark_catalog, gold, dim_procedures, BASE TABLE, 0",
        "spark_catalog, gold, report_patients, VIEW, 3",
        "spark_catalog, gold, report_providers, VIEW, 5",
        "spark_catalog, gold, report_departments, VIEW, 3",
    ],
    "profile_columns column_name IN ('patient_id', 'patient_name', 'insurance_coverage')": [
        "fact_visits, patient_id, bigint, YES, 1",
        "fact_visits, insurance_coverage, decimal(10,2), YES, 6",
        "dim_patients, patient_id, bigint, NO, 0",
        "dim_patients, patient_name, string, YES, 1",
    ],
    "check_references": [
        "fact_visits, patient_id, 7, 1, 1, 1",
        "fact_visits, provider_id, 7, 0, 4, 3",
        "fact_visits, department_id, 7, 1, 1, 1",
        "fact_visits, diagnosis_id, 7, 5, 0, 0",
        "fact_visits, procedure_id, 7, 7, 0, 0",
        "fact_visits, insurance_id, 7, 4, 0, 0",
        "dim_patients, city_id, 3, 0, 1, 1",
    ],
    "check_visit_rules": [
        "5, emergency_visit",
        "5, stay_not_inpatient",
        "6, discharge_before_admission",
        "7, score_range",
        "7, room_without_admission",
    ],
    "repeated_visits": ["3, 2, 2, 1, 2024-03-01, 25"],
    # Costs in the peer group are 25, 25, 50 and 750.
    "unusual_visit_costs": ["4, None, None, 750, 25, 50"],
    "spelling_variants": ["gender, f , 1, F", "emergency_visit, yes, 1, Yes"],
    "provider_case_mix": [
        "1, 1, 700, 700.0, 1.0",
        f"2, 2, 50, 425.0, {50 / 425}",
        f"3, 1, 750, 212.5, {750 / 212.5}",
        "4, 1, 750, 750.0, 1.0",
        f"5, 1, 50, 212.5, {50 / 212.5}",
    ],
    "billing_change_drivers": ["Eyes, 2025, 750, 750, -500.0, 500.0, 0.0"],
    "room_charges": ["Eyes, Ward, 1, 2, 20, 700", "Eyes, None, 1, 0, None, 750"],
    # The two dated bills are exactly 30 and 365 days old.
    "pending_payment_ageing": [
        "Alder, 0-30, 1, None, None, None",
        "Alder, 91-365, 1, 750, 800.00, -50.00",
        "Alder, Undated, 1, 50, 0.00, 50.00",
    ],
    "billing_cube rolled_up IN (15, 11, 7)": [
        "15, None, None, None, None, 7, 3, 2300, 5.75",
        "11, None, North, None, None, 5, 2, 1550, 5.75",
        "11, None, None, None, None, 2, 1, 750, None",
        "7, 2024, None, None, None, 3, 1, 750, 4.0",
        "7, 2025, None, None, None, 3, 2, 1500, None",
        "7, None, None, None, None, 1, 1, 50, 11.0",
    ],
    "top_providers_by_region": [
        "North, 3, None, 1, 750, 1",
        "North, 1, Dr A, 1, 700, 2",
        "North, 2, Dr A, 2, 50, 3",
        "North, 5, None, 1, 50, 3",
        "None, 4, None, 2, 750, 1",
    ],
    "patient_visit_history": [
        "1, 1, 2024-01-31, 1, None, 700, Low value",
        "2, 1, 2024-03-01, 2, 30, 725, Low value",
        "3, 1, 2024-03-01, 3, 0, 750, Mid value",
        "4, 1, 2025-01-01, 4, 306, 1500, High value",
        "6, 9, 2025-12-02, 1, None, None, Low value",
    ],
    "patient_segment_moves": [
        "2024, New, Mid value, 1, 750",
        "2025, Mid value, High value, 1, 750",
        "2025, New, Low value, 1, None",
    ],
    "patient_cohorts": [
        "2024-01-01, 0, 1, 1, 1.0, 700",
        "2024-01-01, 2, 1, 1, 1.0, 50",
        "2024-01-01, 12, 1, 1, 1.0, 750",
        "2025-12-01, 0, 1, 1, 1.0, None",
    ],
    "department_transitions": [
        f"Eyes, Eyes, 2, 15.0, {2 / 3}",
        f"Eyes, None, 1, 306.0, {1 / 3}",
    ],
    "stay_percentiles": ["Flu, 2, 0, 2, 2, 0"],
}


def make_visit_line(day, cost):
    return f"{day},1,,,,,,,{cost}" + "," * 11


DELIVERIES = {
    1: {
        "visits.csv": [
            "header",
            *[make_visit_line("1/5/2024", 7)] * 2,
            make_visit_line("2/30/2024", " "),
        ],
        "patients.csv": ["header", "1,Ann,F,99,1,A", "1,Ann,F,30,1,A"],
    },
    2: {"patients.csv": ["header", "01,Ann,F,30,1,A\r"]},
    4: {
        "visits.csv": [
            "names",
            make_visit_line("01/05/2024", "+7"),
            make_visit_line("1/5/2024", "N/A"),
            "x",
        ],
        "patients.csv": ["header", "1,Ann,F,,1,A"],
    },
}
EXPECTED |= {
    "refresh_changes": [
        "1, 2024-01-01, 0, 2, 0",
        "1, None, 0, 1, 0",
        "4, 2024-01-01, 1, 1, 1",
        "4, None, 0, 0, 1",
    ],
    "conversion_losses column_name IN ('date_of_visit', 'treatment_cost')": [
        "1, date_of_visit, 0, 2, 1",
        "1, treatment_cost, 1, 2, 0",
        "4, date_of_visit, 0, 2, 0",
        "4, treatment_cost, 0, 1, 1",
    ],
    "patient_record_history": [
        "1, 1, Ann, F, 30, 1, A, 1, 4",
        "1, 2, Ann, F, None, 1, A, 4, None",
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    folder = write_warehouse(tmp_path_factory.mktemp("worked"), VISITS, DIMENSIONS)
    return write_landing_tables(folder, DELIVERIES)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_query_returns_expected_rows(spark, worked_dir, case):
    name, _, condition = case.partition(" ")
    rows = collect_rows(QUERIES[name](spark, worked_dir).filter(condition or "true"))
    assert sorted(", ".join(map(str, row)) for row in rows) == sorted(EXPECTED[case])


def test_case_mix_ratio_is_null_when_expected_costs_sum_to_zero(spark, tmp_path):
    visits = [make_visit(None, 1, 1, 1, cost, diagnosis_id=1) for cost in [1] + [0] * 9]
    visits.append(make_visit(None, 1, 1, 1, -1, diagnosis_id=2))
    case_mix_df = QUERIES["provider_case_mix"](spark, write_warehouse(tmp_path, visits))
    assert collect_rows(case_mix_df) == [(1, 11, 0, 0.0, None)]


def test_price_effect_requires_same_case_type_in_consecutive_years(spark, tmp_path):
    bills = [(2021, 1, 5), (2023, 1, 10), (2023, 2, 30)]
    bills += [(2024, 1, 15), (2024, 1, 15), (2024, 3, 50)]
    visits = [
        make_visit(date(year, 1, 1), 1, 1, 1, cost, diagnosis_id=n)
        for year, n, cost in bills
    ]
    drivers_df = QUERIES["billing_change_drivers"](
        spark, write_warehouse(tmp_path, visits)
    )
    assert collect_rows(drivers_df) == [(None, 2024, 80, 40, 20.0, 10.0, 10.0)]
