"""End-to-end tests from CSV input to hand-calculated results, checking order where specified."""

from datetime import date

import pytest

from tests.example import DELIVERY
from tests.support import collect_rows, write_csv
from wardlight.ingest.refresh import load_warehouse
from wardlight.plans.reports import report_patients
from wardlight.registry import named_queries
from wardlight.schema import TABLES
from wardlight.sources.warehouse import Warehouse

EXPECTED_ORDERED = {
    "visit_date_range": ["2024-01-15, 2025-03-04, 14"],
    "patient_age_range": ["17, 63, 34"],
    "admission_window": ["2024-01-15, 2024-04-15, 4"],
    "headline_measures": ["3750, 9, 5, 468, 2.75, 3"],
    "kpi_summary": [
        "Total Visits, 9.00",
        "Total Patients Seen, 5.00",
        "Total Billed (Treat+Med), 3750.00",
        "Avg Visit Cost, 468.00",
        "Avg Satisfaction (1-10), 2.75",
        "Emergency Visits, 3.00",
        "Pending Payments, 2.00",
    ],
    "visits_by_department": [
        "Neurology, 4, 1750, 2.0",
        "Cardiology, 4, 1500, 3.5",
        "None, 1, 500, None",
    ],
    "visits_by_insurer": ["Birch, 6, 2752, 50.000000", "Alder, 3, 998, 100.006666"],
    "top_diagnoses": ["Sprain, 1751", "Migraine, 999", "Asthma, 500"],
    "top_cities": [
        "None, None, 3",
        "Northgate, North, 3",
        "Southby, South, 2",
        "Millbrook, North, 1",
    ],
    "provider_league": [
        "Provider A, 7, 2250, 2.6667, 28.6",
        "Provider B, 2, 1500, 3.0, 50.0",
    ],
    "running_billed": [
        "2024-01-01, 499, 249.5, 499, 249.5",
        "2024-02-01, 499, 499.0, 998, 374.25",
        "2024-04-01, 1001, 1001.0, 1999, 583.1667",
        "2024-05-01, 251, 251.0, 2250, 583.6667",
        "2025-01-01, 500, 500.0, 2750, 584.0",
        "2025-02-01, None, None, 2750, 375.5",
        "2025-03-01, 750, 750.0, 3500, 625.0",
    ],
    "month_over_month": [
        "2024-01-01, 499, None, None, First Month",
        "2024-02-01, 499, 499, 0, Flat",
        "2024-04-01, 1001, 499, 502, Up",
        "2024-05-01, 251, 1001, -750, Down",
        "2025-01-01, 500, 251, 249, Up",
        "2025-02-01, None, 500, None, Flat",
        "2025-03-01, 750, None, None, First Month",
    ],
    "department_vs_average": [
        "Neurology, 1750, 1250, 500, Above Average",
        "Cardiology, 1500, 1250, 250, Above Average",
        "None, 500, 1250, -750, Below Average",
    ],
    "visit_cost_bands": [
        "A. Under 250, 1",
        "B. 250-499, 4",
        "C. 500-749, 1",
        "D. 750-999, 1",
        "E. 1000+, 2",
    ],
    "patient_value_segments": [
        "Mid value, 3, 2250",
        "High value, 1, 1500",
        "Low value, 1, None",
    ],
    "age_group_summary": [
        "18-29, 4, 500, 3.5",
        "30-39, 2, 375, 2.0",
        "60+, 3, 500, 2.0",
    ],
    "report_departments": [
        "2, Neurology, 4, 3, 1750, 437, 2.00, 25.0, 25.0, 46.67 %",
        "1, Cardiology, 4, 2, 1500, 375, 3.50, 50.0, 25.0, 40.00 %",
        "None, None, 1, 1, 500, 500, None, 0.0, 0.0, 13.33 %",
    ],
}
EXPECTED_UNORDERED = {
    "load_row_counts": [
        "dim_cities, 3",
        "dim_patients, 5",
        "dim_providers, 3",
        "fact_visits, 9",
    ],
    "payment_status_share": ["Paid, 7, 77.8 %", "Pending, 2, 22.2 %"],
    "ranked_diagnoses": [
        "Asthma, 500, 3",
        "Fracture, 500, 3",
        "Migraine, 999, 2",
        "Sprain, 1751, 1",
    ],
    "report_providers": [
        "1, Provider A, Northland, 41, 2, 1, 499, 249, 4.50, 50.0, 1, 3, High satisfaction",
        "2, Provider B, Southland, 52, 2, 2, 1500, 750, 3.00, 50.0, 2, 3, Mid satisfaction",
        "3, Provider A, Northland, 38, 5, 4, 1751, 350, 1.75, 20.0, 1, None, Low satisfaction",
    ],
}


def collect_as_strings(df):
    return [
        ", ".join(
            str(round(value, 4) if isinstance(value, float) else value) for value in row
        )
        for row in df.collect()
    ]


@pytest.fixture(scope="module")
def warehouse_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    load_warehouse(spark, write_csv(folder / "csv", DELIVERY), folder / "warehouse")
    return folder / "warehouse"


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_ordered_results_match_expected(spark, warehouse_dir, name):
    assert (
        collect_as_strings(named_queries()[name](spark, warehouse_dir))
        == EXPECTED_ORDERED[name]
    )


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_unordered_results_match_expected(spark, warehouse_dir, name):
    assert (
        sorted(collect_as_strings(named_queries()[name](spark, warehouse_dir)))
        == EXPECTED_UNORDERED[name]
    )


def test_patient_report(spark, warehouse_dir):
    report_df = report_patients(spark, warehouse_dir, as_of=date(2025, 4, 1)).select(
        "patient_id",
        "total_visits",
        "total_spend",
        "recency_months",
        "avg_cost_per_visit",
        "value_segment",
    )
    assert sorted(collect_as_strings(report_df)) == [
        "1, 3, 1500, 12, 500, High value",
        "2, 2, 750, 11, 375, Mid value",
        "3, 1, 500, 3, 500, Low value",
        "4, 1, None, 2, None, Low value",
        "9, 1, 750, 1, 750, Mid value",
    ]


def test_crlf_and_lf_files_load_identically(spark, warehouse_dir, tmp_path):
    load_warehouse(
        spark, write_csv(tmp_path / "csv", DELIVERY, "\r\n"), tmp_path / "warehouse"
    )
    with_lf = Warehouse(spark, warehouse_dir)
    with_crlf = Warehouse(spark, tmp_path / "warehouse")
    for table in TABLES:
        assert collect_rows(with_crlf.table(table)) == collect_rows(
            with_lf.table(table)
        )
