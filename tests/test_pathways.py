"""Tests for patient pathways, using small datasets with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    collect_rows,
    write_warehouse,
)
from wardlight.pathways import comorbidity
from wardlight.pathways.comorbidity import diagnosis_pairs
from wardlight.pathways.networks import care_networks
from wardlight.pathways.patients import follow_up_attendance, frequent_attenders
from wardlight.pathways.readmissions import (
    provider_readmission_ratios,
    readmission_curves,
    readmission_rates,
)
from wardlight.pathways.regions import diagnosis_surges, standardised_admission_rates
from wardlight.schema import CITIES, PATIENTS


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def make_visit(patient_id, offset, **columns):
    return {"patient_id": patient_id, "date_of_visit": day(offset), **columns}


def make_readmission_visits(patient_id, discharge_offset, gap_days, provider=1):
    """Return a same-day stay and, unless ``gap_days`` is None, a readmission with no discharge."""
    stay = {
        "patient_id": patient_id,
        "provider_id": provider,
        "admitted_date": day(discharge_offset),
    }
    visits = [{**stay, "discharge_date": day(discharge_offset)}]
    if gap_days is not None:
        visits.append({**stay, "admitted_date": day(discharge_offset + gap_days)})
    return visits


def test_readmission_window_is_one_to_thirty_days_after_discharge(spark, tmp_path):
    visits = [
        row for gap in (0, 1, 30, 31) for row in make_readmission_visits(gap, 0, gap)
    ]
    rates_df = readmission_rates(spark, write_warehouse(tmp_path, visits))
    assert collect_rows(rates_df) == [(None, 2024, 4, 2, Decimal("50.0"))]


def test_readmission_ratios_compare_providers_with_same_case_mix(spark, tmp_path):
    visits = [*make_readmission_visits(1, 0, 5), *make_readmission_visits(2, 0, 5)]
    visits += [
        *make_readmission_visits(3, 0, None, provider=2),
        *make_readmission_visits(4, 0, None, provider=2),
    ]
    ratios_df = provider_readmission_ratios(spark, write_warehouse(tmp_path, visits))
    assert_same_rows(
        collect_rows(ratios_df),
        [(1, 2, 2, 1.0, 2.0, 2**0.5), (2, 2, 0, 1.0, 0.0, -(2**0.5))],
    )


def test_readmission_curves_censor_recent_discharges(spark, tmp_path):
    visits = [
        *make_readmission_visits(1, 0, 2),
        *make_readmission_visits(2, 0, 10),
        *make_readmission_visits(3, 0, None),
    ]
    visits += make_readmission_visits(4, 95, 9)
    curve_df = readmission_curves(
        spark, write_warehouse(tmp_path, visits), as_of=day(100)
    )
    assert_same_rows(
        collect_rows(curve_df), [(None, 2, 4, 1, 0.25), (None, 10, 2, 1, 0.625)]
    )


def test_attendance_requires_later_visit_within_a_week_of_follow_up_date(
    spark, tmp_path
):
    return_offsets = {1: 12, 2: 13, 3: 27, 4: 28}
    visits = [
        make_visit(patient_id, 0, provider_id=patient_id, follow_up_date=day(20))
        for patient_id in return_offsets
    ]
    visits += [
        make_visit(patient_id, offset) for patient_id, offset in return_offsets.items()
    ]
    visits += [make_visit(5, 0, provider_id=5, follow_up_date=day(3)), make_visit(5, 0)]
    attendance_df = follow_up_attendance(spark, write_warehouse(tmp_path, visits))
    attended_by_provider = dict(
        collect_rows(attendance_df.select("provider_id", "kept_bookings"))
    )
    assert attended_by_provider == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def test_frequent_attendance_is_counted_within_a_rolling_year(spark, tmp_path):
    offsets = {1: [0, 0, 100, 200, 364, 365], 2: [0, 1, 100, 200, 365]}
    visits = [
        make_visit(patient_id, offset, emergency_visit="Yes")
        for patient_id in offsets
        for offset in offsets[patient_id]
    ]
    visits.append(make_visit(2, 300, emergency_visit="No"))
    attenders_df = frequent_attenders(spark, write_warehouse(tmp_path, visits))
    assert collect_rows(attenders_df) == [(1, 5, day(364), day(364))]


def test_provider_link_requires_five_distinct_patients(spark, tmp_path):
    visits = [
        make_visit(patient_id, offset, provider_id=1 + (patient_id + offset) % 2)
        for patient_id in range(5)
        for offset in (0, 1)
    ]
    visits += [
        make_visit(9, offset, provider_id=2 + offset % 2) for offset in range(20)
    ]
    networks_df = care_networks(spark, write_warehouse(tmp_path, visits))
    assert sorted(collect_rows(networks_df)) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]


def test_diagnosis_pairs_count_patients_not_visits(spark, tmp_path):
    diagnoses = {1: [10, 20, 20, 30], 2: [10, 20], 3: [10], 4: [40], 5: [30]}
    visits = [
        make_visit(patient_id, 0, diagnosis_id=code)
        for patient_id in diagnoses
        for code in diagnoses[patient_id]
    ]
    pairs_df = diagnosis_pairs(spark, write_warehouse(tmp_path, visits))
    assert_same_rows(collect_rows(pairs_df), [(10, 20, 3, 2, 2, 2 * 5 / (3 * 2))])


def test_diagnosis_pairs_scale_linearly_for_patient_with_many_codes(
    spark, tmp_path, monkeypatch
):
    sparse_product = comorbidity.sparse_product
    product_counts = []

    def sparse_product_spy(df, **kwargs):
        product_counts.append(
            df.selectExpr("sum(size(leads) * size(items))").first()[0]
        )
        return sparse_product(df, **kwargs)

    monkeypatch.setattr(comorbidity, "sparse_product", sparse_product_spy)
    visits = [
        make_visit(patient_id, 0, diagnosis_id=code)
        for code in range(3_000)
        for patient_id in (-1, code)
    ]
    visits.append(make_visit(5, 0, diagnosis_id=9))
    pairs_df = diagnosis_pairs(spark, write_warehouse(tmp_path, visits))
    assert_same_rows(collect_rows(pairs_df), [(5, 9, 2, 3, 2, 2 * 3_001 / 6)])
    assert product_counts == [4]


def test_diagnosis_pairs_are_exact_for_large_overlapping_code_sets(spark, tmp_path):
    codes = {1: range(400), 2: range(200, 600), 3: range(350, 500)}
    codes |= {4: [0, 210, 360, 599], 5: [0, 1]}
    visits = [
        make_visit(patient_id, 0, diagnosis_id=code)
        for patient_id in codes
        for code in codes[patient_id]
    ]
    pairs_df = diagnosis_pairs(spark, write_warehouse(tmp_path, visits))
    assert_matches_spec(pairs_df, tmp_path, "diagnosis_pairs")


def test_surge_must_exceed_eight_week_mean_plus_three_stddevs(spark, tmp_path):
    # Code 1 equals its threshold of 2 + 3 * 2, and code 2 exceeds it by one.
    # Code 3 spikes before eight calendar weeks of baseline are available.
    weekly_counts = {
        1: [4, 0] * 4 + [8],
        2: [4, 0] * 4 + [9],
        3: [0] * 7 + [9],
        4: [0] * 8 + [4],
    }
    visits = [
        make_visit(patient_id, 7 * week + weekday, diagnosis_id=code)
        for code, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for patient_id in range(count)
        for weekday in (0, 6)
    ]
    surges_df = diagnosis_surges(spark, write_warehouse(tmp_path, visits))
    assert collect_rows(surges_df) == [(None, 2, day(56), 9, 2.0, 2.0)]


def test_standardised_rates_weight_age_groups_by_total_population(spark, tmp_path):
    ages_and_cities = [(29, 1), (60, 1), (20, 2), (20, 9), (None, 1)]
    patients = [
        (patient_id, None, None, *age_and_city)
        for patient_id, age_and_city in enumerate(ages_and_cities)
    ]
    visits = [
        make_visit(patient_id, 0, admitted_date=day(offset))
        for patient_id, offset in [(1, 0), (1, 9), (4, 400)]
    ]
    dimensions = {PATIENTS: patients, CITIES: [(1, "A", "North"), (2, "B", None)]}
    rates_df = standardised_admission_rates(
        spark, write_warehouse(tmp_path, visits, dimensions)
    )
    expected = [("North", 2024, 2, 2, 1000.0, 500.0), (None, 2024, 2, 0, 0.0, 0.0)]
    assert_same_rows(collect_rows(rates_df), expected)
