"""Tests for models: holdout accuracy, temporal data leakage and valid output on edge cases."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_rows,
    without_broadcasts,
    write_warehouse,
)
from wardlight.models.clusters import patient_clusters
from wardlight.models.forecasts import forecast_department_visits
from wardlight.models.predictions import (
    predict_length_of_stay,
    predict_pending_payment,
    predict_readmission,
)
from wardlight.models.satisfaction import adjusted_provider_satisfaction
from wardlight.operators.matrices import MAX_DIRECT_UNKNOWNS
from wardlight.schema import DEPARTMENTS, DIMENSIONS
from wardlight.specs import spec_sql

# Per model: reference SQL for all columns except the prediction, and the prediction's upper bound.
OBSERVED = {
    predict_length_of_stay: (
        f"""SELECT visit_id, if(stay_days >= 0, stay_days, NULL) AS actual_days
        FROM ({spec_sql("priced_visits")}) WHERE admitted_date >= '2025-01-01'""",
        365,
    ),
    predict_pending_payment: (
        """SELECT visit_id,
            CASE payment_status WHEN 'Pending' THEN true WHEN 'Paid' THEN false END AS is_pending
        FROM fact_visits WHERE date_of_visit >= '2025-01-01'""",
        1,
    ),
    predict_readmission: (
        f"""SELECT visit_id, readmitted
        FROM ({spec_sql("stay_outcomes")}) WHERE discharge_date >= '2025-01-01'""",
        1,
    ),
    forecast_department_visits: (
        """SELECT department_id, make_date(2025, month_no, 1) AS visit_month,
            count(*) FILTER (date_trunc('month', date_of_visit) = make_date(2025, month_no, 1))
                AS actual_visits,
            count(*) FILTER (date_trunc('month', date_of_visit) = make_date(2024, month_no, 1))
                AS prior_year_visits
        FROM (SELECT *, unnest(range(1, 13)) AS month_no FROM fact_visits)
        JOIN dim_departments USING (department_id)
        GROUP BY department_id, month_no HAVING min(date_of_visit) < '2025-01-01'""",
        10**6,
    ),
}
ON_SUPPLIED_TABLES = pytest.mark.parametrize(
    "folder", ["medium_dir", "large_dir"], indirect=True
)


def make_stay(admitted_date, stay_days, status):
    return {
        **dict.fromkeys(["date_of_visit", "admitted_date"], admitted_date),
        **dict.fromkeys(["patient_id", "department_id"], 1),
        "discharge_date": admitted_date.replace(day=admitted_date.day + stay_days),
        "payment_status": status,
        "service_type": status,
    }


@pytest.fixture
def without_history_dir(tmp_path):
    return write_warehouse(
        tmp_path, [make_stay(date(2025, 2, 1), 3, "Paid")], {DEPARTMENTS: [(1, "A")]}
    )


@pytest.fixture
def one_outcome_dir(tmp_path):
    visits = [make_stay(date(year, 2, 1), 0, "Paid") for year in (2010, 2011, 2025)]
    return write_warehouse(tmp_path, visits, {DEPARTMENTS: [(1, "A")]})


@pytest.fixture
def separable_dir(tmp_path):
    visits = [
        make_stay(date(2024, 2, 1), 1, "Paid"),
        make_stay(date(2024, 2, 9), 8, "Pending"),
    ]
    visits += [make_stay(date(2025, 1, 1), 2, None)]
    return write_warehouse(tmp_path, visits, {DEPARTMENTS: [(1, "A")]})


@pytest.mark.parametrize(
    "folder",
    [
        "empty_dir",
        "without_history_dir",
        "one_outcome_dir",
        "separable_dir",
        "awkward_dir",
    ],
    indirect=True,
)
@pytest.mark.parametrize("model", OBSERVED)
def test_every_row_has_prediction_within_bounds(spark, folder, model):
    expected_sql, upper_bound = OBSERVED[model]
    with without_broadcasts(spark):
        result_df = model(spark, folder)
        assert_matches_sql(result_df.drop(result_df.columns[-1]), folder, expected_sql)
        assert all(0 <= row[-1] <= upper_bound for row in result_df.collect())


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@ON_SUPPLIED_TABLES
def test_length_of_stay_beats_median_baseline(spark, folder):
    query = f"""SELECT median(stay_days) FROM ({spec_sql("priced_visits")})
        WHERE stay_days >= 0 AND discharge_date < '2025-01-01'"""
    [(median,)] = connect_duckdb(folder).sql(query).fetchall()
    result_pdf = predict_length_of_stay(spark, folder).toPandas().dropna()
    mae = (result_pdf.predicted_days - result_pdf.actual_days).abs().mean()
    assert mae <= 0.85 * (median - result_pdf.actual_days).abs().mean()


@ON_SUPPLIED_TABLES
def test_payment_risk_meets_auc_threshold(spark, folder):
    result_pdf = predict_pending_payment(spark, folder).toPandas().dropna()
    assert area_under_curve(result_pdf.is_pending, result_pdf.pending_risk) >= 0.68


@ON_SUPPLIED_TABLES
def test_readmission_risk_meets_auc_threshold(spark, folder):
    result_pdf = predict_readmission(spark, folder).toPandas()
    assert area_under_curve(result_pdf.readmitted, result_pdf.readmission_risk) >= 0.70


@ON_SUPPLIED_TABLES
def test_forecast_beats_prior_year_baseline(spark, folder):
    result_pdf = forecast_department_visits(spark, folder).toPandas()
    total_error = (result_pdf.forecast_visits - result_pdf.actual_visits).abs().sum()
    assert (
        total_error
        <= 0.95 * (result_pdf.prior_year_visits - result_pdf.actual_visits).abs().sum()
    )


def test_length_of_stay_distinguishes_rare_diagnoses_at_high_cardinality(
    spark, tmp_path
):
    def make_coded_stay(code, stay_days, year=2024):
        return {**make_stay(date(year, 2, 1), stay_days, "Paid"), "diagnosis_id": code}

    visits = [make_coded_stay(code, 3) for code in range(4_200)] * 21 + [
        make_coded_stay(-1, 1),
        make_coded_stay(-2, 20),
    ] * 20
    visits += [make_coded_stay(-1, 1, 2025), make_coded_stay(-2, 20, 2025)]
    result_df = predict_length_of_stay(spark, write_warehouse(tmp_path, visits))
    predicted = {row.actual_days: row.predicted_days for row in result_df.collect()}
    assert predicted[1] < 1.3 and predicted[20] > 15


def test_forecast_handles_stale_history(spark, tmp_path):
    visits = [make_stay(date(2020, month, 1), 0, "Paid") for month in range(1, 13)] * 50
    warehouse = write_warehouse(tmp_path, visits, {DEPARTMENTS: [(1, "A")]})
    forecasts = [
        row[-1] for row in collect_rows(forecast_department_visits(spark, warehouse))
    ]
    assert forecasts == pytest.approx([50] * 12)


@pytest.mark.parametrize(
    "model, changed_visits",
    [
        (
            predict_length_of_stay,
            """SELECT * REPLACE (
                discharge_date + if(admitted_date >= '2025-01-01', 9, 0) AS discharge_date,
                1 AS treatment_cost, 'Paid' AS payment_status, 1::SMALLINT AS satisfaction_score
            ) FROM fact_visits WHERE admitted_date < '2025-07-01'""",
        ),
        (
            predict_pending_payment,
            """SELECT * REPLACE (
                if(date_of_visit >= '2025-01-01', 'Pending', payment_status) AS payment_status
            ) FROM fact_visits""",
        ),
        (
            predict_readmission,
            "SELECT * FROM fact_visits WHERE admitted_date < '2025-02-01'",
        ),
        (
            forecast_department_visits,
            "SELECT * FROM fact_visits WHERE year(date_of_visit) < 2025",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_future_data_does_not_leak_into_predictions(
    spark, medium_dir, tmp_path, model, changed_visits
):
    connection = connect_duckdb(medium_dir)
    connection.execute(f"COPY ({changed_visits}) TO '{tmp_path}/fact_visits.parquet'")
    for table in DIMENSIONS:
        connection.execute(f"COPY {table.name} TO '{tmp_path}/{table.name}.parquet'")
    num_key_columns = 2 if model is forecast_department_visits else 1
    original, changed = (
        {row[:num_key_columns]: row[-1] for row in collect_rows(model(spark, folder))}
        for folder in (medium_dir, tmp_path)
    )
    assert changed and changed == pytest.approx(
        {key: original[key] for key in changed}, rel=1e-9
    )


def within_cluster_error(points, labels):
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def fit_k_means(points, seed):
    centroids, labels = (
        np.random.default_rng(seed).choice(points, 5, replace=False),
        None,
    )
    while True:
        new_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )


@pytest.mark.parametrize(
    "folder", ["awkward_dir", "small_dir", "medium_dir", "large_dir"], indirect=True
)
def test_cluster_inertia_is_close_to_best_of_ten_k_means_runs(spark, folder):
    clusters_df = patient_clusters(spark, folder)
    patients_sql = f"""SELECT patient_id, total_visits, total_spend, recency_months
        FROM ({spec_sql("report_patients")}) WHERE patient_id IS NOT NULL"""
    assert_matches_sql(clusters_df.drop("cluster_id"), folder, patients_sql)

    result_pdf = clusters_df.toPandas()
    spend = result_pdf.total_spend.fillna(0).clip(lower=0)
    features = [
        np.log1p(result_pdf.total_visits),
        np.log1p(spend),
        result_pdf.recency_months,
    ]
    points = np.column_stack(features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    best_inertia = min(
        within_cluster_error(points, fit_k_means(points, seed)) for seed in range(10)
    )
    assert set(result_pdf.cluster_id) == set(range(5))
    assert (
        within_cluster_error(points, result_pdf.cluster_id.to_numpy())
        <= 1.15 * best_inertia
    )
    assert result_pdf.groupby(list(points.T)).cluster_id.nunique().max() == 1


@pytest.mark.parametrize(
    "spends",
    [[], [5], [5, 5, 5], [0, 9, 9], [0, *(10**6 + step for step in (0, 1, 2, 3, 3))]],
)
def test_small_inputs_get_one_cluster_per_distinct_point(spark, tmp_path, spends):
    visits = [
        {
            "patient_id": patient_id,
            "date_of_visit": date(2025, 1, 1),
            "treatment_cost": spend,
            "medication_cost": 0,
        }
        for patient_id, spend in enumerate(spends)
    ]
    rows = patient_clusters(spark, write_warehouse(tmp_path, visits)).collect()
    assert len(rows) == len(spends)
    assert len({row.cluster_id for row in rows}) == len(set(spends))
    assert len({(row.total_spend, row.cluster_id) for row in rows}) == len(set(spends))


@pytest.fixture
def many_codes_dir(tmp_path):
    """Write a warehouse with enough diagnosis codes to exceed the direct solver's limit."""
    num_codes = MAX_DIRECT_UNKNOWNS + 100
    visits = [
        dict(provider_id=n % 3, diagnosis_id=n % num_codes, satisfaction_score=n % 7)
        for n in range(3_000)
    ]
    return write_warehouse(tmp_path, visits)


@pytest.mark.parametrize(
    "folder", ["awkward_dir", "small_dir", "many_codes_dir"], indirect=True
)
def test_adjusted_satisfaction_matches_dense_ridge_regression(spark, folder):
    query = """SELECT provider_id, diagnosis_id, satisfaction_score::DOUBLE AS score
        FROM fact_visits
        WHERE provider_id IS NOT NULL AND satisfaction_score BETWEEN 1 AND 10"""
    visits_pdf = connect_duckdb(folder).sql(query).df()
    provider_dummies = pd.get_dummies(visits_pdf.provider_id, dtype=float)
    design = np.hstack(
        [
            provider_dummies,
            pd.get_dummies(visits_pdf.diagnosis_id, dummy_na=True, dtype=float),
        ]
    )
    mean = visits_pdf.score.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (visits_pdf.score - mean),
    )
    result = {
        row[0]: row[1:]
        for row in collect_rows(adjusted_provider_satisfaction(spark, folder))
    }
    assert len(result) == len(provider_dummies.columns)
    for (provider_id, scores), effect in zip(
        visits_pdf.groupby("provider_id").score, effects
    ):
        expected = (len(scores), scores.mean(), mean + effect)
        assert all(map(math.isclose, result[provider_id], expected))


def test_adjusted_satisfaction_is_empty_without_scores(spark, empty_dir):
    assert adjusted_provider_satisfaction(spark, empty_dir).count() == 0
