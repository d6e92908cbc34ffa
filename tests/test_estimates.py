"""Test that approximate aggregates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.support import connect_duckdb, collect_rows
from wardlight.plans import estimates
from wardlight.specs import spec_sql

VISITS = f"({spec_sql('described_visits')})"

pytestmark = pytest.mark.parametrize(
    "folder", ["empty_dir", "awkward_dir", "large_dir"], indirect=True
)


def index_by_key(rows, num_key_columns):
    by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_unique_patients(spark, folder):
    query = f"""
        SELECT grouping(department, visit_year), department, visit_year,
            count(*), count(DISTINCT patient_id)
        FROM (SELECT *, year(date_of_visit) AS visit_year FROM {VISITS})
        WHERE visit_year IS NOT NULL
        GROUP BY CUBE (department, visit_year)
        HAVING count(*) > 0
    """
    exact = index_by_key(connect_duckdb(folder).sql(query).fetchall(), 3)
    estimated = index_by_key(
        collect_rows(estimates.approx_unique_patients(spark, folder)), 3
    )
    assert estimated.keys() == exact.keys()
    for key, (visit_count, patient_count) in exact.items():
        assert estimated[key] == (
            visit_count,
            pytest.approx(patient_count, rel=0.05, abs=2),
        )


def test_cost_percentiles(spark, folder):
    query = f"""
        SELECT department, service_type, list(visit_cost ORDER BY visit_cost)
        FROM {VISITS} WHERE visit_cost IS NOT NULL GROUP BY ALL
    """
    exact = index_by_key(connect_duckdb(folder).sql(query).fetchall(), 2)
    estimated = index_by_key(
        collect_rows(estimates.approx_cost_percentiles(spark, folder)), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (costs,) in exact.items():
        count, *quantiles = estimated[key]
        assert count == len(costs) and quantiles == sorted(quantiles)
        for probability, cost in zip((0.5, 0.9, 0.99), quantiles):
            assert cost in costs
            assert bisect_left(costs, cost) <= (probability + 0.002) * count + 1
            assert bisect_right(costs, cost) >= (probability - 0.002) * count - 1


def test_shared_patients(spark, folder):
    query = """
        SELECT department_id, list(patient_id)
        FROM fact_visits JOIN dim_departments USING (department_id)
        WHERE patient_id IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    patients = {
        department: set(ids)
        for department, ids in connect_duckdb(folder).sql(query).fetchall()
    }
    estimated = index_by_key(
        collect_rows(estimates.approx_shared_patients(spark, folder)), 2
    )
    assert estimated.keys() == set(combinations(patients, 2))
    for (a, b), (union_size, intersection_size) in estimated.items():
        exact = len(patients[a] | patients[b]), len(patients[a] & patients[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.03 * exact[0])
        )
        assert 0 <= intersection_size <= union_size
