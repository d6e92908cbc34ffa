"""Tests that exact queries match the schema and rows of their SQL specifications."""

import pytest

from tests.support import assert_matches_spec, settings
from wardlight import year_end
from wardlight.registry import named_queries
from wardlight.specs import spec_names

# The specifications use the year-end close as their as-of date.
QUERIES = {**named_queries(), "report_patients": year_end.report_patients}
# Tested separately because the SQL specs cannot express pseudonymization or Unicode edit distance.
CHECKED_IN_PYTHON = {"research_extract", "link_patient_records"}
QUERIES_WITH_SPECS = [name for name in named_queries() if name in spec_names()]


@pytest.mark.parametrize(
    "name",
    [
        "clean_visits",
        "kpi_summary",
        "report_departments",
        "seasonality",
        "billing_cube",
    ],
)
def test_results_are_independent_of_session_config(spark, awkward_dir, name):
    conf_overrides = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.caseSensitive": True,
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    with settings(spark, conf_overrides):
        assert_matches_spec(QUERIES[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.selectExpr("gender", "total_visits + 1 AS total_visits"),
        lambda df: df.selectExpr("gender", "int(total_visits) AS total_visits"),
        lambda df: df.filter("gender IS NOT NULL"),
    ],
    ids=["value", "type", "row"],
)
def test_spec_comparison_detects_mismatch(spark, small_dir, spoil):
    corrupted_df = spoil(named_queries()["visits_by_gender"](spark, small_dir))
    with pytest.raises(AssertionError):
        assert_matches_spec(corrupted_df, small_dir, "visits_by_gender")
