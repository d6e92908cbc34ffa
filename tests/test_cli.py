"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from tests.example import DELIVERY
from tests.support import write_csv
from wardlight.cli import main
from wardlight.registry import named_queries


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        capsys.readouterr()
        return main([str(arg) for arg in args]), capsys.readouterr().out

    return run_cli


def test_load_query_and_export(spark, run, tmp_path):
    warehouse = tmp_path / "warehouse"
    exit_code, output = run("load", write_csv(tmp_path / "7", DELIVERY), warehouse)
    assert exit_code == 0 and json.loads(output)["loaded_delivery"] == 7

    _, output = run("top_diagnoses", warehouse, "--n", 1)
    assert "Sprain" in output and "Migraine" not in output
    _, output = run("sql", warehouse, "SELECT sum(total_billed) FROM report_providers")
    assert "3750" in output

    run(
        "report_patients",
        warehouse,
        "--as-of",
        "2025-04-01",
        "--export",
        tmp_path / "export",
    )
    exported_df = spark.read.parquet(str(tmp_path / "export"))
    assert sorted(row.recency_months for row in exported_df.collect()) == [
        1,
        2,
        3,
        11,
        12,
    ]

    run("load", tmp_path / "7", warehouse)
    _, output = run("superseded", warehouse)
    assert output.splitlines() == [str(path) for path in warehouse.glob("v1-*")]


def test_load_fails_when_delivery_is_rejected(run, tmp_path):
    source = write_csv(tmp_path / "csv", {**DELIVERY, "cities.csv": []})
    exit_code, output = run("load", source, tmp_path / "warehouse")
    assert exit_code == 1
    assert json.loads(output)["refused"] == {
        "1": ["dim_cities: the file is missing or empty"]
    }


def test_missing_warehouse_is_reported_without_traceback(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("kpi_summary", tmp_path / "nowhere")
    assert "nowhere/fact_visits.parquet" in capsys.readouterr().err


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(named_queries()) <= set(capsys.readouterr().out.split())
