"""Tests for report views, published tables, versioning and intermediate storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests.example import DELIVERY
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    collect_rows,
    write_csv,
    write_rows,
    write_warehouse,
)
from wardlight import year_end
from wardlight.ingest import refresh
from wardlight.ingest.refresh import build_warehouse, load_warehouse, refresh_and_report
from wardlight.plans.analysis import SUMMARIES, run_analysis
from wardlight.plans.marts import DETAIL_TABLE, visit_detail_mart
from wardlight.plans.reports import publish_reports, report_definitions
from wardlight.registry import named_queries
from wardlight.schema import VISITS
from wardlight.sources.folders import Location
from wardlight.sources.scratch import materialize, release, get_shared_folder
from wardlight.sources.upserts import UpsertTable
from wardlight.sources.versions import VersionedFolder, read_published
from wardlight.sources.warehouse import Warehouse

VISIT = {"patient_id": 1, "date_of_visit": date(2020, 3, 15)}


def test_republishing_replaces_report_views(spark, awkward_dir, small_dir):
    publish_reports(spark, awkward_dir)
    year_end.publish_reports(spark, small_dir)
    for name in report_definitions():
        assert_matches_spec(spark.table(name), small_dir, name)


@pytest.mark.parametrize("name", report_definitions())
def test_report_is_registered_as_temp_view(spark, small_dir, name):
    spark.catalog.dropTempView(name)
    getattr(year_end, name, named_queries()[name])(spark, small_dir)
    assert_matches_spec(spark.table(name), small_dir, name)


@pytest.mark.parametrize("job", ["publish_reports", "report_patients"])
def test_views_use_latest_data_and_current_date(spark, tmp_path, job):
    named_queries()[job](spark, write_warehouse(tmp_path, [VISIT]))
    late_file = tmp_path / "fact_visits.parquet" / "late.parquet"
    write_rows(late_file, VISITS.columns, [{"visit_id": 2, **VISIT}])
    row = spark.sql("SELECT *, current_date() AS today FROM report_patients").first()
    assert row.total_visits == 2
    assert row.recency_months == 12 * (row.today.year - 2020) + row.today.month - 3


def test_database_views_are_shared_across_sessions_and_updated_on_refresh(
    spark, tmp_path
):
    def count_visits_in_new_session():
        report_df = spark.newSession().table("gold.report_providers")
        return report_df.selectExpr("sum(total_visits)").first()[0]

    target = tmp_path / "ware house"
    refresh_and_report(
        spark, write_csv(tmp_path / "1", DELIVERY), target, database="gold"
    )
    assert count_visits_in_new_session() == 9
    small_delivery = {**DELIVERY, "visits.csv": DELIVERY["visits.csv"][:3]}
    refresh_and_report(
        spark, write_csv(tmp_path / "2", small_delivery), target, database="gold"
    )
    assert count_visits_in_new_session() == 2
    assert len(spark.newSession().catalog.listTables("gold")) == 11


def test_load_repoints_all_views_and_retains_referenced_versions(
    spark, tmp_path, monkeypatch, caplog
):
    def get_visit_counts():
        views = ["ward.report_providers", "report_providers"]
        totals = [
            other_spark.table(view).selectExpr("sum(total_visits)").first()[0]
            for view in views
        ]
        return {other_spark.table("ward.fact_visits").count(), *totals}

    target = tmp_path / "it's here"
    other_spark = spark.newSession()
    small_csv_dir = write_csv(
        tmp_path / "2", {**DELIVERY, "visits.csv": DELIVERY["visits.csv"][:3]}
    )
    load_warehouse(spark, write_csv(tmp_path / "1", DELIVERY), target, database="ward")
    publish_reports(spark, target, database="ward")
    publish_reports(other_spark, target)
    assert get_visit_counts() == {9}
    build_warehouse(spark, small_csv_dir, target)
    assert get_visit_counts() == {2} and Warehouse(spark, target).held_delivery() == 2

    # If a load stops before repointing the views, the version they reference stays in use.
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "repoint_views", lambda warehouse: None)
        load_warehouse(spark, tmp_path / "1", target)
    assert "Delivery 1 replaces the later delivery 2" in caplog.text
    assert VersionedFolder(spark, target).superseded() == [str(*target.glob("v1-*"))]

    # A load must not repoint a database that has been reassigned to another warehouse.
    publish_reports(
        spark, write_warehouse(tmp_path / "other", [VISIT]), database="ward"
    )
    load_warehouse(spark, small_csv_dir, target)
    assert (
        get_visit_counts() == {1, 2}
        and len(VersionedFolder(spark, target).superseded()) == 3
    )


def test_analysis_queries_share_visit_scans(spark, small_dir, monkeypatch):
    original_write = DataFrameWriter.parquet
    scan_counts = []

    def count_scans(writer, path, **options):
        plan = writer._df._jdf.queryExecution().optimizedPlan().toString()
        scan_counts.append(plan.count("Relation [visit_id#"))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_scans)
    run_analysis(spark, small_dir)
    # One extra scan finds the top patients before their rows are written.
    assert 0 < sum(scan_counts) and sum(scan_counts) + len(SUMMARIES) + 1 <= 13


def test_mart_rebuild_is_idempotent(spark, tmp_path):
    warehouse = write_warehouse(tmp_path / "warehouse", [VISIT, VISIT])
    for _ in range(2):
        visit_detail_mart(spark, warehouse, tmp_path / "mart")
    assert read_published(spark, tmp_path / "mart", DETAIL_TABLE).count() == 2


def test_uncommitted_version_is_ignored_then_superseded(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    first_version = folder.publish({"numbers": spark.range(1)})
    orphan_dir = tmp_path / f"v2-{'f' * 32}"
    write_rows(
        orphan_dir / "numbers.parquet" / "part-0.parquet", {"id": "bigint"}, [(7,)] * 7
    )
    assert read_published(spark, tmp_path, "numbers").count() == 1
    assert folder.superseded() == []
    folder.publish({"numbers": spark.range(2)})
    assert read_published(spark, tmp_path, "numbers").count() == 2
    assert set(folder.superseded()) == {first_version.folder.path, str(orphan_dir)}


def test_run_deletes_only_its_own_versions(spark, tmp_path):
    VersionedFolder(spark, tmp_path).publish({"numbers": spark.range(1)})
    later_run = VersionedFolder(spark, tmp_path)
    for _ in range(4):
        later_run.publish({"numbers": spark.range(1)})
        later_run.discard_own()
    assert sorted(path.name[:2] for path in tmp_path.iterdir()) == ["v1", "v4", "v5"]


def test_upserts_keep_latest_value_per_key_across_compactions(spark, tmp_path):
    schema = "id bigint, value string"
    table = UpsertTable(spark, tmp_path, "id", schema, max_increments=2)
    expected = {}
    batches = [{1: "a", None: "b"}, {2: "c"}, {None: None}, {1: "d"}, {1: "d"}]
    batches += [{}, {3: "e"}, {2: "f"}]
    for batch in batches:
        table.upsert(spark.createDataFrame(list(batch.items()), schema))
        expected |= batch
        assert_same_rows(collect_rows(table.read()), expected.items())
        active_paths = {version.folder.path for version in table.versions.in_force()}
        assert len(active_paths) <= 2 and active_paths.isdisjoint(
            table.versions.superseded()
        )
    assert len(list(tmp_path.iterdir())) < len(batches)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_intermediate_tables_can_be_released(spark, small_dir):
    df = materialize(spark.range(3), "numbers")
    files = [Location(spark, file) for file in df.inputFiles()]
    release(df)
    assert not any(file.exists() for file in files)
    with pytest.raises(KeyError):
        release(Warehouse(spark, small_dir).table(VISITS))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
