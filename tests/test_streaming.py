"""Tests that stream output is unaffected by batch boundaries, arrival order, restarts or replays."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    assert_matches_spec,
    assert_matches_sql,
    settings,
    write_landing_tables,
    write_rows,
    write_warehouse,
)
from wardlight.registry import named_queries
from wardlight.schema import PATIENTS, VISITS
from wardlight.sources.upserts import CHANGES_TABLE
from wardlight.sources.versions import VersionedFolder, read_published
from wardlight.sources.warehouse import Warehouse
from wardlight.specs import spec_sql
from wardlight.streaming.departments import (
    read_monthly_departments,
    start_monthly_departments,
)
from wardlight.streaming.loading import read_quarantined_lines, stream_load_visits
from wardlight.streaming.patient_report import (
    STATE_STORE_SETTING,
    stream_patient_report,
)
from wardlight.streaming.runner import TriggerConfig

VISIT_STREAMS = [
    "stream_monthly_departments",
    "stream_patient_report",
    "stream_emergency_rate",
]
ONE_FILE_PER_BATCH = TriggerConfig(max_files_per_batch=1)


@pytest.fixture(scope="module")
def batches():
    visits = awkward.visits()
    random.Random(0).shuffle(visits)
    return [visits[start::4] for start in range(4)]


@pytest.fixture
def warehouse(tmp_path, batches):
    return write_warehouse(tmp_path / "warehouse", batches[0], awkward.DIMENSIONS)


def write_visit_file(warehouse, name, visits):
    path = warehouse / "fact_visits.parquet" / f"{name}.parquet"
    write_rows(path, VISITS.columns, visits)
    return path


@pytest.mark.parametrize("name", VISIT_STREAMS)
def test_output_is_up_to_date_after_each_run(spark, tmp_path, warehouse, batches, name):
    def run_and_compare():
        output_df = named_queries()[name](
            spark, warehouse, tmp_path / "target", ONE_FILE_PER_BATCH
        )
        assert_matches_spec(output_df, warehouse, name)

    run_and_compare()
    write_visit_file(warehouse, "second", batches[1])
    write_visit_file(warehouse, "empty", [])
    os.utime(
        write_visit_file(warehouse, "written-long-ago", batches[2]), (10**9, 10**9)
    )
    run_and_compare()
    run_and_compare()


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize("name", VISIT_STREAMS)
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    spark, tmp_path, warehouse, batches, monkeypatch, name, after_publishing
):
    write_visit_file(warehouse, "second", batches[1])
    write_visit_file(warehouse, "third", batches[2])
    original_publish = VersionedFolder.publish

    def fail_on_second_batch(folder, *args, **kwargs):
        is_second_batch = folder.latest() is not None
        if after_publishing or not is_second_batch:
            original_publish(folder, *args, **kwargs)
        if is_second_batch:
            raise InterruptedError("stopped by the test")

    stream_args = (spark, warehouse, tmp_path / "target", ONE_FILE_PER_BATCH)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(VersionedFolder, "publish", fail_on_second_batch)
        named_queries()[name](*stream_args)
    assert_matches_spec(named_queries()[name](*stream_args), warehouse, name)


@pytest.mark.parametrize("name", ["stream_patient_report", "stream_emergency_rate"])
def test_small_batch_prefilters_large_patient_table(
    spark, tmp_path, batches, monkeypatch, name
):
    extra_patients = [(patient_id,) for patient_id in range(10**6, 10**6 + 100_000)]
    dimensions = {
        **awkward.DIMENSIONS,
        PATIENTS: awkward.DIMENSIONS[PATIENTS] + extra_patients,
    }
    warehouse = write_warehouse(tmp_path, batches[0][:300], dimensions)
    filtered_dimensions = []
    original_with_table = Warehouse.with_table

    def spy_with_table(self, dimension, df):
        filtered_dimensions.append(dimension)
        return original_with_table(self, dimension, df)

    monkeypatch.setattr(Warehouse, "with_table", spy_with_table)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100_000}):
        assert_matches_spec(named_queries()[name](spark, warehouse), warehouse, name)
    assert filtered_dimensions == [PATIENTS]


@pytest.mark.parametrize("name", [*VISIT_STREAMS, "stream_load_visits"])
def test_stream_starts_with_no_input_files(spark, tmp_path, name):
    source = write_landing_tables(write_warehouse(tmp_path), {})
    for table in ("fact_visits", "visit_lines"):
        (source / f"{table}.parquet" / "part-0.parquet").unlink()
    assert named_queries()[name](spark, source).isEmpty()


def test_reusing_target_with_different_source_raises(
    spark, tmp_path, warehouse, small_dir
):
    named_queries()["stream_emergency_rate"](spark, warehouse, tmp_path / "target")
    with pytest.raises(FileExistsError, match="emergency-rate-on-table"):
        named_queries()["stream_emergency_rate"](spark, small_dir, tmp_path / "target")


def test_running_stream_picks_up_new_files(spark, tmp_path, warehouse, batches):
    target = tmp_path / "target"
    query = start_monthly_departments(
        spark, warehouse, target, TriggerConfig("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        hidden_file = write_visit_file(warehouse, "_being-written", batches[1])
        hidden_file.rename(hidden_file.with_name("second.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    output_df = read_monthly_departments(spark, target)
    assert_matches_spec(output_df, warehouse, "stream_monthly_departments")


def test_patient_report_upserts_only_changed_patients(
    spark, tmp_path, warehouse, batches
):
    target = tmp_path / "target"
    stream_patient_report(spark, warehouse, target)
    visit = next(visit for visit in batches[1] if visit.get("date_of_visit"))
    write_visit_file(warehouse, "second", [visit])
    stream_patient_report(spark, warehouse, target)
    changed_rows = read_published(spark, target, CHANGES_TABLE).collect()
    assert [row.patient_id for row in changed_rows] == [visit["patient_id"]]
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_visit_lines_are_loaded_or_quarantined_exactly_once(spark, tmp_path):
    source = tmp_path / "landed"
    target = tmp_path / "target"
    first, second, *rest = awkward.deliveries().items()
    write_landing_tables(source, dict([first]), "first")
    write_landing_tables(source, dict(rest), "later")
    stream_load_visits(spark, source, target, ONE_FILE_PER_BATCH)

    # Delete the last batch's commit file to simulate a failure between the write and the commit.
    for commit_file in (target / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    write_landing_tables(source, dict([second]), "late")
    output_df = stream_load_visits(spark, source, target, ONE_FILE_PER_BATCH)

    assert_matches_spec(output_df, source, "stream_load_visits")
    malformed_lines_sql = f"""
        SELECT delivery_id, line_no, line_text
        FROM visit_lines JOIN ({spec_sql("stage_csv")}) USING (delivery_id, line_no)
        WHERE file_name = 'visits.csv' AND NOT well_formed
    """
    assert read_quarantined_lines(spark, target).count() == 3
    assert_matches_sql(
        read_quarantined_lines(spark, target), source, malformed_lines_sql
    )
