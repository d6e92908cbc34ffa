"""Tests for CSV ingestion: line numbering, rejected deliveries, reruns and merges."""

import pytest

from tests import awkward
from tests.example import DELIVERY
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    physical_plan,
    collect_rows,
    settings,
    write_csv,
    write_landing_tables,
    write_rows,
)
from wardlight.ingest import merge, refresh, update
from wardlight.ingest.merge import merge_patients, rejected_patient_lines
from wardlight.ingest.refresh import build_warehouse, load_warehouse, refresh_and_report
from wardlight.operators.skew import HOT_KEY_ROWS
from wardlight.registry import named_queries
from wardlight.schema import CITIES, TABLES, VISITS
from wardlight.sources.deliveries import open_deliveries
from wardlight.sources.versions import read_published
from wardlight.sources.warehouse import Warehouse

SMALL_DELIVERY = {**DELIVERY, "visits.csv": DELIVERY["visits.csv"][:4]}


def subfolders(folder):
    return [path for path in folder.iterdir() if path.is_dir()]


def delivery_with_line(file_name, line):
    return {**SMALL_DELIVERY, file_name: [*SMALL_DELIVERY[file_name], line]}


@pytest.fixture(scope="module")
def both_forms(tmp_path_factory):
    """Write the same edge-case deliveries as both CSV folders and landing tables."""
    folder = tmp_path_factory.mktemp("forms")
    deliveries = {
        delivery_id: awkward.deliveries()[delivery_id]
        for delivery_id in (10, 11, 12, 13)
    }
    for delivery_id, delivery in deliveries.items():
        write_csv(folder / "csv" / str(delivery_id), delivery)
    return folder / "csv", write_landing_tables(folder / "landed", deliveries)


@pytest.mark.parametrize(
    "name",
    [
        "stage_csv",
        "clean_visits",
        "clean_lookups",
        "assign_visit_ids",
        "check_primary_keys",
        "conversion_losses",
        "refresh_changes",
        "build_warehouse",
        "merge_patients",
    ],
)
def test_csv_read_in_multiple_splits_matches_spec(spark, both_forms, name):
    csv_dir, landing_dir = both_forms
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 9_000}):
        assert_matches_spec(named_queries()[name](spark, csv_dir), landing_dir, name)


def test_blank_first_line_is_header_and_trailing_newline_is_optional(spark, tmp_path):
    (tmp_path / "departments.csv").write_bytes(b"\n1,First\r\n\r\n2,Last")
    departments_df = named_queries()["clean_departments"](spark, tmp_path)
    assert collect_rows(departments_df) == [(1, 2, 1, "First"), (1, 4, 2, "Last")]


def test_invalid_utf8_is_replaced_without_dropping_fields(spark, tmp_path):
    (tmp_path / "cities.csv").write_bytes(
        "header\n1,Caf\u00e9,North\n".encode("latin-1")
    )
    cities_df = named_queries()["clean_cities"](spark, tmp_path)
    assert collect_rows(cities_df) == [(1, 2, 1, "Caf\ufffd", "North")]


def test_csv_visits_load_in_two_scans_without_shuffle(spark, tmp_path):
    deliveries = open_deliveries(spark, write_csv(tmp_path, DELIVERY))
    plan = physical_plan(refresh.typed_tables(deliveries, 1)[VISITS.name])
    assert plan.count("FileScan text") == 2
    assert "Exchange" not in plan[: plan.index("BroadcastExchange")]


def test_deliveries_share_scans_without_changing_spark_conf(spark, tmp_path):
    original_conf, scan_counts = spark.conf.getAll, []
    for delivery_count in (2, 50):
        for delivery_id in range(delivery_count):
            visits = [
                *[""] * (delivery_id % 2),
                *DELIVERY["visits.csv"][: 2 + delivery_id % 7],
            ]
            write_csv(tmp_path / str(delivery_id), {**DELIVERY, "visits.csv": visits})
        audit_df = named_queries()["check_primary_keys"](spark, tmp_path)
        scan_counts.append(physical_plan(audit_df).count("FileScan text"))
    assert scan_counts[0] == scan_counts[1]
    # A leading blank line is treated as the header, so the column names are read as a visit row.
    assert sorted(
        collect_rows(named_queries()["assign_visit_ids"](spark, tmp_path))
    ) == [
        (delivery_id, visit_id + 1, visit_id)
        for delivery_id in range(50)
        for visit_id in range(1, 2 + delivery_id % 7 + delivery_id % 2)
    ]
    assert spark.conf.getAll == original_conf and audit_df.sparkSession is spark


def test_visit_ids_are_consecutive_across_line_blocks(spark, tmp_path):
    lines = ["," * 19 if i % 997 > 300 else "" for i in range(3 * HOT_KEY_ROWS)]
    write_landing_tables(
        tmp_path, {1: {"visits.csv": lines}, 2: {"visits.csv": lines[::2]}}
    )
    ids_df = named_queries()["assign_visit_ids"](spark, tmp_path)
    assert_matches_spec(ids_df, tmp_path, "assign_visit_ids")


@pytest.mark.parametrize("name", ["stage_csv", "check_primary_keys"])
def test_ignores_visit_lines_in_lookup_landing_table(spark, tmp_path, name):
    columns = dict(
        delivery_id="bigint", file_name="string", line_no="bigint", line_text="string"
    )
    lookup_path = (
        write_landing_tables(tmp_path, {}) / "lookup_lines.parquet" / "part-0.parquet"
    )
    write_rows(
        lookup_path,
        columns,
        [(1, "visits.csv", 2, "," * 19), (1, "cities.csv", 2, "1,a,b")],
    )
    assert_matches_spec(named_queries()[name](spark, tmp_path), tmp_path, name)


def test_load_writes_exactly_eight_typed_tables(spark, tmp_path):
    target = tmp_path / "warehouse"
    report = load_warehouse(spark, write_csv(tmp_path / "csv", DELIVERY), target)
    assert report.is_current and not report.refused
    assert report.row_counts == dict(
        dim_patients=5, dim_providers=3, dim_cities=3, fact_visits=9
    )
    (version_dir,) = subfolders(target)
    assert {path.stem for path in subfolders(version_dir)} == {
        table.name for table in TABLES
    }
    for table in TABLES:
        assert read_published(spark, target, table.name).dtypes == list(
            table.columns.items()
        )


@pytest.mark.parametrize(
    "delivery, reason",
    [
        (
            delivery_with_line("visits.csv", "1/1/2024,1"),
            "fact_visits: 1 line(s) with the wrong number",
        ),
        (
            delivery_with_line("cities.csv", "01,Again,North"),
            "dim_cities: 1 id(s) used more than once",
        ),
        (
            delivery_with_line("insurance.csv", "x,Cedar"),
            "dim_insurance: 1 row(s) without a readable id",
        ),
        (
            {**SMALL_DELIVERY, "patients.csv": []},
            "dim_patients: the file is missing or empty",
        ),
    ],
)
def test_rejected_delivery_leaves_warehouse_and_reports_unchanged(
    spark, tmp_path, delivery, reason
):
    target = tmp_path / "warehouse"
    original_rows = collect_rows(
        refresh_and_report(spark, write_csv(tmp_path / "1", DELIVERY), target)
    )
    report = load_warehouse(spark, write_csv(tmp_path / "2", delivery), target)
    (actual_reason,) = report.refused[2]
    assert actual_reason.startswith(reason)
    assert report.loaded_delivery is None and not report.is_current
    assert report.row_counts["fact_visits"] == 9
    assert (
        collect_rows(refresh_and_report(spark, tmp_path / "2", target)) == original_rows
    )


def test_full_refresh_preserves_snapshot_for_existing_reader(spark, tmp_path):
    target = tmp_path / "warehouse"
    first_df = build_warehouse(spark, write_csv(tmp_path / "1", DELIVERY), target)
    second_df = build_warehouse(
        spark, write_csv(tmp_path / "2", SMALL_DELIVERY), target
    )
    assert collect_rows(second_df) == collect_rows(first_df)[:3]
    assert first_df.count() == 9


def test_failed_load_rolls_back_and_can_be_retried(spark, tmp_path, monkeypatch):
    target = tmp_path / "warehouse"
    source = write_csv(tmp_path / "2", SMALL_DELIVERY)
    load_warehouse(spark, write_csv(tmp_path / "1", DELIVERY), target)
    tables = refresh.typed_tables(open_deliveries(spark, source), 2)
    tables["dim_cities"] = tables["dim_cities"].selectExpr(
        "string(raise_error(city)) AS city"
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Northgate"):
        patch.setattr(refresh, "typed_tables", lambda *_: tables)
        load_warehouse(spark, source, target)
    assert len(subfolders(target)) == 1
    assert Warehouse(spark, target).table(VISITS).count() == 9
    assert build_warehouse(spark, source, target).count() == 3


@pytest.mark.parametrize("form", [0, 1], ids=["csv", "landed"])
def test_older_deliveries_can_be_skipped(spark, both_forms, tmp_path, form):
    report = load_warehouse(spark, both_forms[form], tmp_path, after=12)
    assert report.loaded_delivery is None and list(report.refused) == [13]


def test_other_jobs_cannot_overwrite_warehouse(spark, tmp_path):
    source = write_csv(tmp_path / "9", DELIVERY)
    target = tmp_path / "warehouse"
    load_warehouse(spark, source, target)
    with pytest.raises(FileExistsError, match="warehouse-load"):
        merge_patients(spark, source, target)
    with pytest.raises(FileExistsError, match="warehouse-load"):
        named_queries()["visit_detail_mart"](spark, target, target)
    assert Warehouse(spark, target).table(VISITS).count() == 9


def test_load_raises_when_source_has_no_deliveries(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_warehouse(spark, tmp_path, tmp_path / "warehouse")


# Synthetic patient records.
PATIENT_DELIVERIES = {
    1: ["header", "1,Ann,F,30,1,A", "2,Bo,M,40,1,B", "cut,off", "3,Cy,M,50,1,"],
    2: [
        "header",
        "1,Ann,F,99,1,A",
        "01,Ann,F,30,1,A",
        "x,No,F,1,1,A",
        "",
        "3,Cy,M,50,1,\r",
    ],
    5: ["header", "2,,,,,", "4,Di,F,60,2,C", "too,many,fields,in,this,one,line"],
}
EXPECTED_MERGED = [
    (1, "Ann", "F", 30, 1, "A", 1, 2, 0),
    (2, None, None, None, None, None, 1, 5, 1),
    (3, "Cy", "M", 50, 1, "", 1, 2, 1),
    (4, "Di", "F", 60, 2, "C", 5, 5, 0),
]
EXPECTED_REJECTS = [
    (1, 4, "cut,off", "wrong number of fields"),
    (2, 4, "x,No,F,1,1,A", "unreadable id"),
    (5, 4, "too,many,fields,in,this,one,line", "wrong number of fields"),
]


def test_patient_merge_is_incremental_and_idempotent(spark, tmp_path):
    target = tmp_path / "patients"
    for delivery_id in (1, 2, 2, 5, 1, 5):
        source = write_csv(
            tmp_path / str(delivery_id),
            {"patients.csv": PATIENT_DELIVERIES[delivery_id]},
        )
        merged_df = merge_patients(spark, source, target)
    assert_same_rows(collect_rows(merged_df), EXPECTED_MERGED)
    assert_same_rows(
        collect_rows(rejected_patient_lines(spark, target)), EXPECTED_REJECTS
    )


def test_patient_merge_resumes_after_interruption(spark, tmp_path, monkeypatch):
    files = {
        delivery_id: {"patients.csv": lines}
        for delivery_id, lines in PATIENT_DELIVERIES.items()
    }
    source = write_landing_tables(tmp_path / "landed", files)
    target = tmp_path / "patients"
    attempted_ids = []
    apply_delivery = merge.apply_delivery

    def interrupt_once(existing, lines, delivery_id):
        attempted_ids.append(delivery_id)
        if attempted_ids == [1, 2]:
            raise InterruptedError
        return apply_delivery(existing, lines, delivery_id)

    monkeypatch.setattr(merge, "apply_delivery", interrupt_once)
    with pytest.raises(InterruptedError):
        merge_patients(spark, source, target)
    assert_same_rows(
        collect_rows(merge_patients(spark, source, target)), EXPECTED_MERGED
    )
    assert_same_rows(
        collect_rows(rejected_patient_lines(spark, target)), EXPECTED_REJECTS
    )
    assert attempted_ids == [1, 2, 2, 5]


def test_update_upserts_visits_with_stable_ids_and_resumes(
    spark, tmp_path, monkeypatch
):
    def make_visit_lines(*patients_and_costs):
        return [
            "header",
            *(
                f",{patient_id},,,,,,,{cost}" + "," * 11
                for patient_id, cost in patients_and_costs
            ),
        ]

    deliveries = {
        1: {
            "visits.csv": make_visit_lines((7, 10), ("", 20), (7, 30)),
            "cities.csv": ["id", "1,A,North"],
        },
        3: {
            "visits.csv": [
                *make_visit_lines((8, 5), (7, 10), (7, ""), (7, 40)),
                "cut,off",
            ]
        },
        4: {"patients.csv": ["header", "x,No,F,1,1,A"]},
    }
    source = write_landing_tables(tmp_path / "landed", deliveries)
    target = tmp_path / "warehouse"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(update, "repoint_views", lambda warehouse: 1 / 0)
        update.update_warehouse(spark, source, target)
    visits_df = update.update_warehouse(spark, source, target)
    result_df = visits_df.select(
        "visit_id", "patient_id", "treatment_cost", *visits_df.columns[-3:]
    )
    assert sorted(collect_rows(result_df)) == [
        (1, 7, 10, 1, 3, 0),
        (2, None, 20, 1, 1, 0),
        (3, 7, None, 1, 3, 1),
        (4, 8, 5, 3, 3, 0),
        (5, 7, 40, 3, 3, 0),
    ]
    assert collect_rows(Warehouse(spark, target).table(CITIES)) == [(1, "A", "North")]
    assert sorted(collect_rows(update.rejected_lines(spark, target))) == [
        (3, 6, "cut,off", "wrong number of fields", "visits.csv"),
        (4, 2, "x,No,F,1,1,A", "unreadable id", "patients.csv"),
    ]
