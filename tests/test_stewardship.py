"""Tests for visit validation, record linkage and research extracts. All data is synthetic."""

import hmac
import logging
import random
import unicodedata
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    without_broadcasts,
    write_warehouse,
)
from wardlight.operators import edits as close_names
from wardlight.plans import linkage, vetting
from wardlight.plans.extracts import EXTRACT_TABLE, research_extract
from wardlight.plans.linkage import link_patient_records
from wardlight.plans.vetting import QUARANTINE_TABLE, VALID_TABLE, vet_visits
from wardlight.schema import CITIES, PATIENTS
from wardlight.sources.versions import read_published
from wardlight.specs import spec_sql


def test_validation_normalizes_then_assigns_first_matching_outcome(
    spark, tmp_path, monkeypatch
):
    visits = [
        dict(payment_status=" pAID ", treatment_cost=1, medication_cost=2),
        dict(payment_status="Paid", treatment_cost=1, medication_cost=2),
        dict(patient_id=9, satisfaction_score=11),
        dict(patient_id=9, satisfaction_score=11),
        dict(patient_id=1, emergency_visit="Yes\n"),
    ]
    warehouse = write_warehouse(tmp_path / "in", visits, {PATIENTS: [(1,)]})
    target = tmp_path / "out"
    assert sorted(collect_rows(vet_visits(spark, warehouse, target))) == [
        (1, "accepted", None, None, "Paid", True, 3),
        (2, "repeat", None, None, "Paid", False, 3),
        (3, "unknown_reference", None, None, None, False, None),
        (4, "repeat", None, None, None, False, None),
        (5, "broken_rule", None, "Yes\n", None, False, None),
    ]
    classify_visits = vetting._judged
    monkeypatch.setattr(
        vetting, "_judged", lambda wh: classify_visits(wh).filter("visit_id > 1")
    )
    with pytest.raises(RuntimeError, match=r"\(4, 3\), not \(5, 6\)"):
        vet_visits(spark, warehouse, target)
    assert [
        read_published(spark, target, name).count()
        for name in (VALID_TABLE, QUARANTINE_TABLE)
    ] == [1, 4]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("max_compared", [2, 500], ids=["patterns", "comparisons"])
def test_record_linkage_matches_brute_force(spark, tmp_path, monkeypatch, max_compared):
    monkeypatch.setattr(linkage, "MAX_COMPARED_NAMES", max_compared)
    rng = random.Random(0)
    regions = {1: "North", 2: "North", 3: "north", 4: None}
    names = [
        None,
        "",
        "4 2",
        "Zoë O'Neil",
        "ZOE ONEIL",
        "Zoë Neal",
        "ΟΔΥΣ",
        "οδυς",
        "李",
        "王明",
    ] * 6
    names += ["".join(rng.choices("abcd", k=rng.randint(3, 8))) for _ in range(400)]
    ages = [None, 2**31 - 1, 30, 30, 31, 32, 34]
    patients = [
        (n, name, None, rng.choice(ages), rng.randint(1, 5))
        for n, name in enumerate(names)
    ]

    def normalize_name(name):
        return "".join(
            c for c in unicodedata.normalize("NFD", name or "").lower() if c.isalpha()
        )

    keys = {
        n: (normalize_name(name), age, regions.get(city))
        for n, name, _, age, city in patients
    }
    groups = {n: {n} for n in keys}
    for (m, a), (n, b) in combinations(
        [item for item in keys.items() if all(item[1])], 2
    ):
        if a[2] == b[2] and abs(a[1] - b[1]) <= 1 and edit_distance(a[0], b[0]) <= 2:
            groups.update(dict.fromkeys(merged := groups[m] | groups[n], merged))
    unregistered_ids = range(1_000, 4_000)
    patients += [(n, f"Unregistered {n}", None, 40, 1) for n in unregistered_ids]
    expected = [(n, min(group), len(group)) for n, group in groups.items()]
    expected += [
        (n, unregistered_ids[0], len(unregistered_ids)) for n in unregistered_ids
    ]
    cities = [(city, None, region) for city, region in regions.items()]
    warehouse = write_warehouse(tmp_path, [], {PATIENTS: patients, CITIES: cities})
    with without_broadcasts(spark):
        assert sorted(collect_rows(link_patient_records(spark, warehouse))) == expected


@pytest.mark.parametrize("max_variants", [300, 10**7], ids=["split", "whole"])
def test_components_match_brute_force_for_any_block_size(
    spark, monkeypatch, max_variants
):
    def add_typos(name):
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "b", "𠮷"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    def find_connected_components(edges):
        groups = {n: {n} for n, _, _ in rows}
        for m, n in edges:
            groups.update(dict.fromkeys(merged := groups[m] | groups[n], merged))
        return groups

    monkeypatch.setattr(close_names, "MAX_BLOCK_VARIANTS", max_variants)
    rng = random.Random(1)
    base_names = [
        "".join(rng.choices("abcd", k=rng.choice([2, 5, 14]))) for _ in range(90)
    ]
    rows = [(n, add_typos(base_names[n % 90]), n % 90) for n in range(900)]
    pairs = [(a, b) for a, b in combinations(rows, 2) if a[2] == b[2]]
    expected_edges = {(b[0], a[0]) for a, b in pairs if edit_distance(a[1], b[1]) <= 2}
    names_df = spark.createDataFrame(rows, "node long, name string, ward int")
    edges = collect_rows(
        close_names.links_within_two_edits(names_df, ["ward"], max_compared=1)
    )
    assert set(edges) <= expected_edges
    assert find_connected_components(edges) == find_connected_components(expected_edges)


def test_common_first_name_does_not_inflate_shuffle_size(spark, tmp_path):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    rng = random.Random(2)
    names = [
        "Maximiliane " + "".join(rng.choices("abcdefghijklmnop", k=12))
        for _ in range(2_000)
    ]
    patients = [(n, name, None, 40, 1) for n, name in enumerate(names)]
    warehouse = write_warehouse(
        tmp_path, [], {PATIENTS: patients, CITIES: [(1, None, "North")]}
    )
    bytes_before = get_shuffle_write_bytes()
    linked_rows = collect_rows(link_patient_records(spark, warehouse))
    assert sorted(linked_rows) == [(n, n, 1) for n in range(len(names))]
    assert get_shuffle_write_bytes() - bytes_before < 1_000 * len(names)


@pytest.mark.parametrize("query", [link_patient_records, research_extract])
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"], indirect=True)
def test_extract_is_generalized_and_pseudonymized(spark, folder, tmp_path, caplog):
    def pseudonymize(patient_id):
        return hmac.new(secret.encode(), str(patient_id).encode(), "sha256").hexdigest()

    # Dummy secret, used only in this test.
    secret = f"a phrase for {folder}"
    connection = connect_duckdb(folder)
    expected = connection.sql(spec_sql("released_visits")).fetchall()
    research_extract(spark, folder, tmp_path, "an earlier phrase", min_group=1)
    with without_broadcasts(spark), caplog.at_level(logging.INFO, "wardlight"):
        extract_df = research_extract(spark, folder, tmp_path, secret)
    assert_same_rows(
        collect_rows(extract_df), [(pseudonymize(row[0]), *row[1:]) for row in expected]
    )
    assert read_published(spark, tmp_path, EXTRACT_TABLE).count() == len(expected) > 0
    [(visit_count,)] = connection.sql("SELECT count(*) FROM fact_visits").fetchall()
    assert f"patients and {visit_count - len(expected)} visits" in caplog.text
