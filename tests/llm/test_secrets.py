"""All credentials in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    clashes_survive,
    documents,
    records,
    uses_python_workers,
    table,
    with_conflicting_columns,
)
from wardlight.llm import queries
from wardlight.llm.secret_samples import build_secret_samples
from wardlight.llm.secrets import find_secrets, redact_secrets, train_secret_model

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
HEX = "9f86d081884c7d659a2feaa0"
UNNAMED = "xK9fQ2mZ7vRb4TqW8nLp3YcJ"
TEXTS = [
    None,
    "",
    f"nothing in getCustomerInvoiceBalance, 4572801887383181, {'-' * 30} {'_' * 30} {'X' * 30}",
    f'\ufeff😀 é TOKEN = \'{HEX}\'\ufeff and "api_key":"a.b-c_d"',
    "token=token: abcdefgh, passwd=short, passwd=enough",
    f"AKIA{'Q' * 15} AKIA{'Q' * 16} {HEX[:-1]}",
    f"bearer {UNNAMED}.",
    "ſecret=abcdefgh secret\n=abcdefgh",
    "é secret=abcdefg " * 20_000,
]


def expected_rule_matches(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_secret_model(
        build_secret_samples(queries.read_table(spark, small_dir, "documents"))
    )


def test_rules_return_exact_spans_for_edge_cases(spark, model):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, TEXTS[4])]
    actual = records(
        find_secrets(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert len(actual) == len(rows)
    for row in actual:
        spans = [
            (secret["kind"], secret["start"], secret["end"])
            for secret in row["secrets"]
        ]
        assert [span for span in spans if span[0] != "markov"] == expected_rule_matches(
            row["text"]
        )
        assert clashes_survive(row, but=["secrets"])
    assert actual[2]["secrets"] == []
    assert actual[6]["secrets"] == [{"start": 7, "end": 31, "kind": "markov"}]


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    docs_df = documents(spark, [(1, f"😀 Token = '{HEX}' passwd=short")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    [row] = records(queries.secret_scan(spark, tmp_path))
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 0, 1)
    assert row["spans"].startswith("assign:2:35,hex:11:35")
    assert row["base_sha256"] == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()


def test_redaction_replaces_each_secret_once_and_preserves_other_text(spark, model):
    redacted = records(
        redact_secrets(
            with_conflicting_columns(documents(spark, enumerate(TEXTS))), model
        )
    )
    texts = [row["text"] for row in redacted]
    assert texts[:3] == TEXTS[:3]
    assert (
        texts[3] == '\ufeff😀 é TOKEN = \'[REDACTED]\'\ufeff and "api_key":"[REDACTED]"'
    )
    assert texts[6] == "bearer [REDACTED]."
    assert texts[8] == "é secret=[REDACTED] " * 20_000
    assert all(map(clashes_survive, redacted))


def test_model_distinguishes_unseen_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        HEX,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = {
        name for obj in (F, spark, spark.range(0), pytest, re) for name in dir(obj)
    }
    identifiers = [
        name for name in identifiers if len(name) >= 16 and not name.startswith("_")
    ]
    tokens_df = documents(
        spark, [(1, key) for key in keys] + [(0, name) for name in identifiers]
    )
    flagged_rate = F.avg((model.bits_per_character(F.col("text")) >= 1).cast("int"))
    rate_by_label = dict(tokens_df.groupBy("doc_id").agg(flagged_rate).collect())
    assert len(identifiers) > 80
    assert rate_by_label[1] >= 0.95 and rate_by_label[0] <= 0.03


def test_empty_table_and_empty_samples(spark):
    empty_df = documents(spark, [])
    untrained_model = train_secret_model(build_secret_samples(empty_df).limit(0))
    assert find_secrets(empty_df, untrained_model).count() == 0
    [row] = records(
        find_secrets(documents(spark, [(1, f"{UNNAMED} {HEX}")]), untrained_model)
    )
    assert [secret["kind"] for secret in row["secrets"]] == ["hex"]


def test_query_matches_rules_without_python_workers(spark, small_dir):
    result_df = queries.secret_scan(spark, small_dir)
    rows_by_id = {row["doc_id"]: row for row in records(result_df)}
    assert not uses_python_workers(result_df)
    for doc in table(small_dir, "documents"):
        spans, row = expected_rule_matches(doc["text"]), rows_by_id.pop(doc["doc_id"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(formatted_spans) <= set(row["spans"].split(",")) and bool(
            formatted_spans
        ) == bool(row["spans"])
    assert not rows_by_id
