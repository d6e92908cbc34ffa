from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    clashes_survive,
    documents,
    prose,
    records,
    table,
    with_conflicting_columns,
)
from wardlight.llm import queries
from wardlight.llm.language import (
    Encoder,
    identify_languages,
    keep_known_languages,
    train_language_model,
)

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcde", "bb": "vwxyz", "el": "αβγδε"}


def profiles(*texts: str) -> np.ndarray:
    return np.vstack(
        [batch for _, batch in Encoder().profiles(pa.array(texts, pa.binary()))]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(300, n, letters=ALPHABETS[lang]), lang)
        for n, lang in enumerate(ALPHABETS)
    ]
    rows += [(7, rows[1][1], "cc"), (8, "qqq qqq", None), (None, None, "aa"), rows[0]]
    return train_language_model(with_conflicting_columns(documents(spark, rows)))


def test_profiles_preserve_trigram_cosine_similarity():
    base, reformatted, reversed_words, prefix = profiles(
        "abc def", " ABC,  dEf", "cba fed", "abc"
    )
    assert base @ reformatted == pytest.approx(1)
    assert base @ reversed_words == pytest.approx(0, abs=0.1)
    assert base @ prefix == pytest.approx(3 / np.sqrt(3 * 7), abs=0.1)


def test_long_text_is_not_truncated():
    full, start, end = profiles(
        "abc " * 100_000 + "xyz " * 300_000, "abc " * 99, "xyz " * 99
    )
    assert (full @ start, full @ end) == pytest.approx((0.32, 0.95), abs=0.07)


def test_identify_languages_handles_edge_cases_and_ties(spark, model):
    texts = [
        None,
        "",
        "12 + 34 \u0301",
        "ABBA CAB DEED",
        "zyx wvw",
        "αβγ δεδ",
        "中文文本",
    ]
    rows = [*enumerate(texts), (3, texts[3], "bb"), (None, texts[5])]
    actual = records(
        identify_languages(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert model.languages == ("aa", "bb", "cc", "el")
    assert [row["lang_pred"] for row in actual[:6] + actual[7:]] == [
        *["und"] * 3,
        *["aa", "bb", "el", "aa", "el"],
    ]
    assert actual[6]["lang_pred"] in model.languages and 0 <= actual[6]["score"] < 0.08
    assert [row["score"] for row in actual[:3]] == [0, 0, 0]
    assert all(clashes_survive(row, but=["score"]) for row in actual)


def test_filter_rejects_unknown_scripts_and_fills_in_missing_labels(spark, model):
    text = prose(30, 9, letters="abcde")
    rows = [
        (1, text, None),
        (2, text, "xx"),
        (3, prose(30, 9, letters="中文本"), "aa"),
        (4, "42"),
    ]
    actual = records(
        keep_known_languages(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert [(row["doc_id"], row["lang"]) for row in actual] == [(1, "aa"), (2, "xx")]
    assert all(map(clashes_survive, actual))


def test_empty_training_set(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "text"), (2, "42")])
    untrained = train_language_model(empty_df)
    assert identify_languages(empty_df, untrained).collect() == []
    assert [row.lang_pred for row in identify_languages(docs, untrained).collect()] == [
        "und"
    ] * 2
    assert [row.doc_id for row in keep_known_languages(docs, untrained).collect()] == [
        1
    ]


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in table(medium_dir, "documents")}
    actual = records(queries.document_languages(spark, medium_dir))
    held_out = {row["doc_id"]: row["lang_pred"] for row in actual if row["held_out"]}
    assert len(actual) == len(labels) and all(0 <= row["score"] <= 1 for row in actual)
    assert set(held_out) == {
        id_ for id_ in labels if zlib.crc32(str(id_).encode()) % 4 == 2
    }
    assert (
        np.mean([labels[id_] == language for id_, language in held_out.items()]) >= 0.93
    )
