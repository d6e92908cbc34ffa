from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    clashes_survive,
    documents,
    prose,
    records,
    table,
    with_conflicting_columns,
)
from wardlight.llm import queries, suffix_sort
from wardlight.llm.suffix_dedup import remove_repeated_substrings
from wardlight.llm.suffix_sort import PrefixHashes, sort_suffixes
from wardlight.session import setting


def brute_force(texts: list[str | None], min_length: int) -> list[tuple[list, bytes]]:
    """Deduplicate substrings in input order and return each text's removed spans and kept bytes."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                keep_mask[start : start + min_length] = bytes(min_length)
            seen.add(window)
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\0+", keep_mask)
        ]
        results.append((removed_spans, bytes(itertools.compress(data, keep_mask))))
    return results


@pytest.mark.parametrize(
    ("bases", "sorts"), [([0x1234567], 1), ([1, 0x1234567], 2), ([1], 2)]
)
def test_suffix_sort_is_exact_despite_hash_collisions(bases, sorts, monkeypatch):
    # Base 1 hashes a string to the sum of its bytes, which causes frequent collisions.
    data = np.random.default_rng(0).choice(np.array([0, 1, 255], np.uint8), 3_000)
    starts, depth, attempts = np.arange(2_900), 7, []
    buckets = np.sqrt(np.maximum(starts, 900) - 900).astype(int)
    merge_sort = suffix_sort._merge_sort
    monkeypatch.setattr(
        suffix_sort,
        "_merge_sort",
        lambda *args: attempts.append(1) or merge_sort(*args),
    )
    suffixes, is_duplicate = sort_suffixes(data, starts, buckets, depth, bases)
    keys = sorted(
        (buckets[start], bytes(data[start : start + depth]), start) for start in starts
    )
    assert suffixes.tolist() == [key[2] for key in keys] and len(attempts) == sorts
    assert is_duplicate.tolist() == [False] + [
        a[:2] == b[:2] for a, b in itertools.pairwise(keys)
    ]


def test_longest_common_extension():
    hashes = PrefixHashes(
        np.frombuffer(b"abcabcabd.........", np.uint8), 8, base=1_000_003
    )
    a = np.array([0, 0, 0, 2])
    b = np.array([3, 6, 1, 2])
    assert hashes.common_extension(a, b, 7).tolist() == [5, 2, 0, 7]


@pytest.mark.parametrize(("length", "max_passages"), [(100, 2_048), (41, 2)])
def test_matches_brute_force_on_edge_cases_and_heavy_duplication(
    spark, length, max_passages
):
    rng = random.Random(3)
    line = prose(12, -1)
    passage = prose(60, -2)
    texts = [None, "", "short", "short", "x" * (length - 1), "y" * length, "y" * length]
    texts += [
        "z" * (length + 1),
        "ab" * 300,
        "😀é" * 80,
        passage[:200],
        passage[150:],
        passage,
    ]
    texts += [
        passage[:60],
        passage[60:120],
        prose(30_000, 5) + passage + prose(9_000, 5),
    ]
    for _ in range(150):
        prefix, suffix = (
            "".join(rng.choices("aé", k=rng.randint(0, 40))) for _ in "12"
        )
        texts.append(prefix + rng.choice([line, passage, line * 3]) + suffix)
    rows = list(enumerate(texts, -5))
    docs_df = with_conflicting_columns(documents(spark, rng.sample(rows, len(rows))))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        actual = records(
            remove_repeated_substrings(docs_df, length, max_passages).orderBy("doc_id")
        )
    assert [(row["removed"], row["kept_bytes"]) for row in actual] == brute_force(
        texts, length
    )
    assert all(clashes_survive(row, but=["removed"]) for row in actual)


def test_null_and_duplicate_ids(spark):
    text, other_text = prose(40, 1), prose(40, 2)
    rows = [(None, text), (7, text), (7, text), (7, other_text), (8, other_text)]
    result_df = remove_repeated_substrings(documents(spark, rows)).select(
        "doc_id", "kept_text"
    )
    expected = [(None, ""), (7, text), (7, text), (7, other_text), (8, "")]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    docs = sorted(table(medium_dir, "documents"), key=lambda doc: doc["doc_id"])
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (removed_spans, kept_bytes) in zip(
            docs, brute_force([doc["text"] for doc in docs], 100)
        )
        for size in [len(doc["text"].encode())]
    ]
    assert sorted(queries.repeated_substrings(spark, medium_dir).collect()) == expected
