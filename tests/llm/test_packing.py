from __future__ import annotations

import math
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import documents, prose, records, table, with_conflicting_columns
from wardlight.llm import queries
from wardlight.llm.packing import OpenBins, assemble_sequences, pack_documents
from wardlight.llm.tokens import TextEncoder

FRAGMENTS = [*" \n\t\r\x1c\0\u00a0\u2003\u3000\u0085aZéíЖß中😀7.'"]
FRAGMENTS += ["'s", "'re", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.default_tokenizer_path())


def expected_pieces(tokenizer, doc_id, text, capacity) -> list[tuple]:
    token_ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    boundaries = [
        0,
        *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
    ]
    return [
        (doc_id, piece_index, start, end - start, token_ids[start:end].tobytes())
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = (
        Path(queries.default_tokenizer_path())
        .with_name(name)
        .read_text(encoding="utf-8")
    )
    encoder = TextEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


def test_best_fit_closes_the_fullest_bin_first():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(length) for length in (5, 7, 2, 10)] == [
        (0, 0),
        (1, 0),
        (1, 7),
        (2, 0),
    ]
    # A third open bin exceeds the limit and closes bin 1, leaving its last slot unused.
    assert [bins.place(length) for length in (6, 1, 5, 3)] == [
        (3, 0),
        (3, 6),
        (0, 5),
        (3, 7),
    ]
    assert bins.count == 0


def test_pack_and_assemble_round_trip_on_edge_cases(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " the" * 15),
    ]
    rows += [(5, " the" * 16), (6, " the" * 31), (7, prose(5_000, 1))]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs, queries.default_tokenizer_path(), capacity=16, open_bins=2
    )
    pieces = records(packed_df)
    expected = [piece for row in rows for piece in expected_pieces(tokenizer, *row, 16)]
    assert [tuple(piece.values())[:5] for piece in pieces] == expected
    assert max(sequence_lengths(pieces)) == 16
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


@pytest.mark.parametrize(
    ("ids", "partitions"),
    [(12, 12), (12, 1), (48, 8)],
    ids=["even", "single", "lopsided"],
)
def test_few_long_documents_are_distributed_across_tasks(
    spark, tokenizer, ids, partitions
):
    passage = f"{prose(200, 1)} "
    repeats = 1_500_000 // len(passage)
    df = spark.range(ids, numPartitions=partitions).filter("id < 12")
    docs = df.select(
        F.col("id").alias("doc_id"), F.repeat(F.lit(passage), repeats).alias("text")
    )
    packed_df = pack_documents(docs, queries.default_tokenizer_path())
    pieces = records(packed_df.withColumn("task", F.spark_partition_id()))
    assert len({piece["task"] for piece in pieces}) > 1
    expected_per_doc = expected_pieces(tokenizer, None, passage * repeats, 2_048)
    expected = [
        (doc_id, *piece[1:]) for doc_id in range(12) for piece in expected_per_doc
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == expected
    assert max(sequence_lengths(pieces)) == 2_048


def test_many_empty_documents_are_distributed_across_tasks(spark):
    docs = spark.range(10_000, numPartitions=4).selectExpr("id AS doc_id", "'' AS text")
    result_df = pack_documents(docs, queries.default_tokenizer_path()).select(
        F.spark_partition_id()
    )
    partition_ids = result_df.collect()
    assert len(partition_ids) == 10_000 and len(set(partition_ids)) > 1


def test_empty_table(spark):
    assert (
        pack_documents(documents(spark, []), queries.default_tokenizer_path()).collect()
        == []
    )


def test_query_packs_all_tokens_within_one_percent_of_optimal(
    spark, medium_dir, tokenizer
):
    pieces = records(queries.packed_sequences(spark, medium_dir))
    assert [tuple(piece.values())[:5] for piece in pieces] == [
        (*piece[:4], zlib.crc32(piece[4]))
        for doc in table(medium_dir, "documents")
        for piece in expected_pieces(tokenizer, doc["doc_id"], doc["text"], 2_048)
    ]
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2_048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2_048
    )
