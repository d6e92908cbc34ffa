"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

The algorithm follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than
First" (2001). Each piece is placed on arrival and never moved, so every task tokenizes and packs
its own documents in a streaming pass. Token ids are never shuffled. Texts are shuffled only if
they are concentrated in too few partitions to use the available cores.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    iter_chunk_slices,
)
from wardlight.llm.rows import text_or_empty
from wardlight.llm.tokens import TextEncoder
from wardlight.sources.folders import PathLike

# Every task leaves some sequences partially filled, so tasks with less text than this are merged.
MIN_TEXT_BYTES_PER_TASK = 2**23
# Minimum document size when estimating task load, since even an empty document has to be packed.
_MIN_DOCUMENT_BYTES = 2**11
_MAX_BATCH_BYTES = 2**22
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "piece int, start long, length long, ids binary, sequence_id long, offset long"
)


class OpenBins:
    """A pool of at most ``limit`` open sequences, with a bitset of their remaining capacities."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self._capacity = capacity
        self._limit = limit
        self._next_id = first_id
        self._bitset = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting sequence and return the sequence id and offset.

        If no sequence has room, open a new one, first closing the fullest if the limit requires it.
        """
        if self._bitset >> length:
            sequence_id, free_space = self._take_fullest(at_least=length)
        else:
            if self.count == self._limit and length < self._capacity:
                self._take_fullest(at_least=0)
            sequence_id = self._next_id
            free_space = self._capacity
            self._next_id += 1
        if free_space > length:
            self._by_free_space[free_space - length].append(sequence_id)
            self._bitset |= 1 << (free_space - length)
            self.count += 1
        return sequence_id, self._capacity - free_space

    def _take_fullest(self, at_least: int) -> tuple[int, int]:
        eligible_bits = self._bitset >> at_least
        free_space = at_least + (eligible_bits & -eligible_bits).bit_length() - 1
        sequence_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bitset ^= 1 << free_space
        self.count -= 1
        return sequence_id, free_space


def pack_documents(
    docs: DataFrame,
    tokenizer_file: PathLike,
    capacity: int = 2_048,
    open_bins: int = 1_024,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and pack its pieces into sequences.

    Only documents over ``capacity`` tokens are split, and every piece after the first is full.
    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` within the document,
    ``length``, ``ids`` (little-endian uint32), ``sequence_id``, and ``offset`` within the sequence,
    contiguous from 0. A sequence never spans output partitions. Pieces tokenized together are
    packed longest first, with ties in input order, so the same input files give the same sequences.
    The input is scanned twice because its size in bytes determines the task count. If it has to be
    repartitioned, each task processes its documents sorted by id and text.

    A null or empty text produces only the EOS token. Null ids are preserved, and duplicate rows
    are all packed. Other columns are ignored. Empty input returns an empty result.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = None, None
        for batch in filter(len, batches):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            bins = bins or OpenBins(capacity, open_bins, batch["part"][0].as_py() << 32)
            for chunk in iter_chunk_slices(batch["text"], _MAX_BATCH_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][chunk])
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                    _TOKEN_ID_DTYPE, copy=False
                )
                doc_indices, piece_numbers, starts, lengths = _split_into_pieces(
                    np.diff(offsets) + 1, capacity
                )
                placements = np.empty((2, len(lengths)), np.int64)
                for piece_idx in np.argsort(-lengths, kind="stable"):
                    placements[:, piece_idx] = bins.place(int(lengths[piece_idx]))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "piece": piece_numbers.astype(np.int32),
                        "start": starts,
                        "length": lengths,
                        "ids": from_byte_buffer(
                            ids_with_eos,
                            lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
                        ),
                        "sequence_id": placements[0],
                        "offset": placements[1],
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    partitioned = _partition_by_size(texts).withColumn("part", F.spark_partition_id())
    return partitioned.mapInArrow(pack_partition, f"doc_id long, {_PIECE_SCHEMA}")


def _partition_by_size(texts: DataFrame) -> DataFrame:
    """Coalesce or repartition ``texts`` to a task count based on their total size in bytes.

    Coalescing avoids a shuffle, but cannot split partitions and ignores their sizes. Repartition
    instead if a coalesced task could receive at least twice the average load per core.
    """
    doc_size = F.greatest(F.length("text"), F.lit(_MIN_DOCUMENT_BYTES))
    partition_stats = texts.groupBy(F.spark_partition_id()).agg(
        F.sum(doc_size).alias("size")
    )
    partition_sizes = sorted(
        (row.size for row in partition_stats.collect()), reverse=True
    )
    task_count = sum(partition_sizes) // MIN_TEXT_BYTES_PER_TASK
    if task_count <= 1:
        return texts.coalesce(1)
    max_task_size = sum(
        partition_sizes[: math.ceil(texts.rdd.getNumPartitions() / task_count)]
    )
    parallelism = min(task_count, texts.sparkSession.sparkContext.defaultParallelism)
    if max_task_size * parallelism < 2 * sum(partition_sizes):
        return texts.coalesce(task_count)
    # Shuffle order is nondeterministic, so sort to make task retries produce the same sequences.
    return texts.repartition(task_count).sortWithinPartitions("doc_id", "text")


def _split_into_pieces(
    doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, piece number, start offset and length of every piece."""
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_numbers = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_numbers) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return doc_indices, piece_numbers, starts, ends - starts


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into joined ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    parts = F.col("parts")
    concatenated_ids = F.array_join(parts["ids"].cast("array<string>"), "").cast(
        "binary"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )
