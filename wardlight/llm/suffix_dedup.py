"""Exact substring deduplication using a partitioned suffix array.

A *window* is the first ``length`` bytes of a suffix, and its *anchor* (minimizer) is the 32-byte
substring with the lowest hash. Equal windows have equal anchors at equal offsets, so partitioning
the suffix array by anchor keeps duplicates in the same bucket. Adjacent windows usually share an
anchor and are shuffled together as one *passage*.

1. Count the anchors. A window with a unique anchor is a first occurrence.
2. Extract the passages of the remaining windows and deduplicate them, keeping the earliest.
3. Split oversized buckets by hashing longer substrings around the anchor.
4. Sort the suffixes of each bucket to find the first occurrence of every distinct window.
5. Remove the bytes of all windows that are not first occurrences.

Only first occurrences are emitted, so duplicates collapse during partial aggregation and never
need to be collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import spans
from wardlight.llm.batches import (
    GOLDEN_GAMMA,
    from_byte_buffer,
    changes,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from wardlight.llm.rows import Corpus, materialize_with_shuffle_cleanup, unpack_row
from wardlight.llm.suffix_sort import sort_suffixes
from wardlight.operators.skew import lookup
from wardlight.sources.scratch import release

ANCHOR_BYTES = 32
# Maximum windows per passage in each successive round of splitting oversized buckets.
_BAND_WIDTHS = (16, 4, 1)
_WINDOWS_PER_CHUNK = 2**15
_RUNS_PER_BATCH = 2**14
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, max_passages: int = 2_048
) -> DataFrame:
    """Remove from ``text`` every ``length``-byte substring that has an earlier occurrence.

    Texts are read as UTF-8 and substrings never cross documents. Occurrences are ordered by
    ``doc_id``, then by offset. They may overlap and are matched against the original input. Adds
    ``removed`` (the merged byte ranges), ``kept_bytes`` (the remaining bytes) and ``kept_text``
    (those bytes decoded, with partial characters replaced by U+FFFD). ``max_passages`` limits the
    passages per bucket, which bounds a task's work and has no effect on the result.

    Null text is treated as empty, and text under ``length`` bytes is unchanged. Null ids sort last,
    and texts sharing an id are ordered by a digest. Rows with the same id and text count as one
    document and get the same result. Other columns pass through unless they share a name with an
    added column. Empty input gives empty output.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"length must be at least {ANCHOR_BYTES}")
    rows = (
        Corpus.of(docs)
        .rows.withColumn("bytes", F.col("text").cast("binary"))
        .drop("text")
    )
    texts = rows.select("key", "bytes")
    unique_windows = materialize_with_shuffle_cleanup(
        _merge_window_ranges(_find_unique_anchor_windows(texts, length)), "new-windows"
    )
    candidate_spans = materialize_with_shuffle_cleanup(
        _deduplicate_excerpts(
            _extract_candidate_spans(texts.join(unique_windows, "key", "left"), length)
        ),
        "stretches",
    )
    passages = materialize_with_shuffle_cleanup(
        _deduplicate_excerpts(_split_into_passages(candidate_spans, length)), "passages"
    )
    release(candidate_spans)
    bucketed, scratch_tables = _split_oversized_buckets(passages, length, max_passages)
    sorted_passages = bucketed.repartition("bucket").sortWithinPartitions(
        "bucket", "key", F.col("start") + F.col("lead")
    )
    first_occurrences = sorted_passages.mapInArrow(
        partial(_find_first_occurrences, length), "key long, start long, end long"
    )
    first_occurrence_ranges = materialize_with_shuffle_cleanup(
        _merge_window_ranges(
            first_occurrences.union(unique_windows.select("key", F.inline("new")))
        ),
        "new-windows",
    )
    release(unique_windows, *scratch_tables)

    text_bytes = F.coalesce(F.col("row")["text"].cast("string"), F.lit("")).cast(
        "binary"
    )
    duplicate_spans = F.transform(
        _candidate_window_ranges(text_bytes, length),
        lambda run: spans.span(run["start"], run["end"] + length - 1),
    )
    deduplicated = (
        rows.drop("bytes")
        .join(first_occurrence_ranges, "key", "left")
        .withColumn("removed", spans.merged(duplicate_spans))
        .withColumn("kept", spans.remove_byte_spans(text_bytes, F.col("removed")))
    )
    return unpack_row(
        deduplicated,
        removed=F.col("removed"),
        kept_bytes=F.col("kept"),
        kept_text=F.make_valid_utf8(F.col("kept").cast("string")),
    )


def _find_unique_anchor_windows(texts: DataFrame, length: int) -> DataFrame:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, row, start, count, _ in iter_anchor_runs(
                batch["bytes"], length
            ):
                yield pa.record_batch(
                    {
                        "bucket": bucket,
                        "key": batch["key"].take(row),
                        "run": start << 32 | count,
                    }
                )

    return (
        texts.mapInArrow(extract_anchors, "bucket long, key long, run long")
        .groupBy("bucket")
        .agg(
            F.count("*").alias("uses"),
            F.max("key").alias("key"),
            F.max("run").alias("run"),
        )
        .filter("uses = 1")
        .selectExpr(
            "key",
            "run >> 32 AS start",
            f"(run >> 32) + (run & {_POSITION_MASK}) AS end",
        )
    )


def _merge_window_ranges(windows: DataFrame) -> DataFrame:
    """Collect the disjoint window ranges of each ``key`` into ``new``, merging adjacent ones."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    merged_ranges = F.arrays_zip(
        F.sort_array(F.array_except(starts, ends)).alias("start"),
        F.sort_array(F.array_except(ends, starts)).alias("end"),
    )
    return windows.repartition("key").groupBy("key").agg(merged_ranges.alias("new"))


def _candidate_window_ranges(text_bytes: Column, length: int) -> Column:
    """Return the ranges of a text's windows that are not covered by the ``new`` column."""
    gaps = spans.gaps(F.coalesce("new", F.array()), F.length(text_bytes) - length + 1)
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _extract_candidate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Extract the ``bytes`` and ``start`` of every run of windows that may be duplicates."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(run: Column) -> Column:
            span_bytes = spans.slice_bytes(
                text_bytes, spans.span(run["start"], run["end"] + length - 1)
            )
            return F.struct(run["start"].alias("start"), span_bytes.alias("bytes"))

        return F.transform(_candidate_window_ranges(text_bytes, length), extract_span)

    return texts.select("key", F.inline(spans.let(F.col("bytes"), extract_spans)))


def _split_into_passages(candidate_spans: DataFrame, length: int) -> DataFrame:
    """Split spans where the anchor changes. ``lead`` is the anchor's offset in a passage."""

    def split_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = to_byte_buffer(batch["bytes"])
            for bucket, row, start, count, anchor_offset in iter_anchor_runs(
                batch["bytes"], length
            ):
                sizes = count + length - 1
                passage_bytes = data[concat_ranges(offsets[row] + start, sizes)]
                yield pa.record_batch(
                    {
                        "bucket": bucket,
                        "lead": anchor_offset,
                        "bytes": from_byte_buffer(
                            passage_bytes, lengths_to_offsets(sizes)
                        ),
                        "key": batch["key"].take(row),
                        "start": batch["start"].to_numpy()[row] + start,
                    }
                )

    return candidate_spans.mapInArrow(
        split_spans, "bucket long, lead long, bytes binary, key long, start long"
    )


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``key`` and ``start``, keeping the earliest.

    Later copies cannot contain the first occurrence of any window.
    """
    content_columns = excerpts.drop("key", "start").columns
    deduplicated = excerpts.groupBy(*content_columns).agg(
        F.min(F.struct("key", "start")).alias("first")
    )
    return deduplicated.select(*content_columns, "first.*")


def _split_oversized_buckets(
    passages: DataFrame, length: int, max_passages: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return all passages in buckets of bounded size, and the scratch tables that back them."""
    bounded_parts, scratch_tables = [], [passages]
    for width in _BAND_WIDTHS:
        bucket_sizes = passages.groupBy("bucket").count()
        oversized_buckets = materialize_with_shuffle_cleanup(
            bucket_sizes.filter(F.col("count") > max_passages), "crowded"
        )
        scratch_tables.append(oversized_buckets)
        if oversized_buckets.isEmpty():
            break
        with_counts = lookup(
            passages, oversized_buckets, ["bucket"], row_id="xxhash64(key, start)"
        )
        bounded_parts.append(with_counts.filter("count IS NULL").drop("count"))
        rebucketed = _rebucket_by_band(
            with_counts.filter("count IS NOT NULL"), length, width
        )
        passages = materialize_with_shuffle_cleanup(
            _deduplicate_excerpts(rebucketed), "passages"
        )
        scratch_tables.append(passages)
    return reduce(DataFrame.unionByName, bounded_parts, passages), scratch_tables


def _rebucket_by_band(passages: DataFrame, length: int, width: int) -> DataFrame:
    """Split passages into bands of ``width`` anchor offsets, bucketed by their common substring.

    The windows in a band share all but ``width - 1`` bytes, so at width 1 each bucket holds a
    single window.
    """
    min_anchor_offset = f"lead - (length(bytes) - {length})"
    bands = passages.selectExpr(
        "*",
        f"explode(sequence(({min_anchor_offset}) div {width} * {width}, lead, {width})) AS band",
    ).selectExpr(
        "*",
        f"least(lead, band + {width - 1}) AS high",
        f"greatest({min_anchor_offset}, band) AS low",
    )
    return bands.selectExpr(
        f"xxhash64(band, substr(bytes, lead - band + 1, {length - width + 1})) AS bucket",
        "high AS lead",
        f"substr(bytes, lead - high + 1, high - low + {length}) AS bytes",
        "key",
        "start + lead - high AS start",
    )


def _find_first_occurrences(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield first-occurrence window ranges. Passages must be sorted by bucket, then position."""
    for batch in rebatch_by_key(batches, "bucket"):
        data, offsets = to_byte_buffer(batch["bytes"])
        window_counts = np.diff(offsets) - length + 1
        window_starts = concat_ranges(offsets[:-1], window_counts)
        anchor_positions = offsets[:-1] + batch["lead"].to_numpy()
        bucket_ids = np.cumsum(changes(batch["bucket"].to_numpy()))
        # Only windows with the anchor at the same offset can be equal.
        buckets = (
            np.repeat(bucket_ids * length - anchor_positions, window_counts)
            + window_starts
        )
        order = np.argsort(buckets, kind="stable")
        suffixes, is_duplicate = sort_suffixes(
            data, window_starts[order], buckets[order], length
        )
        is_first = np.zeros(len(data) + 1, bool)
        is_first[suffixes[~is_duplicate] + 1] = True
        starts, ends = np.flatnonzero(is_first[1:] != is_first[:-1]).reshape(-1, 2).T
        row = np.searchsorted(offsets, starts, "right") - 1
        shift = batch["start"].to_numpy()[row] - offsets[row]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row),
                "start": starts + shift,
                "end": ends + shift,
            }
        )


def iter_anchor_runs(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield runs of consecutive windows that share an anchor, covering every window once.

    Each array has five rows: the anchor's hash, the text's index in ``texts``, the first window's
    offset, the number of windows, and the anchor's offset in the first window.
    """
    data, offsets = to_byte_buffer(texts)
    buffered_runs, buffered_count = [], 0
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        hashes, anchors = _compute_anchors(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1], length
        )
        bounds = np.append(np.flatnonzero(changes(anchors)), len(anchors))
        anchor_positions = (anchors[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
        row = np.searchsorted(offsets, chunk_start + anchor_positions, "right") - 1
        run_start = np.maximum(chunk_start + bounds[:-1], offsets[row])
        count = (
            np.minimum(chunk_start + bounds[1:], offsets[row + 1] - length + 1)
            - run_start
        )
        anchor_offset = chunk_start + anchor_positions - run_start
        runs = [
            hashes[anchor_positions].view(np.int64),
            row,
            run_start - offsets[row],
            count,
            anchor_offset,
        ]
        buffered_runs.append(np.compress(count > 0, runs, axis=1))
        buffered_count += buffered_runs[-1].shape[1]
        if buffered_count >= _RUNS_PER_BATCH:
            yield np.hstack(buffered_runs)
            buffered_runs, buffered_count = [], 0
    if buffered_count:
        yield np.hstack(buffered_runs)


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash at each offset, and each window's anchor position in the low 32 bits."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_GAMMA
    for width in (8, 16):
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-width] * GOLDEN_GAMMA + hashes[width:]
    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    candidate_count = length - ANCHOR_BYTES + 1
    while covered < candidate_count:
        step = min(covered, candidate_count - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered += step
    return hashes, rolling_min
