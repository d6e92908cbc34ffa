"""The near-duplicate similarity rule and per-task matching within a bounded tile of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wardlight.llm.batches import (
    GOLDEN_GAMMA,
    changes,
    lengths_to_offsets,
    iter_chunk_slices,
)
from wardlight.llm.set_sketch import band_keys, estimate_jaccard, merge, sketch

MAX_BANDS = 63
# Prune pairs whose estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6
_MAX_BATCH_BYTES = 2**20
_SET_BATCH_SIZE = 48
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimilarityRule:
    """Texts match if the Jaccard similarity of their word shingles is at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``words`` words
    forms one shingle. Shingles are stored as 64-bit hashes. The number of LSH bands is chosen so
    that the false negative probability is ``miss_chance`` at the threshold, and far lower above it.
    """

    words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.words < 1 or not 0.25 <= self.threshold <= 1 or self.bands > MAX_BANDS:
            raise ValueError(
                "needs words >= 1, a threshold from 0.25 to 1, miss_chance >= 2e-8"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a ratio of integers, so that sizes are compared without rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def rows(self) -> int:
        """Registers per band, maximized subject to a collision rate >= 25% at the threshold."""
        return max(
            rows for rows in range(1, 13) if rows == 1 or self.threshold**rows >= 0.25
        )

    @property
    def bands(self) -> int:
        band_miss_probability = max(1 - self.threshold**self.rows, 0.1)
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_probability))

    def describe(
        self, texts: pa.Array
    ) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Yield the shingle sets and sketches of UTF-8 texts in batches."""
        for chunk in iter_chunk_slices(texts, _MAX_BATCH_BYTES):
            sets = shingle_sets(texts[chunk], self.words)
            set_batches = [
                sets[i : i + _SET_BATCH_SIZE]
                for i in range(0, len(sets), _SET_BATCH_SIZE)
            ]
            yield sets, np.vstack([self._sketches(batch) for batch in set_batches])

    def _sketches(self, sets: list[np.ndarray]) -> np.ndarray:
        """Sketch sets in chunks and merge them, bounding memory without changing the result."""
        starts = range(0, max(map(len, sets)) + 1, _SHINGLE_BATCH_SIZE)
        chunks = (
            [shingles[start : start + _SHINGLE_BATCH_SIZE] for shingles in sets]
            for start in starts
        )
        return reduce(
            merge, (sketch(chunk, self.rows * self.bands) for chunk in chunks)
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes[words.indices.to_numpy()]
    is_nonempty = word_hashes != xxh3_64_intdigest(b"")
    text_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )[is_nonempty]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that a short text still produces one shingle.
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * shingle_size] = word_hashes[
        is_nonempty
    ]
    shingles = padded[: starts[-1]]
    for offset in range(1, shingle_size):
        shingles = shingles * GOLDEN_GAMMA + padded[offset : offset + starts[-1]]
    ends = starts[:-1] + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in zip(starts, ends))
    return [hashes[changes(hashes)] for hashes in sorted_shingles]


class NearDuplicateLinker:
    """Merges near-duplicate components by LSH banding, Jaccard estimation and exact checks."""

    def __init__(self, rule: SimilarityRule, texts: pa.Array):
        sketched_batches = list(rule.describe(texts))
        self._sets = [shingles for sets, _ in sketched_batches for shingles in sets]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._sketches = np.vstack([sketches for _, sketches in sketched_batches])
        self._bands = band_keys(self._sketches, rule.bands)
        self._needed = rule.fraction
        variance = (
            max(rule.threshold * (1 - rule.threshold), 0.16) / self._sketches.shape[1]
        )
        self._plausible = rule.threshold - _STANDARD_ERRORS * math.sqrt(variance)

    def link(
        self,
        tile: slice,
        passive_count: int,
        band_masks: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return a tile's ``labels``, each replaced by the minimum in its connected component.

        The first ``passive_count`` texts are compared against the remaining texts. If it is zero,
        all pairs are compared. A pair is skipped if it is already connected or belongs to another
        tile, meaning that its first shared band is not set in ``band_masks`` for the earlier text.
        """
        labels, bands = labels.copy(), self._bands[tile]
        for text_idx in range(max(passive_count, 1), len(labels)):
            candidates = np.flatnonzero(
                labels[: passive_count or text_idx] != labels[text_idx]
            )
            shared_bands = bands[candidates] == bands[text_idx]
            candidates = candidates[
                shared_bands.any(axis=1)
                & (band_masks[candidates] >> shared_bands.argmax(axis=1) & 1 == 1)
            ]
            if not len(candidates):
                continue
            candidates = (
                self._likeliest(tile.start + text_idx, tile.start + candidates)
                - tile.start
            )
            # Verify the best candidate first: in a duplicate cluster, one match connects the rest.
            for batch in (candidates[:1], candidates[1:]):
                batch = batch[labels[batch] != labels[text_idx]]
                if len(batch):
                    matches = batch[
                        self._verify(tile.start + text_idx, tile.start + batch)
                    ]
                    min_label, *labels_to_merge = sorted(
                        {labels[text_idx], *labels[matches]}
                    )
                    for label in labels_to_merge:
                        labels[labels == label] = min_label
        return labels

    def _likeliest(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Prune ``candidates`` by estimated similarity and return the rest, most similar first."""
        sketches, sizes = self._sketches, self._sizes
        estimates = estimate_jaccard(
            sketches[text_idx], sizes[text_idx], sketches[candidates], sizes[candidates]
        )
        order = np.argsort(-estimates, kind="stable")
        return candidates[order[estimates[order] >= self._plausible]]

    def _verify(self, text_idx: int, candidates: Sequence[int]) -> np.ndarray:
        shingles = self._sets[text_idx]
        candidate_sizes = self._sizes[candidates]
        candidate_shingles = np.concatenate(
            [self._sets[candidate] for candidate in candidates]
        )
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(candidate_sizes)[:-1], dtype=np.int64
        )
        union_sizes = len(shingles) + candidate_sizes - intersection_sizes
        return (
            intersection_sizes * self._needed.denominator
            >= union_sizes * self._needed.numerator
        )
