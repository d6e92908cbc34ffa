"""Hash-based suffix sorting for the passages within one Spark task.

Prefix sums of a polynomial hash test two substrings for equality in constant time. A binary search
using that test finds the longest common extension (LCE) of two suffixes, and the next byte
determines their order. This gives a logarithmic-time comparator for a merge sort. Each step is
vectorized over all pending comparisons.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlight.llm.batches import changes, mix64, concat_ranges

SuffixComparator = Callable[[np.ndarray, np.ndarray], np.ndarray]

_OUTPUTS_PER_LANE = 16
_VERIFY_BATCH_SIZE = 2**13


class PrefixHashes:
    """Compares suffixes of ``data`` on their first ``depth`` bytes, with hashes modulo 2 ** 64."""

    def __init__(self, data: np.ndarray, depth: int, base: int):
        self._data, self._depth = data, depth
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers, out=self._sums[1:])

    def common_extension(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Return the hash-based LCE of the suffixes at ``a`` and ``b``, up to ``limit`` bytes."""
        # Multiply each side by the other's power to align both hashes to the same exponent.
        scale_a = self._powers[b]
        scale_b = self._powers[a]
        start_diff = self._sums[a] * scale_a - self._sums[b] * scale_b
        lce = np.zeros(len(a), np.int64)
        for bit in reversed(range(limit.bit_length())):
            probe = np.minimum(lce + (1 << bit), limit)
            hashes_match = (
                self._sums[a + probe] * scale_a - self._sums[b + probe] * scale_b
                == start_diff
            )
            lce = np.where(hashes_match, probe, lce)
        return lce

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lce = self.common_extension(a, b, self._depth - 1)
        return self._data[a + lce] <= self._data[b + lce]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    bases: Iterable[int] = mix64(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1),
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket's suffixes by their first ``depth`` bytes, breaking ties by start offset.

    ``starts`` must ascend within each run of equal ``buckets``. Returns the suffix array and a mask
    of the entries that equal their predecessor. Adjacent entries are verified byte by byte to
    detect hash collisions that affected the order. On failure the sort is retried with the next
    base, finally falling back to direct byte comparisons, so the result is always exact.
    """

    def bytes_in_order(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _compare_bytes(data, a, b, depth) <= 0

    is_bucket_start = changes(buckets)
    bucket_starts = np.flatnonzero(is_bucket_start)
    successor_indices = np.flatnonzero(~is_bucket_start)
    sizes = np.diff(bucket_starts, append=len(starts))
    hash_comparators = (PrefixHashes(data, depth, base).in_order for base in bases)
    for in_order in itertools.chain(hash_comparators, [bytes_in_order]):
        suffixes = _merge_sort(starts, bucket_starts, sizes, in_order)
        previous = suffixes[successor_indices - 1]
        current = suffixes[successor_indices]
        diffs = _compare_bytes(data, previous, current, depth)
        if np.all((diffs < 0) | (diffs == 0) & (previous < current)):
            break
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[successor_indices] = diffs == 0
    return suffixes, is_duplicate


def _compare_bytes(
    data: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int
) -> np.ndarray:
    """Return the first nonzero byte difference between the suffixes at ``a`` and ``b``, or 0."""
    windows = sliding_window_view(data, depth)
    mismatch_offsets = np.empty(len(a), np.int64)
    for batch_start in range(0, len(a), _VERIFY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _VERIFY_BATCH_SIZE)
        mismatch_offsets[batch] = (windows[a[batch]] != windows[b[batch]]).argmax(
            axis=1
        )
    return data[a + mismatch_offsets].astype(np.int16) - data[b + mismatch_offsets]


def _merge_sort(
    items: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, in_order: SuffixComparator
) -> np.ndarray:
    """Sort each bucket ``items[first : first + size]`` with a stable bottom-up merge sort."""
    width = 1
    while (is_unsorted := sizes > width).any():
        firsts = firsts[is_unsorted]
        sizes = sizes[is_unsorted]
        merge_counts = (sizes + width - 1) // (2 * width)
        starts = np.repeat(firsts, merge_counts) + 2 * width * concat_ranges(
            np.zeros_like(merge_counts), merge_counts
        )
        ends = np.minimum(starts + 2 * width, np.repeat(firsts + sizes, merge_counts))
        items = _merge(items, starts, starts + width, ends, in_order)
        width *= 2
    return items


def _merge(
    items: np.ndarray,
    starts: np.ndarray,
    middles: np.ndarray,
    ends: np.ndarray,
    in_order: SuffixComparator,
) -> np.ndarray:
    """Merge each pair of adjacent sorted runs, ``[start, middle)`` and ``[middle, end)``.

    A long merge is split into short lanes that advance in lockstep. Each lane's starting position
    in the two runs is found by binary search (Odeh et al., "Merge Path", 2012).
    """
    lane_counts = -(-(ends - starts) // _OUTPUTS_PER_LANE)
    start, middle, end = (
        np.repeat(bound, lane_counts) for bound in (starts, middles, ends)
    )
    out_pos = start + _OUTPUTS_PER_LANE * concat_ranges(
        np.zeros_like(lane_counts), lane_counts
    )
    left = np.maximum(start, out_pos - (end - middle))
    high = np.minimum(out_pos, middle)
    while len(pending := np.flatnonzero(left < high)):
        probe = (left[pending] + high[pending]) // 2
        advance = in_order(
            items[probe], items[middle[pending] + out_pos[pending] - probe - 1]
        )
        left[pending[advance]], high[pending[~advance]] = (
            probe[advance] + 1,
            probe[~advance],
        )

    merged = items.copy()
    for _ in range(_OUTPUTS_PER_LANE):
        if not (active := out_pos < end).all():
            out_pos = out_pos[active]
            left = left[active]
            middle = middle[active]
            end = end[active]
        right = middle + out_pos - left
        take_left = left < middle
        to_compare = np.flatnonzero(take_left & (right < end))
        take_left[to_compare] = in_order(
            items[left[to_compare]], items[right[to_compare]]
        )
        merged[out_pos] = items[np.where(take_left, left, right)]
        out_pos, left = out_pos + 1, left + take_left
    return merged
