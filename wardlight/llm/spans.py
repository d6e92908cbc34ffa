"""Column functions for spans: arrays of structs with a zero-based ``start`` and exclusive ``end``.

All operate within a row using only built-in functions, and none is quadratic in the span count.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BYTES = 4
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    fields = {"start": start.cast("long"), "end": end.cast("long"), **extra_fields}
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an integer array, doubling the stride on each pass."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: F.coalesce(
                combine(F.get(totals, i - stride), total), total
            ),
        )

    def scan(totals: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(totals), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), totals, scan_step)

    return let(values.cast("array<long>"), scan)


def find_matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Return the leftmost non-overlapping matches satisfying ``predicate``, as spans with a ``value``.

    Offsets are in code points. They need a second scan, run only on texts with an accepted match.
    """

    def compute_spans(matches: Column, accepted: Column) -> Column:
        preceding_gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                preceding_gaps,
                matches,
                lambda gap, match: F.length(gap) + F.length(match),
            )
        )
        match_spans = F.zip_with(
            matches,
            ends,
            lambda match, end: span(end - F.length(match), end, value=match),
        )
        accepted_spans = F.filter(match_spans, lambda _, i: accepted[i])
        return F.when(F.array_contains(accepted, True), accepted_spans).otherwise(
            F.array()
        )

    def filter_matches(matches: Column) -> Column:
        mask = F.transform(
            matches, lambda match: predicate(match) if predicate else F.lit(True)
        )
        return let(mask, lambda accepted: compute_spans(matches, accepted))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), filter_matches)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans``, which must be sorted by start."""

    def build_merged_spans(starts: Column, max_ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(F.get(starts, i) > F.get(max_ends, i - 1), F.lit(True))

        merged_starts = F.filter(starts, lambda _, i: has_gap_before(i))
        merged_ends = F.filter(max_ends, lambda _, i: has_gap_before(i + 1))
        return F.zip_with(
            merged_starts, merged_ends, lambda start, end: span(start, end)
        )

    def merge_sorted(bound_spans: Column) -> Column:
        running_max_ends = prefix_scan(bound_spans["end"], F.greatest)
        return let(
            bound_spans["start"],
            lambda starts: let(
                running_max_ends, lambda max_ends: build_merged_spans(starts, max_ends)
            ),
        )

    return let(spans, merge_sorted)


def gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint ``spans``, including empty gaps."""

    def build_gaps(bound_spans: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), bound_spans["end"])
        ends = F.concat(bound_spans["start"], F.array(length))
        return F.zip_with(starts, ends, lambda start, end: span(start, end))

    return let(spans, build_gaps)


def slice_bytes(data: Column, bounds: Column, unit_bytes: int = 1) -> Column:
    """Slice binary ``data`` to the span ``bounds``, with offsets in units of ``unit_bytes`` bytes."""
    return F.substring(
        data,
        bounds["start"] * unit_bytes + 1,
        (bounds["end"] - bounds["start"]) * unit_bytes,
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint ``spans`` from binary ``data``."""

    def join_gaps(bound_data: Column) -> Column:
        gap_spans = gaps(spans, F.length(bound_data))
        return F.array_join(
            F.transform(
                gap_spans, lambda gap: slice_bytes(bound_data, gap).cast("string")
            ),
            "",
        )

    return let(data, join_gaps).cast("binary")


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each of the sorted, disjoint code point ``spans`` in ``text`` with ``replacement``.

    The text is sliced as fixed-width UTF-32, so locating an offset needs no scan from the start.
    """

    def decode_gap(utf32: Column, gap: Column) -> Column:
        # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
        with_bom = F.concat(
            F.lit(_UTF32_BYTE_ORDER_MARK), slice_bytes(utf32, gap, _UTF32_BYTES)
        )
        return F.decode(with_bom, "UTF-32")

    def join_gaps(utf32: Column, bound_spans: Column) -> Column:
        gap_spans = gaps(bound_spans, (F.length(utf32) / _UTF32_BYTES).cast("long"))
        return F.array_join(
            F.transform(gap_spans, lambda gap: decode_gap(utf32, gap)), replacement
        )

    def apply_replacements(bound_spans: Column) -> Column:
        replaced_text = let(
            F.encode(text, "UTF-32"), lambda utf32: join_gaps(utf32, bound_spans)
        )
        return F.when(F.size(bound_spans) > 0, replaced_text).otherwise(text)

    return let(spans, apply_replacements)
