"""Deduplicate lines, paragraphs and long passages across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import spans
from wardlight.llm.rows import (
    ROW_COLUMN,
    Corpus,
    pack_row,
    materialize_with_shuffle_cleanup,
    unpack_row,
    text_or_empty,
)
from wardlight.llm.suffix_dedup import remove_repeated_substrings
from wardlight.operators.skew import lookup
from wardlight.sources.scratch import release

# A unit includes its trailing line break or blank lines, so the units cover the entire text.
UNIT_PATTERNS = {"line": r"[^\n]+\n?|\n", "paragraph": r"(?s).+?(?:\n\s*\n|\z)"}
# Matches any word separator that is not already a single space.
_SEPARATOR_PATTERN = (
    r"(?:[^\p{L}\p{M}\p{N} ]| (?=[^\p{L}\p{M}\p{N}]))[^\p{L}\p{M}\p{N}]*"
)
# Matches the whole words of one line. The input needs one character of context at each end.
_WHOLE_WORDS_PATTERN = r"(?<=\s)\S(?:[^\n]*\S)?(?=\s)"
# A duplicate unit within all three thresholds may be a chance match rather than a copy.
CHANCE_WORDS, CHANCE_BYTES, CHANCE_USES = 3, 24, 9


def remove_repeated_lines(docs: DataFrame, min_passage_words: int = 50) -> DataFrame:
    """Remove duplicate lines from ``text``, along with long duplicate passages within lines.

    Whole lines are deduplicated by ``remove_repeated_units``, keeping chance matches. A copied
    passage may cover only part of a line or be wrapped differently, so spans found by
    ``remove_repeated_substrings`` are also removed. Each is trimmed to word boundaries and must
    contain at least ``min_passage_words`` whitespace-delimited words.

    Adds ``kept_text`` and ``removed``, which lists the ``start`` and ``end`` code point offsets of
    each removed line or partial line. Both rules run on the original input and keep the first
    occurrence. Nulls, duplicate rows and other columns are handled as in ``remove_repeated_units``.
    """
    input_columns = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    substring_matches = remove_repeated_substrings(pack_row(docs, **input_columns))
    passage_spans = _passage_line_spans(
        text_or_empty().cast("binary"), F.col("removed"), min_passage_words
    )
    docs_with_spans = materialize_with_shuffle_cleanup(
        substring_matches.select(ROW_COLUMN, passage_spans.alias("parts")),
        "passage-parts",
    )
    deduplicated_docs = remove_repeated_units(
        docs_with_spans.withColumns(
            {name: F.col(ROW_COLUMN)[name] for name in input_columns}
        ),
        spare_chance=True,
    )
    line_spans = F.transform(
        "removed", lambda span: spans.span(span["start"], span["end"])
    )
    removals = deduplicated_docs.select(
        ROW_COLUMN, _outermost_spans(F.concat(line_spans, "parts")).alias("cuts")
    )
    kept_text = spans.replace_spans(
        F.col(ROW_COLUMN)["text"].cast("string"), F.col("cuts")
    )
    return unpack_row(removals, kept_text=kept_text, removed=F.col("cuts"))


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    rank: str | None = None,
    spare_chance: bool = False,
) -> DataFrame:
    """Deduplicate the lines or paragraphs of ``text``, keeping the first occurrence of each.

    Units are compared by their lowercased words, where a word is a run of letters, marks and
    digits. Any unit containing a word is eligible, however short. Units without words, such as
    blank lines, are kept as formatting. Occurrences are sorted ascending by the ``rank`` column if
    given (nulls last), then ``doc_id``, then offset. Adds ``kept_text`` and ``removed``. The latter
    lists each removed unit, including its line break, by its ``start`` and ``end`` code point
    offsets in the original text, with the ``first_doc_id`` and ``first_start`` of the retained
    occurrence.

    With ``spare_chance``, a unit like "Thank you" is kept if it is short, rare in the corpus and
    not adjacent to another duplicate. Frequent or consecutive short duplicates are still removed.

    Null and empty texts are unchanged. Null ids sort last, and texts sharing an id are ordered by
    digest. Rows with the same id and text count as one document and get the same result. All
    columns other than the two outputs are preserved. Empty input produces an empty result.

    Only digests and offsets are aggregated. The first occurrence is found with partial aggregation
    and joined back with a salted join, so even a line in a third of all documents causes no skew.
    """
    corpus = Corpus.of(docs)
    priority = F.col(ROW_COLUMN)[rank] if rank else F.lit(0)
    units = materialize_with_shuffle_cleanup(
        _split_into_units(
            corpus.rows.withColumn("rank", priority), UNIT_PATTERNS[unit]
        ),
        "units",
    )

    sort_key = F.struct(F.isnull("rank"), "rank", "key", "start")
    first_occurrences = materialize_with_shuffle_cleanup(
        units.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("uses"))
        .filter("uses > 1")
        .selectExpr(
            "digest", "uses", "first.key AS first_doc_id", "first.start AS first_start"
        ),
        "repeated-units",
    )
    duplicates = lookup(
        units, first_occurrences, ["digest"], row_id="xxhash64(key, start)"
    ).filter("key != first_doc_id OR start != first_start")
    is_chance_candidate = (
        F.lit(spare_chance) & F.col("short") & (F.col("uses") <= CHANCE_USES)
    )
    removal = F.struct("start", "end", "first_doc_id", "first_start")
    repeat = F.struct(
        "number", is_chance_candidate.alias("doubtful"), removal.alias("removal")
    )
    removals = materialize_with_shuffle_cleanup(
        corpus.keys_to_ids(duplicates, "first_doc_id")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(repeat)).alias("repeats"))
        .select(
            "key", spans.let(F.col("repeats"), _exclude_chance_matches).alias("removed")
        ),
        "removals",
    )
    release(units, first_occurrences)

    removed_spans = F.coalesce("removed", F.array())
    return unpack_row(
        corpus.rows.drop("text").join(removals, "key", "left"),
        kept_text=spans.replace_spans(
            F.col(ROW_COLUMN)["text"].cast("string"), removed_spans
        ),
        removed=removed_spans,
    )


def _exclude_chance_matches(repeats: Column) -> Column:
    """Return each duplicate's ``removal`` span, skipping chance matches with no adjacent duplicate."""

    def should_remove(repeat: Column, i: Column) -> Column:
        after_previous, before_next = (
            F.get(repeats, i + step)["number"] - step for step in (-1, 1)
        )
        return (
            ~repeat["doubtful"]
            | (after_previous == repeat["number"])
            | (before_next == repeat["number"])
        )

    return F.filter(repeats, should_remove)["removal"]


def _passage_line_spans(
    text_bytes: Column, byte_spans: Column, min_words: int
) -> Column:
    """Convert ``byte_spans`` with at least ``min_words`` whole words to per-line code point spans.

    The resulting spans are trimmed to word boundaries.
    """

    def find_line_offsets(padded: Column, byte_span: Column) -> Column:
        def get_offsets_if_long_enough(matches: Column) -> Column:
            word_count = F.regexp_count(
                F.array_join(matches["value"], " "), F.lit(r"\S+")
            )
            offsets = F.flatten(
                F.transform(matches, lambda span: F.array(span["start"], span["end"]))
            )
            absolute_offsets = F.transform(
                offsets, lambda offset: offset + byte_span["start"]
            )
            return F.when(word_count >= min_words, absolute_offsets).otherwise(
                F.array()
            )

        # Decode as Latin-1 (one character per byte) so a span can start or end mid-character.
        context_bytes = spans.slice_bytes(
            padded, spans.span(byte_span["start"], byte_span["end"] + 2)
        )
        text = F.decode(context_bytes, "ISO-8859-1")
        return spans.let(
            spans.let(
                text, lambda decoded: spans.find_matches(decoded, _WHOLE_WORDS_PATTERN)
            ),
            get_offsets_if_long_enough,
        )

    def to_code_point_offsets(padded: Column, offsets: Column) -> Column:
        def get_segment_length(offset: Column, i: Column) -> Column:
            segment = spans.span(F.coalesce(F.get(offsets, i - 1), F.lit(1)), offset)
            return F.length(spans.slice_bytes(padded, segment).cast("string"))

        return spans.prefix_scan(F.transform(offsets, get_segment_length))

    def find_all_offsets(padded: Column) -> Column:
        byte_offsets = F.flatten(
            F.transform(
                byte_spans, lambda byte_span: find_line_offsets(padded, byte_span)
            )
        )
        return spans.let(
            byte_offsets, lambda offsets: to_code_point_offsets(padded, offsets)
        )

    def offsets_to_spans(offsets: Column) -> Column:
        starts = F.filter(offsets, lambda _, i: i % 2 == 0)
        ends = F.filter(offsets, lambda _, i: i % 2 == 1)
        return F.zip_with(starts, ends, lambda start, end: spans.span(start, end))

    return spans.let(
        spans.let(F.concat(F.lit(b" "), text_bytes, F.lit(b" ")), find_all_offsets),
        offsets_to_spans,
    )


def _outermost_spans(input_spans: Column) -> Column:
    """Sort and deduplicate spans, dropping any that are contained in another span."""

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: (i == 0) | (span["end"] > F.get(max_ends, i - 1)),
            )

        return spans.let(
            spans.prefix_scan(sorted_spans["end"], F.greatest), filter_by_max_end
        )

    keyed_spans = F.transform(
        input_spans,
        lambda span: F.struct(span["start"], -span["end"], span.alias("cut")),
    )
    return spans.let(F.sort_array(keyed_spans)["cut"], drop_nested)


def _normalize_unit(unit: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(unit), _SEPARATOR_PATTERN, " "))


def _split_into_units(docs: DataFrame, pattern: str) -> DataFrame:
    """Return one row per unit with a word: its index (``number``), offsets and 128-bit ``digest``."""

    def build_spans(units: Column) -> Column:
        ends = spans.prefix_scan(F.transform(units, lambda unit: F.length(unit)))
        return F.filter(
            F.zip_with(units, ends, unit_to_span), lambda span: span.isNotNull()
        )

    def unit_to_span(unit: Column, end: Column) -> Column:
        def build_hashed_span(normalized: Column) -> Column:
            digest = F.substring(F.unhex(F.sha2(normalized, 256)), 1, 16)
            is_short = F.octet_length(normalized) <= CHANCE_BYTES
            is_short &= F.substring_index(normalized, " ", CHANCE_WORDS) == normalized
            span = spans.span(end - F.length(unit), end, digest=digest, short=is_short)
            return F.when(normalized != "", span)

        return spans.let(_normalize_unit(unit), build_hashed_span)

    unit_spans = spans.let(F.regexp_extract_all("text", F.lit(pattern), 0), build_spans)
    exploded_units = docs.select(
        "key", "rank", F.posexplode(unit_spans).alias("number", "unit")
    )
    return exploded_units.select("key", "rank", "number", "unit.*")
