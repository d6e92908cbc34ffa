"""Extract the main text of web pages by removing site template boilerplate.

Each page is parsed once into blocks with the hashes of their element subtrees. Spark counts the
hashes per host, and subtrees that recur on many of a host's pages are removed from all of them.
Frequency counts cannot detect boilerplate that differs on every page, such as reader comments, or
any on a host with only one or two pages. Those cases fall back to markup heuristics.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.html_blocks import parse_blocks
from wardlight.llm.rows import (
    ROW_COLUMN,
    pack_row,
    materialize_with_shuffle_cleanup,
    unpack_row,
)
from wardlight.operators.skew import lookup
from wardlight.sources.scratch import release

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_BLOCK_SCHEMA = "struct<text: string, subtree: long, slot: long, in_article: boolean, marked: boolean>"
_ARROW_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "subtree": pa.int64(),
        "slot": pa.int64(),
        "in_article": pa.bool_(),
        "marked": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum number (``pages``) and fraction (``share``) of a host's pages to occur on."""

    pages: int
    share: float

    def reached(self, page_count: Column) -> Column:
        return (page_count >= self.pages) & (
            page_count >= self.share * F.col("host_pages")
        )


def extract_main_text(
    pages: DataFrame,
    fixed_threshold: RecurrenceThreshold = RecurrenceThreshold(3, 0.4),
    article_threshold: RecurrenceThreshold = RecurrenceThreshold(5, 0.8),
    min_rotating_share: float = 0.9,
    min_rotating_pages: int = 5,
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, one line per block.

    A subtree belongs to the template if it meets ``fixed_threshold`` on the host in ``url``.
    Articles can legitimately repeat lines, so ``article_threshold`` applies inside ``article`` and
    ``main`` elements. Elsewhere, subtrees that rotate through a slot, such as adverts, are also
    counted together. A slot is rotating if subtrees found on at least ``min_rotating_pages`` pages
    make up ``min_rotating_share`` of its variable content. Rarer blocks in such a slot are kept
    unless their markup flags them as boilerplate. If rotating content is most of a page's text
    outside the fixed template, it is treated as the article and kept. Pages are deduplicated by
    content for counting, so copies of a page do not cause its article to be classed as template.
    Also adds ``n_template_blocks``, the number of blocks removed as template, and
    ``n_marked_blocks``, the number removed only because of their markup.

    Character references are decoded, and whitespace and line breaks within a block collapse to one
    space. Null or empty HTML yields empty text. Malformed markup and pages of any length or depth
    are parsed in full. A page without a host has no template. Duplicate rows are preserved, as are
    all other columns unless they share a name with one of the three outputs. Empty input returns
    an empty result.
    """
    host = F.nullif(
        F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1)),
        F.lit(""),
    )
    packed_df = pack_row(pages, host=host, blocks=_extract_blocks(F.col("html")))
    parsed_df = materialize_with_shuffle_cleanup(
        packed_df.withColumn(ROW_COLUMN, F.col(ROW_COLUMN).dropFields("html")), "blocks"
    )
    subtree_counts = materialize_with_shuffle_cleanup(
        _count_subtrees(parsed_df), "subtrees"
    )
    templates = materialize_with_shuffle_cleanup(
        _detect_templates(
            subtree_counts,
            fixed_threshold,
            article_threshold,
            min_rotating_share,
            min_rotating_pages,
        ),
        "templates",
    )
    rare_subtrees = materialize_with_shuffle_cleanup(
        _find_rare_subtrees(parsed_df, subtree_counts, templates, min_rotating_pages),
        "rare-subtrees",
    )
    release(subtree_counts)

    def is_variable(block: Column) -> Column:
        return ~F.array_contains("subtrees", _subtree_key(block)).eqNullSafe(True)

    def is_page_specific(block: Column) -> Column:
        is_rotating = F.array_contains("slots", block["slot"]) & ~block["in_article"]
        is_rare = F.array_contains("rare", block["subtree"])
        return ~is_rotating.eqNullSafe(True) | is_rare.eqNullSafe(True)

    row_id = f"xxhash64({ROW_COLUMN}.url, blocks.subtree)"
    keyed_df = parsed_df.withColumn("content", _content_hash())
    with_template_df = lookup(keyed_df, templates, ["host"], row_id)
    is_mostly_rotating = 2 * _content_length("own") < _content_length("changing")
    classified_df = (
        lookup(
            with_template_df,
            rare_subtrees,
            ["host", "content"],
            row_id,
            counted=keyed_df,
        )
        .withColumn("changing", F.filter("blocks", is_variable))
        .withColumn("own", F.filter("changing", is_page_specific))
        .withColumn(
            "own", F.when(is_mostly_rotating, F.col("changing")).otherwise(F.col("own"))
        )
        .withColumn("kept", F.filter("own", lambda block: ~block["marked"]))
    )
    return unpack_row(
        classified_df,
        text=F.array_join("kept.text", "\n"),
        n_template_blocks=F.size("blocks") - F.size("own"),
        n_marked_blocks=F.size("own") - F.size("kept"),
    )


def _extract_blocks(html: Column) -> Column:
    @F.arrow_udf(f"array<{_BLOCK_SCHEMA}>")
    def parse(pages: pa.Array) -> pa.Array:
        texts = ((page.as_py() or b"").decode("utf-8-sig", "replace") for page in pages)
        return pa.array(
            [parse_blocks(text) for text in texts], pa.list_(_ARROW_BLOCK_TYPE)
        )

    return parse(html.cast("string").cast("binary"))


def _subtree_key(block: Column) -> Column:
    """Return the non-negative subtree hash, or its bitwise complement for blocks in the article."""
    return F.when(block["in_article"], F.bitwise_not(block["subtree"])).otherwise(
        block["subtree"]
    )


def _block_metadata() -> Column:
    """Return the page's ``blocks`` without the ``text`` field."""
    return F.arrays_zip(
        "blocks.subtree", "blocks.slot", "blocks.in_article", "blocks.marked"
    )


def _content_hash() -> Column:
    """Hash the page's unmarked ``blocks`` to identify duplicate pages."""
    return F.xxhash64(
        F.filter(_block_metadata(), lambda block: ~block["marked"])["subtree"]
    )


def _content_length(blocks_col: str) -> Column:
    """Count the characters in the unmarked blocks of ``blocks_col``."""
    texts = F.filter(blocks_col, lambda block: ~block["marked"])["text"]
    return F.aggregate(
        texts, F.lit(0).cast("long"), lambda acc, text: acc + F.length(text)
    )


def _count_subtrees(parsed_df: DataFrame) -> DataFrame:
    """Count distinct ``pages`` per ``host`` and ``subtree``, and record the subtree's ``slot``.

    A null subtree is added to every page, so its count is the host's page count. Partial aggregation
    runs before the shuffle, so even a host with a third of all pages is spread across all tasks.
    """
    subtree_slots = F.transform(
        _block_metadata(),
        lambda block: F.struct(_subtree_key(block).alias("subtree"), block["slot"]),
    )
    occurrences = parsed_df.filter("host IS NOT NULL").select(
        "host",
        _content_hash().alias("content"),
        F.concat(subtree_slots, F.array(F.lit(None))).alias("seen"),
    )
    return (
        occurrences.select("host", "content", F.inline("seen").alias("subtree", "slot"))
        .groupBy("host", "subtree")
        .agg(F.count_distinct("content").alias("pages"), F.min("slot").alias("slot"))
    )


def _detect_templates(
    subtree_counts: DataFrame,
    fixed_threshold: RecurrenceThreshold,
    article_threshold: RecurrenceThreshold,
    min_rotating_share: float,
    min_rotating_pages: int,
) -> DataFrame:
    """Return the template's fixed ``subtrees`` and rotating ``slots`` for each ``host``.

    Each must occur on a minimum share of pages, so a template is at most a few times a page's size.
    """
    page_count = F.col("pages")
    in_article = F.col("subtree") < 0
    host_page_counts = subtree_counts.filter("subtree IS NULL").select(
        "host", page_count.alias("host_pages")
    )
    hosts = materialize_with_shuffle_cleanup(host_page_counts, "hosts")
    is_fixed = F.when(in_article, article_threshold.reached(page_count)).otherwise(
        fixed_threshold.reached(page_count)
    )
    is_rotation_candidate = ~is_fixed & ~in_article
    slot_stats = (
        lookup(
            subtree_counts.filter("subtree IS NOT NULL"),
            hosts,
            ["host"],
            row_id="subtree",
        )
        .groupBy("host", "host_pages", "slot")
        .agg(
            F.collect_list(F.when(is_fixed, F.col("subtree"))).alias("subtrees"),
            F.sum(F.when(is_rotation_candidate, page_count)).alias("changing"),
            F.sum(
                F.when(
                    is_rotation_candidate & (page_count >= min_rotating_pages),
                    page_count,
                )
            ).alias("returning"),
        )
    )
    recurring_count = F.col("returning")
    is_rotating = fixed_threshold.reached(recurring_count) & (
        recurring_count >= min_rotating_share * F.col("changing")
    )
    template_slots = slot_stats.filter(is_rotating | (F.size("subtrees") > 0))
    return template_slots.groupBy("host").agg(
        F.flatten(F.collect_list("subtrees")).alias("subtrees"),
        F.collect_list(F.when(is_rotating, F.col("slot"))).alias("slots"),
    )


def _find_rare_subtrees(
    parsed_df: DataFrame,
    subtree_counts: DataFrame,
    templates: DataFrame,
    min_rotating_pages: int,
) -> DataFrame:
    """Collect the ``rare`` unmarked subtrees in rotating slots, per ``host`` and ``content`` hash.

    Results are grouped by page because a per-host array would grow with the host's page count.
    """
    candidate_blocks = F.filter(
        _block_metadata(), lambda block: ~block["marked"] & ~block["in_article"]
    )
    pages = parsed_df.select(
        "host", _content_hash().alias("content"), candidate_blocks.alias("loose")
    )
    occurrences = pages.select("host", "content", F.inline("loose")).distinct()
    rotating_blocks = lookup(occurrences, templates, ["host"], row_id="content").filter(
        "array_contains(slots, slot)"
    )
    rare_counts = subtree_counts.filter(
        (F.col("subtree") >= 0) & (F.col("pages") < min_rotating_pages)
    ).drop("slot")
    return (
        lookup(rotating_blocks, rare_counts, ["host", "subtree"], row_id="content")
        .filter("pages IS NOT NULL")
        .groupBy("host", "content")
        .agg(F.collect_set("subtree").alias("rare"))
    )
