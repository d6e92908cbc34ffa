"""Near-duplicate document clustering with SetSketch and locality-sensitive hashing (LSH).

1. Sketch every text. Deduplicate identical shingle sets, keeping the smallest key as the
   representative.
2. Hash the registers into LSH bands. Assign each bucket to the *neighbourhood* of its *pivot*: the
   member with the most collisions across all its buckets, which tends to be the unedited original.
3. Shuffle each neighbourhood to one *tile*, the unit of work in which candidate pairs are estimated
   and verified. Split large neighbourhoods into blocks, each of which forms a tile with the pivot.
4. In multi-block neighbourhoods, compare the texts outside the largest component against every
   block. If there are many such texts, first subdivide the neighbourhood by rare shingles.
5. Compute the connected components of the resulting edges.

Bucket sizes are not capped, and candidate pairs are never materialized as rows: a tile emits fewer
edges than it has texts. A large duplicate cluster becomes one component in step 3, and texts that
only share a long passage are separated in step 4, so both cases take linear work. Only texts that
share even their rarest shingles without matching need pairwise block comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardlight.llm.batches import changes, rebatch_by_key
from wardlight.llm.rare_shingles import group_by_rare_shingles
from wardlight.llm.resemblance import NearDuplicateLinker, SimilarityRule
from wardlight.llm.rows import (
    ROW_COLUMN,
    Corpus,
    materialize_with_shuffle_cleanup,
    unpack_row,
)
from wardlight.llm.set_sketch import band_keys
from wardlight.operators.graphs import component_stars
from wardlight.operators.skew import lookup
from wardlight.sources.scratch import release

# For block sizing, a text gains one extra unit of weight per this many shingles.
_SHINGLES_PER_TEXT = 2_048
_WEIGHT = f"1 + n_shingles div {_SHINGLES_PER_TEXT}"
# Above this many loose blocks, pairwise comparison costs more than counting shingle frequencies.
_FEW_BLOCKS = 4


def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Groups are the connected components of whole-text matches. A component's id is its smallest
    ``doc_id``, and that document is marked as kept. ``block_size`` is the approximate maximum
    number of texts from one bucket that a task holds at once. It does not affect the result.

    Texts that are null or contain no words have no shingles and never match. Null ids sort last,
    and texts with the same id are ordered by digest. Rows with the same id and text are treated as
    one document and get the same result. Other columns are ignored. Empty input returns an empty
    result.
    """
    corpus = Corpus.of(docs)
    groups = _find_components(corpus, rule, block_size).select(
        F.col("key").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("key") == F.col("component")).alias("kept"),
    )
    return corpus.keys_to_ids(
        corpus.keys_to_ids(groups, "doc_id"), "component_id"
    ).select(groups.columns)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), block_size: int = 256
) -> DataFrame:
    """Return the original rows that ``near_duplicate_groups`` keeps, one row per document."""
    corpus = Corpus.of(docs)
    duplicate_keys = (
        _find_components(corpus, rule, block_size)
        .filter("key != component")
        .select("key")
    )
    retained_rows = corpus.rows.join(
        materialize_with_shuffle_cleanup(duplicate_keys, "copies"), "key", "anti"
    )
    return unpack_row(_deduplicate_by_key(corpus, retained_rows, ROW_COLUMN))


def _deduplicate_by_key(corpus: Corpus, df: DataFrame, column: str) -> DataFrame:
    if corpus.keys_are_ids:
        return df.select("key", column)
    return df.groupBy("key").agg(
        F.min_by(column, F.col(column).cast("string")).alias(column)
    )


def _find_components(
    corpus: Corpus, rule: SimilarityRule, block_size: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component`` (the component's minimum key)."""
    sketches = materialize_with_shuffle_cleanup(
        _sketches(corpus.rows, rule), "sketches"
    )
    representatives = materialize_with_shuffle_cleanup(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("key"), F.first("buckets").alias("buckets")),
        "originals",
    )
    members = _find_bucket_members(corpus, representatives, block_size)
    star_edges = component_stars(_links(_assign_blocks(members), rule))
    star_edges = _link_across_blocks(members, star_edges, rule, block_size)
    release(members)

    centres = representatives.join(star_edges.toDF("key", "centre"), "key", "left")
    centres_by_digest = materialize_with_shuffle_cleanup(
        centres.selectExpr("digest", "nvl(centre, key) AS centre"), "components"
    )
    release(representatives)
    labelled = lookup(
        sketches.drop("buckets"), centres_by_digest, ["digest"], row_id="key"
    )
    return labelled.selectExpr("key", "n_shingles", "nvl(centre, key) AS component")


def _sketches(df: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"]
            for sets, sketches in rule.describe(batch["text"]):
                buckets = band_keys(sketches, rule.bands).ravel()
                offsets = np.arange(len(sets) + 1) * rule.bands
                yield pa.record_batch(
                    {
                        "key": keys[: len(sets)],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "digest": [
                            xxh3_128_digest(shingles.tobytes()) for shingles in sets
                        ],
                        "buckets": pa.ListArray.from_arrays(offsets, buckets),
                    }
                )
                keys = keys[len(sets) :]

    texts = df.select("key", F.col("text").cast("binary"))
    schema = "key long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_bucket_members(
    corpus: Corpus, representatives: DataFrame, block_size: int
) -> DataFrame:
    """Return the texts that share an LSH bucket, with their neighbourhoods in ``places``.

    ``places`` has at most one entry per band. Each holds the ``pivot``, a bitmask of the bands
    assigned to that pivot (``owned``), and the number of ``blocks`` in the neighbourhood.
    """
    banded = representatives.select(
        "key", "n_shingles", F.posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets = materialize_with_shuffle_cleanup(
        banded.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    collisions = materialize_with_shuffle_cleanup(
        lookup(banded, shared_buckets, ["bucket"], row_id="key")
        .filter("count > 1")
        .selectExpr("*", "sum(count) OVER (PARTITION BY key) AS centrality"),
        "sharing",
    )
    pivot_expr = F.expr("min_by(key, struct(-centrality, key)) AS pivot")
    pivots = materialize_with_shuffle_cleanup(
        collisions.groupBy("bucket").agg(pivot_expr), "pivots"
    )
    memberships = materialize_with_shuffle_cleanup(
        lookup(collisions, pivots, ["bucket"], row_id="key")
        .groupBy("pivot", "key", "n_shingles")
        .agg(F.expr("bit_or(1L << band) AS owned")),
        "memberships",
    )
    block_count = (
        F.ceil(F.expr(f"sum({_WEIGHT})") / block_size).cast("int").alias("blocks")
    )
    large_neighbourhoods = materialize_with_shuffle_cleanup(
        memberships.groupBy("pivot").agg(block_count).filter("blocks > 1"),
        "neighbourhoods",
    )
    assignments = (
        lookup(memberships, large_neighbourhoods, ["pivot"], row_id="key")
        .groupBy("key", "n_shingles")
        .agg(
            F.expr(
                "collect_list(struct(pivot, owned, nvl(blocks, 1) AS blocks)) AS places"
            )
        )
    )
    members = materialize_with_shuffle_cleanup(
        assignments.join(_deduplicate_by_key(corpus, corpus.rows, "text"), "key"),
        "members",
    )
    release(shared_buckets, collisions, pivots, memberships, large_neighbourhoods)
    return members


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each text to one block per neighbourhood, replicating the pivot to every block."""
    block_ids_expr = "IF(key = pivot, sequence(0, blocks - 1), array(pmod(hash(pivot, key), blocks)))"
    return (
        members.selectExpr("key", "text", "inline(places)")
        .selectExpr("*", f"explode({block_ids_expr}) AS block")
        .selectExpr(
            "xxhash64(pivot, block) AS tile",
            "false AS passive",
            "key",
            "key AS label",
            "IF(key = pivot, -1, owned) AS owned",
            "text",
        )
    )


def _link_across_blocks(
    members: DataFrame, star_edges: DataFrame, rule: SimilarityRule, block_size: int
) -> DataFrame:
    """Return ``star_edges`` updated with matches between different blocks of a neighbourhood.

    Texts are reassigned to blocks: those outside the largest component go to the leading ``loose``
    blocks, and the rest to the ``settled`` blocks. Pairs of settled blocks are skipped because
    their texts are already connected.
    """
    labelled = materialize_with_shuffle_cleanup(
        members.selectExpr("key", "n_shingles", "inline(places)")
        .filter("blocks > 1")
        .join(star_edges.toDF("key", "centre"), "key", "left")
        .selectExpr("pivot", "key", "owned", "nvl(centre, key) AS label", "n_shingles"),
        "crowds",
    )
    layouts = _plan_block_layouts(labelled, block_size)
    if not layouts.filter(F.col("loose") > _FEW_BLOCKS).isEmpty():
        regrouped = _split_diffuse_neighbourhoods(
            lookup(labelled, layouts, ["pivot"], row_id="key"), members, rule
        )
        release(labelled, layouts)
        labelled = regrouped
        layouts = _plan_block_layouts(regrouped, block_size)
    if not layouts.isEmpty():
        block_expr = "IF(label = largest, loose + pmod(hash(key), settled), pmod(hash(key), loose))"
        partners_expr = "sequence(0, IF(label = largest, loose, loose + settled) - 1)"
        tiles = (
            lookup(labelled, layouts, ["pivot"], row_id="key")
            .filter("loose > 0")
            .join(members.select("key", "text"), "key")
            .selectExpr(
                "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
            )
            .selectExpr(
                "xxhash64(pivot, least(block, partner), greatest(block, partner)) AS tile",
                "block > partner AS passive",
                "key",
                "label",
                "owned",
                "text",
            )
        )
        new_edges = materialize_with_shuffle_cleanup(_links(tiles, rule), "links")
        if not new_edges.isEmpty():
            star_edges = component_stars(new_edges.union(star_edges))
        release(new_edges)
    release(labelled, layouts)
    return star_edges


def _plan_block_layouts(labelled: DataFrame, block_size: int) -> DataFrame:
    """Return the ``largest`` component and block counts of each multi-component neighbourhood."""

    def count_blocks(weight: Column) -> Column:
        # Use half-size blocks because each tile holds two of them.
        return F.ceil(2 * weight / block_size).cast("int")

    component_weights = labelled.groupBy("pivot", "label").agg(
        F.expr(f"sum({_WEIGHT}) AS weight")
    )
    return materialize_with_shuffle_cleanup(
        component_weights.groupBy("pivot")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("largest"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("loose"),
            count_blocks(F.max("weight")).alias("settled"),
        )
        .filter("loose > 0"),
        "layouts",
    )


def _split_diffuse_neighbourhoods(
    rows_with_layout: DataFrame, members: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Split neighbourhoods with many loose blocks by rare shingles, leaving the rest unchanged."""
    is_diffuse = F.col("loose") > _FEW_BLOCKS
    diffuse_members = (
        rows_with_layout.filter(is_diffuse).select("key", "label").distinct()
    )
    texts = materialize_with_shuffle_cleanup(
        diffuse_members.join(members.select("key", "n_shingles", "text"), "key"),
        "crowd",
    )
    groups = group_by_rare_shingles(texts, rule)
    subgroups = groups.selectExpr("*", "-1L AS owned")
    regrouped = materialize_with_shuffle_cleanup(
        subgroups.union(rows_with_layout.filter(~is_diffuse).select(subgroups.columns)),
        "crowds",
    )
    release(texts, groups)
    return regrouped


def _links(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return (``high``, ``low``) edges between labels that are connected within a ``tile``."""
    texts = tiles.withColumn("text", F.col("text").cast("binary"))
    # Tile sizes vary by 100x. Range partitioning balances them; hash partitioning would cause skew.
    partitioned = texts.repartitionByRange("tile")
    sorted_texts = partitioned.sortWithinPartitions("tile", F.desc("passive"), "owned")
    return sorted_texts.mapInArrow(partial(_link_tiles, rule), "high long, low long")


def _link_tiles(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        linker = NearDuplicateLinker(rule, batch["text"])
        tiles, is_passive, band_masks, labels = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "passive", "owned", "label")
        )
        offsets = np.append(np.flatnonzero(changes(tiles)), len(tiles))
        merged_labels = np.concatenate(
            [
                linker.link(
                    tile, int(is_passive[tile].sum()), band_masks[tile], labels[tile]
                )
                for tile in map(slice, offsets[:-1], offsets[1:])
            ]
        )
        high, low = np.unique(
            np.compress(merged_labels < labels, [labels, merged_labels], axis=1), axis=1
        )
        yield pa.record_batch({"high": high, "low": low})
