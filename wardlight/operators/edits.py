"""Fuzzy matching of names within edit distance 2, without enumerating all matching pairs.

A deletion *variant* is a name with up to two characters removed, and its *gaps* are the deletion
positions. Two names are within two edits if and only if they share a variant with at most two gaps
between them. A name has over a hundred variants, so Spark shuffles only the names, into blocks of
bounded size, and the variants are generated locally in each task.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.frames import aggregate, repartition_by_size, union_all
from wardlight.operators.skew import lookup
from wardlight.sources.scratch import materialize, release

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Blocks above the limit are split. Smaller blocks are packed into tiles, and tiles into tasks.
MAX_BLOCK_VARIANTS = 8_000_000
VARIANTS_PER_TILE = 1_000_000
VARIANTS_PER_TASK = 50_000_000

# Cost of a name: its number of variants of length ``kept``, plus a per-row overhead of eight.
_WEIGHT = (
    "8 + array(1L, kept + 1L, (kept + 1L) * (kept + 2) div 2)[length(name) - kept]"
)
# The distinct length-``depth`` prefixes of those variants that start with ``prefix``.
_LONGER_PREFIXES = """filter(array_distinct(flatten(
    transform(sequence(IF(length(name) > kept, 0, depth), depth), a ->
        transform(sequence(IF(length(name) > kept + 1, a, depth), depth), b ->
            concat(left(name, a), substr(name, a + 2, b - a), substr(name, b + 3, depth - b))))
)), longer -> startswith(longer, prefix))"""


def links_within_two_edits(
    names: DataFrame, keys: Sequence[str], max_compared: int
) -> DataFrame:
    """Return materialized ``high``/``low`` edges with the same connectivity as all matching pairs.

    ``names`` has a ``node``, its ``name``, and the blocking ``keys`` on which a pair must match;
    all must be non-null. A *block* holds the names that share a key, variant length and variant
    prefix. Prefixes start empty and are extended while a block is too large. A block is compared
    pairwise instead if its name count exceeds neither ``max_compared`` nor the variant length.
    """
    block_keys = [*keys, "kept", "prefix"]
    lengths_expr = (
        "explode(sequence(greatest(length(name) - 2, 0), length(name))) AS kept"
    )
    members = names.selectExpr("node", "name", *keys, lengths_expr, "'' AS prefix")
    edge_dfs = []
    scratch_dfs = []
    num_oversized = True
    while num_oversized:
        blocks_df = materialize(
            _plan_blocks(members, block_keys, max_compared), "blocks"
        )
        agg_exprs = (
            "count_if(way = 'split')",
            "nvl(sum(variants) FILTER (WHERE way = 'tile'), 0)",
        )
        [(num_oversized, num_variants)] = blocks_df.selectExpr(*agg_exprs).collect()
        scratch_dfs.append(blocks_df)
        assigned_df = lookup(members, blocks_df, block_keys, "node")
        tiled_df = assigned_df.filter("way = 'tile'").select(
            "kept", "tile", "block", "node", "name"
        )
        tiles = repartition_by_size(
            tiled_df, ["kept", "tile"], num_variants, VARIANTS_PER_TASK
        ).groupBy("kept", "tile")
        edge_dfs.append(tiles.applyInArrow(_links_in_tile, "high long, low long"))
        edge_dfs.append(_compare_pairwise(assigned_df.filter("way = 'compare'")))
        if num_oversized:
            next_depth = F.expr("least(2 * length(prefix) + 1, kept)")
            split_df = assigned_df.filter("way = 'split'").withColumn(
                "depth", next_depth
            )
            prefix_expr = f"explode({_LONGER_PREFIXES}) AS prefix"
            members = materialize(
                split_df.selectExpr("node", "name", *keys, "kept", prefix_expr), "names"
            )
            scratch_dfs.append(members)
    edges_df = materialize(union_all(edge_dfs).distinct(), "links")
    release(*scratch_dfs)
    return edges_df


def _plan_blocks(
    members: DataFrame, block_keys: list[str], max_compared: int
) -> DataFrame:
    """Assign each block an id, a matching strategy (``way``) and a ``tile``."""
    strategy_expr = f"""CASE WHEN names = 1 THEN 'alone'
        WHEN names <= least(kept, {max_compared}) THEN 'compare'
        WHEN variants > {MAX_BLOCK_VARIANTS} AND length(prefix) < kept THEN 'split'
        ELSE 'tile' END AS way"""
    running_total = "sum(variants) OVER (PARTITION BY kept, way ORDER BY block)"
    return (
        aggregate(
            members, block_keys, {"names": "count(*)", "variants": f"sum({_WEIGHT})"}
        )
        .selectExpr("*", strategy_expr, "monotonically_increasing_id() AS block")
        .selectExpr(
            "*", f"({running_total} - variants) div {VARIANTS_PER_TILE} AS tile"
        )
    )


def _compare_pairwise(members: DataFrame) -> DataFrame:
    """Return ``high``/``low`` edges for names within two edits. Block sizes must be bounded."""
    matches = "filter(names, b -> b.node < a.node AND levenshtein(a.name, b.name, 2) >= 0).node"
    return (
        aggregate(members, ["block"], {"names": "collect_list(struct(node, name))"})
        .selectExpr(
            f"inline(transform(names, a -> struct(a.node AS high, {matches} AS lows)))"
        )
        .selectExpr("high", "explode(lows) AS low")
    )


def _links_in_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Link each name to one representative of every clique of similar names that it matches."""
    variant_len = key[0].as_py()
    tile = tile.group_by(["block", "name"], use_threads=False).aggregate(
        [("node", "list")]
    )
    nodes_by_name = tile["node_list"].combine_chunks()
    nodes = nodes_by_name.values.to_numpy()
    blocks = tile["block"].to_numpy()
    representatives = nodes[nodes_by_name.offsets.to_numpy()[:-1]]
    letters = (
        tile["name"]
        .to_numpy()
        .astype(f"U{variant_len + 2}")
        .view(np.uint32)
        .reshape(-1, variant_len + 2)
    )
    row_idx, gap1, gap2 = _find_candidate_variants(letters, blocks)

    # Hashes can collide, so from here on candidates are compared by their actual characters.
    positions = np.arange(variant_len + 2)
    keep_mask = (positions != gap1.clip(0, variant_len)[:, None]) & (
        positions != gap2.clip(0, variant_len)[:, None] + 1
    )
    variant_data = letters[row_idx][keep_mask].reshape(len(row_idx), variant_len)
    variant_data = pa.py_buffer(
        np.hstack([variant_data, blocks[row_idx].view(np.uint32).reshape(-1, 2)])
    )
    packed = pa.Array.from_buffers(
        pa.binary(4 * variant_len + 8), len(row_idx), [None, variant_data]
    )
    variant_ids = packed.dictionary_encode().indices.to_numpy().astype(np.int64)

    def encode_key(gap_a: np.ndarray | int, gap_b: np.ndarray | int) -> np.ndarray:
        return (variant_ids * (variant_len + 2) + gap_a) * (variant_len + 2) + gap_b

    no_gap = variant_len + 1
    all_rows = np.ones(len(row_idx), bool)
    join_keys = encode_key(gap1, gap2)
    max_one_gap = gap2 == no_gap
    joins = [
        (join_keys, all_rows, join_keys, all_rows),
        (variant_ids, max_one_gap, variant_ids, max_one_gap),
    ]
    joins += [
        (encode_key(gap, no_gap), ~max_one_gap, join_keys, max_one_gap)
        for gap in (gap1, gap2, no_gap)
    ]
    endpoints = [
        (nodes, representatives[nodes_by_name.value_parent_indices().to_numpy()])
    ]
    for probe_keys, probe_mask, build_keys, build_mask in joins:
        idx = (
            pc.index_in(probe_keys[probe_mask], pa.array(build_keys[build_mask]))
            .fill_null(-1)
            .to_numpy()
        )
        endpoints.append(
            (
                representatives[row_idx[probe_mask][idx >= 0]],
                representatives[row_idx[build_mask][idx[idx >= 0]]],
            )
        )
    src, dst = map(np.concatenate, zip(*endpoints))
    edges = pa.table({"high": np.maximum(src, dst), "low": np.minimum(src, dst)})
    return (
        edges.filter(src != dst)
        .group_by(["high", "low"], use_threads=False)
        .aggregate([])
    )


def _find_candidate_variants(
    letters: np.ndarray, blocks: np.ndarray
) -> list[np.ndarray]:
    """Return the row index and both gaps of each variant whose hash also occurs in another row.

    ``letters`` has one row of code points per name, zero-padded to the variant length plus two.
    A gap is encoded as the number of variant characters before it. A position past the end means
    there is no gap.
    """
    variant_len = letters.shape[1] - 2
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=variant_len + 1, dtype=np.uint64)
        | 1
    )
    prefix_sums = np.zeros((3, len(letters), variant_len + 1), np.uint64)
    for shift in range(3):
        np.cumsum(
            letters[:, shift : shift + variant_len] * multipliers[1:],
            axis=1,
            out=prefix_sums[shift, :, 1:],
        )
    gap1_terms = (
        prefix_sums[0]
        - prefix_sums[1]
        + (blocks.astype(np.uint64) * multipliers[0])[:, None]
    )
    gap2_terms = prefix_sums[1] - prefix_sums[2] + prefix_sums[2, :, -1:]

    no_gap = np.full(variant_len + 1, variant_len + 1)
    deletion_counts = np.count_nonzero(letters[:, variant_len:], axis=1)
    gaps = [
        (no_gap[:1], no_gap[:1]),
        (np.arange(variant_len + 1), no_gap),
        np.triu_indices(variant_len + 1),
    ]
    all_gap1, all_gap2 = map(np.concatenate, zip(*gaps))
    # Pack the row and gap indices into the low bits of each hash, as sort is faster than argsort.
    index_mask = np.uint64(2 ** (len(letters) * len(all_gap1)).bit_length() - 1)
    packed, offset = [], 0
    for num_deletions, (gap1, gap2) in enumerate(gaps):
        rows = np.flatnonzero(deletion_counts == num_deletions)
        hashes = gap1_terms[rows].take(gap1, 1, mode="clip") + gap2_terms[rows].take(
            gap2, 1, mode="clip"
        )
        hashes &= ~index_mask
        hashes += (rows * len(all_gap1) + offset).astype(np.uint64)[:, None]
        hashes += np.arange(len(gap1), dtype=np.uint64)
        packed.append(hashes.ravel())
        offset += len(gap1)
    packed = np.concatenate(packed)
    packed.sort()

    matches_prev = np.r_[False, (packed[1:] ^ packed[:-1]) <= index_mask, False]
    duplicate_idx = np.flatnonzero(matches_prev[:-1] | matches_prev[1:])
    row_idx, gap_idx = np.divmod(
        (packed[duplicate_idx] & index_mask).astype(np.int64), len(all_gap1)
    )
    is_run_start = ~matches_prev[duplicate_idx]
    is_run_end = ~matches_prev[duplicate_idx + 1]
    is_shared = (row_idx[is_run_start] != row_idx[is_run_end])[
        np.cumsum(is_run_start) - 1
    ]
    return [
        row_idx[is_shared],
        all_gap1[gap_idx[is_shared]],
        all_gap2[gap_idx[is_shared]],
    ]
