"""Mixing the sources of a corpus to target weights, with built-in functions only."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.rows import (
    pack_row,
    deterministic_uniform,
    with_row_index,
    materialize_with_shuffle_cleanup,
    unpack_row,
    text_or_empty,
)
from wardlight.operators.skew import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Decide how many ``copies`` of each document the mix takes.

    The sources share ``scale`` times the corpus's size by their ``weights``. These map each source
    to its weight, with 0 for the unnamed, or are a sequence that is repeated over the sources in
    code point order, null last. No source's ``target`` exceeds ``max_repeats`` times its
    ``source_size``; the others share the excess by weight. A source's ``rate`` is its target over
    its size. A document gets the whole part of the rate, and one more copy with the fraction as its
    chance. The chance is drawn from a hash of ``seed``, ``doc_id`` and ``text``, so reruns agree.
    A document's ``size`` is its number of words, unless a token count is given.

    Returns every input row with those five columns, which replace input columns of the same names.
    A null source is a source. A null or empty text has size 0, and a source of size 0 has rate 0.
    A null id is hashed like any other. Repeated rows all count, and get the same number of copies.
    Texts of any length are counted whole. An empty table gives an empty result.
    """
    planned = _assign_copy_counts(docs, weights, scale, max_repeats, seed, size)
    results = ("size", "source_size", "target", "rate", "copies")
    return unpack_row(planned, **{name: F.col(name) for name in results})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as often as ``plan_mixture`` decides."""
    planned = _assign_copy_counts(docs, weights, scale, max_repeats, seed, size)
    return unpack_row(
        planned.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _assign_copy_counts(
    docs: DataFrame,
    weights: Weights,
    scale: float,
    max_repeats: float,
    seed: int,
    size: Column | None,
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= value < math.inf for value in [*values, scale, max_repeats]
    ):
        raise ValueError(
            "weights, scale and max_repeats must be given, finite and not negative"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) if size is None else size
    )
    sized = pack_row(
        docs,
        source=F.col("source").cast("string"),
        size=F.coalesce(size.cast("long"), F.lit(0)),
        lot=deterministic_uniform(seed, "doc_id", text_or_empty()),
    )
    totals = materialize_with_shuffle_cleanup(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = materialize_with_shuffle_cleanup(
        _assign_weights(totals, weights), "weights"
    )
    target = _source_target_size(sources, scale, max_repeats)
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    rated = lookup(
        sized,
        materialize_with_shuffle_cleanup(rates, "rates"),
        ["source"],
        "xxhash64(lot)",
        match_nulls=True,
    )
    return rated.withColumn(
        "copies", F.expr("int(rate) + int(lot < rate - floor(rate))")
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        table = F.map_from_arrays(
            F.lit(list(named)).cast("array<string>"),
            F.lit(list(named.values())).cast("array<double>"),
        )
        listed = F.coalesce(F.try_element_at(table, "source"), F.lit(0.0))
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            listed
        )
        return sources.withColumn("weight", weight)
    cycle = F.lit([float(weight) for weight in weights])
    ordered = with_row_index(sources, "position", F.col("source").asc_nulls_last())
    return ordered.withColumn("weight", cycle[F.col("position") % len(weights)])


def _source_target_size(sources: DataFrame, scale: float, max_repeats: float) -> Column:
    """A source's share: its weight times a common level, up to its ceiling.

    Each step reshares what the sources at their ceiling cannot take, which raises the level. It
    is one aggregate over the sources, and the steps end when no further source reaches its ceiling.
    """
    weight = F.col("weight")
    ceiling = F.col("source_size") * float(max_repeats)
    level, were_open = 0.0, None
    while True:
        is_open = weight * level < ceiling
        count, unshared, open_weight = sources.select(
            F.count_if(is_open),
            F.sum("source_size") * float(scale)
            - F.sum(F.when(is_open, 0).otherwise(F.col("source_size")))
            * float(max_repeats),
            F.sum(F.when(is_open, weight)),
        ).first()
        if count == were_open or not open_weight:
            return F.least(weight * level, ceiling)
        level = max(level, unshared / open_weight)
        were_open = count
