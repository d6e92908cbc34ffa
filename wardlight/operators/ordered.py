"""Skew-resistant ordered window functions.

A plain window sorts each group in a single task. Here a large group is split into blocks by its
sort key. Each block is aggregated to one summary row, and a small window over the summaries
computes the state carried into each block, which is prepended to it as a *seed* row. A regular
window per block then gives the same result as one window over the whole group, and the rows are
shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlight.operators.skew import find_hot_keys

# Maximum blocks in a group's top-level window, per value of the leading sort columns.
MAX_TOP_BLOCKS = 256
MIN_UPPER_WIDTH = 4_096

_BLOCK = "_block"
_IS_ROW = "_is_row"


@dataclass(frozen=True)
class Accumulator:
    """A window function decomposed so that it can be evaluated block by block.

    ``value`` is the per-row SQL expression. ``summarise`` aggregates a block's values, given their
    sort column. ``inherit`` computes each block's seed from the group's summaries, and ``finish``
    computes each row's result from the seed and the values in its block.
    """

    value: str
    summarise: Callable[[str, str], Column]
    inherit: Callable[[str, WindowSpec], Column]
    finish: Callable[[str, WindowSpec], Column]


def _running_accumulator(agg_func: Callable[[str], Column], value: str) -> Accumulator:
    def make_window_func(end_offset: int) -> Callable[[str, WindowSpec], Column]:
        return lambda name, window: agg_func(name).over(
            window.rowsBetween(Window.unboundedPreceding, end_offset)
        )

    return Accumulator(
        value, lambda name, _: agg_func(name), make_window_func(-1), make_window_func(0)
    )


def running_sum(value: str) -> Accumulator:
    """Cumulative sum through the current row; null until the first non-null value."""
    return _running_accumulator(F.sum, value)


def running_min(value: str) -> Accumulator:
    """Cumulative minimum through the current row."""
    return _running_accumulator(F.min, value)


def position() -> Accumulator:
    """One-based row number within the group, as a bigint."""
    return running_sum("1L")


def lag_value(value: str) -> Accumulator:
    """Value of the previous row; null for the first row of a group."""

    def lag(name: str, window: WindowSpec) -> Column:
        return F.lag(name).over(window)

    return Accumulator(value, F.max_by, lag, lag)


def group_sum(value: str) -> Accumulator:
    """Sum over the whole group. ``value`` must be non-null."""

    def sum_partition(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def sum_other_blocks(name: str, window: WindowSpec) -> Column:
        return sum_partition(name, window) - F.col(name)

    return Accumulator(
        value, lambda name, _: F.sum(name), sum_other_blocks, sum_partition
    )


def accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    outputs: Mapping[str, Accumulator],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add the window columns in ``outputs``, detecting hot keys and splitting them into blocks.

    ``order`` is ascending and must end in an integer row id that breaks all ties. The leading
    columns should have low cardinality, such as a date. ``counted`` is an optional cheaper
    DataFrame with the same keys and ids, used for hot key detection.
    """
    hot_keys = find_hot_keys(df if counted is None else counted, keys, row_id=order[-1])
    if hot_keys is None:
        return accumulate_in_blocks(df, keys, order, outputs, widths=[])
    # Dense ids need one level. Sparse ids produce many small blocks, which need further levels.
    widths = [hot_keys.total_rows // hot_keys.slices + 1]
    while hot_keys.id_span > math.prod(widths) * MAX_TOP_BLOCKS:
        widths.append(max(widths[0], MIN_UPPER_WIDTH))
    return accumulate_in_blocks(
        df, keys, order, outputs, widths, is_split=hot_keys.test
    )


def accumulate_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    outputs: Mapping[str, Accumulator],
    widths: Sequence[int],
    is_split: str = "true",
) -> DataFrame:
    """Add the window columns in ``outputs``, splitting groups that match ``is_split`` into blocks.

    Rows in a block share every ``order`` column but the last, in which they span a range of
    ``widths[0]`` integers (twice that around zero). This bounds the block size regardless of the
    data distribution. Each further width splits the previous level's summaries in the same way.
    """
    return _apply_block_windows(
        _with_values(df, outputs), keys, order, outputs, widths, is_split
    )


def _apply_block_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    outputs: Mapping[str, Accumulator],
    widths: Sequence[int],
    is_split: str,
) -> DataFrame:
    if not widths:
        return _finalise_outputs(df, keys, order, outputs)
    *leading_cols, last_col = order
    block_keys = [*leading_cols, F.expr(f"{last_col} div {widths[0]}").alias(last_col)]
    summaries_df = (
        df.filter(is_split)
        .groupBy(*keys, *block_keys)
        .agg(
            *(
                output.summarise(name, last_col).alias(name)
                for name, output in outputs.items()
            )
        )
    )
    seed_outputs = {
        name: replace(output, finish=output.inherit) for name, output in outputs.items()
    }
    seeds_df = _apply_block_windows(
        summaries_df, keys, order, seed_outputs, widths[1:], is_split="true"
    )
    data_df = df.withColumns(
        {_BLOCK: F.when(F.expr(is_split), F.struct(*block_keys)), _IS_ROW: F.lit(True)}
    )
    # A seed row's missing columns are null, so it sorts first in its block.
    seeded_df = data_df.unionByName(
        seeds_df.withColumn(_BLOCK, F.struct(*order)), allowMissingColumns=True
    )
    result_df = _finalise_outputs(
        seeded_df, [*keys, _BLOCK], [_IS_ROW, *order], outputs
    )
    return result_df.filter(_IS_ROW).drop(_BLOCK, _IS_ROW)


def _with_values(df: DataFrame, outputs: Mapping[str, Accumulator]) -> DataFrame:
    return df.withColumns(
        {name: F.expr(output.value) for name, output in outputs.items()}
    )


def _finalise_outputs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    outputs: Mapping[str, Accumulator],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: output.finish(name, window) for name, output in outputs.items()}
    )
