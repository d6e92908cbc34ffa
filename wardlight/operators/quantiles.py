"""Exact integer percentiles, computed from a histogram to avoid sorting each group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardlight.operators.frames import aggregate
from wardlight.operators.ordered import accumulate_in_blocks, group_sum, running_sum

# A block holds at most 2^16 values, and the 33-bit range of costs has at most 2^17 blocks.
BLOCK_WIDTH = 2**16


def percentile(value_col: str, percent: int) -> str:
    """Return SQL for the nearest-rank percentile of ``value_col``.

    This is the smallest value whose cumulative count is at least ``percent`` per cent of the group.
    The expression aggregates a histogram that has the cumulative count in ``reached`` and the group
    total in ``group_size``.
    """
    return f"min(IF(reached * 100 >= group_size * {percent}, {value_col}, NULL))"


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles of ``value_col``, which must be non-null, for each group.

    ``percentiles`` maps each output column name to its percentile.
    """
    cumulative_df = accumulate_in_blocks(
        aggregate(df, [*keys, value_col], {"occurrences": "count(*)"}),
        keys,
        order=[value_col],
        outputs={
            "reached": running_sum("occurrences"),
            "group_size": group_sum("occurrences"),
        },
        widths=[BLOCK_WIDTH],
    )
    return aggregate(
        cumulative_df,
        keys,
        {name: percentile(value_col, percent) for name, percent in percentiles.items()},
    )
