"""Ranking and comparison helpers for aggregated rows.

Apart from ``top`` and ``ranked``, these use a window over the whole DataFrame or its groups. Apply
them only to data already aggregated by month or category, never to visit-level rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.arithmetic import format_percentage, integer_quotient


def top(df: DataFrame, n: int, measure: str, tie_break: Sequence[str]) -> DataFrame:
    """Return the top ``n`` rows by ``measure``. Ties sort by ``tie_break`` for determinism."""
    return df.orderBy(F.desc(measure), *tie_break).limit(n)


def ranked(
    df: DataFrame, n: int, measure: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by descending ``measure`` and keep those with ``rnk <= n``, including ties.

    Spark applies the rank limit in each task first, so only candidate rows are shuffled.
    """
    window = Window.partitionBy(*within).orderBy(F.desc(measure))
    return df.withColumn("rnk", F.rank().over(window)).filter(F.col("rnk") <= n)


def grand_total(measure: str) -> str:
    return f"sum({measure}) OVER ()"


def share_of_total(measure: str, decimal_places: int) -> str:
    """Return SQL for the row's share of the grand total, formatted as a percentage."""
    return format_percentage(measure, grand_total(measure), decimal_places)


def truncated_grand_mean(measure: str) -> str:
    """Return SQL for the mean over all rows, truncated toward zero."""
    return integer_quotient(grand_total(measure), f"count({measure}) OVER ()")


def direction(difference: str, positive: str, negative: str, neutral: str) -> str:
    """Return SQL that labels the sign of ``difference``. Zero and null map to ``neutral``."""
    branches = f"WHEN {difference} > 0 THEN '{positive}' WHEN {difference} < 0 THEN '{negative}'"
    return f"CASE {branches} ELSE '{neutral}' END"
