"""Operators on date intervals.

Both pre-aggregate their input to one row per key and day, so the size of a window partition is
bounded by the date range rather than by the number of intervals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.frames import aggregate, sum_aggregates


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tallies: Mapping[str, str]
) -> DataFrame:
    """Merge each key's directly or transitively overlapping intervals. End dates are inclusive.

    Returns the keys, ``start``, ``end`` and the additive aggregates in ``tallies`` for each merged
    interval.
    """
    daily_df = aggregate(df, [*keys, start], {end: f"max({end})", **tallies})
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_interval = F.coalesce(F.col(start) > prev_max_end, F.lit(True))
    numbered_df = daily_df.withColumn("_opens", is_new_interval).withColumn(
        "_interval", F.count_if("_opens").over(window)
    )
    bounds = {start: f"min({start})", end: f"max({end})"}
    return aggregate(
        numbered_df, [*keys, "_interval"], bounds | sum_aggregates(tallies)
    ).drop("_interval")


def daily_coverage(
    df: DataFrame, keys: Sequence[str], member: str, start: str, end: str
) -> DataFrame:
    """Count the active ``intervals`` and distinct ``members`` per key and covered ``day``.

    ``start`` is inclusive and ``end`` is exclusive. Each interval becomes a start and an end event,
    so its length does not affect the cost. Only the final result is exploded into days.
    """
    events_df = df.filter(f"{end} > {start}").selectExpr(
        *keys, member, f"stack(2, {start}, 1, {end}, -1) AS (day, change)"
    )
    member_daily_df = aggregate(
        events_df, [*keys, member, "day"], {"change": "sum(change)"}
    ).withColumn(
        "open", F.sum("change").over(Window.partitionBy(*keys, member).orderBy("day"))
    )
    # +1 when a member's first interval opens, -1 when their last open interval closes.
    member_delta = "IF(open > 0, 1, 0) - IF(open - change > 0, 1, 0)"
    deltas_df = aggregate(
        member_daily_df,
        [*keys, "day"],
        {
            "intervals": "sum(change)",
            "members": f"sum(IF({member} IS NULL, 0, {member_delta}))",
        },
    )
    window = Window.partitionBy(*keys).orderBy("day")
    running_totals_df = deltas_df.withColumns(
        {
            "intervals": F.sum("intervals").over(window),
            "members": F.sum("members").over(window),
            "next_change": F.lead("day").over(window),
        }
    )
    return (
        running_totals_df.filter("intervals > 0")
        .withColumn(
            "elapsed", F.expr("explode(sequence(0, datediff(next_change, day) - 1))")
        )
        .selectExpr(*keys, "date_add(day, elapsed) AS day", "intervals", "members")
    )
