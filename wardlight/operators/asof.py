"""Forward as-of self-join that matches each row to the next event with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.operators.ordered import accumulate, running_min


def with_next_event(
    df: DataFrame, *, key: str, row_id: str, on_or_after: str, event_day: str, name: str
) -> DataFrame:
    """Add column ``name`` with the key's earliest event date on or after ``on_or_after``.

    Every row with a non-null ``event_day`` is an event. Rows with a null ``on_or_after`` are
    excluded from the result.

    A range join would pair every row with every event of the same key. Instead, lookup rows and
    events are sorted together by descending date and a running minimum tracks the next event, so
    the work is linear.
    """
    timeline_df = (
        df.filter(f"nvl({event_day}, {on_or_after}) IS NOT NULL")
        .selectExpr("*", "explode(array(false, true)) AS _asks")
        .selectExpr(
            "*", f"-unix_date(IF(_asks, {on_or_after}, {event_day})) AS _days_back"
        )
        .filter("_days_back IS NOT NULL")
    )
    next_event_df = accumulate(
        timeline_df,
        keys=[key],
        order=["_days_back", "_asks", row_id],
        outputs={name: running_min(f"IF(_asks, NULL, {event_day})")},
    )
    return next_event_df.filter("_asks").drop("_days_back", "_asks")
