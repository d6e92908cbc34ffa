"""Date expressions."""

from __future__ import annotations

from datetime import date

# First day after the last closed year. Named queries use it as their default as-of date so that
# results are reproducible.
YEAR_END_CLOSE = date(2026, 1, 1)
# Training cutoff: models train on earlier data, holding out the last closed year for evaluation.
LAST_YEAR_START = YEAR_END_CLOSE.replace(year=YEAR_END_CLOSE.year - 1)


def date_literal(day: date | None) -> str:
    """Return ``day`` as a SQL date literal, or ``current_date()`` if it is ``None``."""
    return "current_date()" if day is None else f"DATE '{day.isoformat()}'"


def month_start(date_expr: str) -> str:
    return f"trunc({date_expr}, 'month')"


def month_boundaries(start: str, end: str) -> str:
    """Count month boundaries between ``start`` and ``end``, e.g. 31 January to 1 February is 1."""
    return f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"
