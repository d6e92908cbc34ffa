"""Division expressions with explicit rounding. Division by zero returns null.

Reported values must be free of floating-point and double-rounding errors, so every function except
``fraction`` uses a single exact integer division.
"""

from __future__ import annotations

from decimal import Decimal


def fraction(dividend: str, divisor: str) -> str:
    """Return the unrounded quotient as a double."""
    return f"try_divide({dividend}, {divisor})"


def integer_quotient(dividend: str, divisor: str) -> str:
    """Return the quotient truncated toward zero, as a bigint."""
    return f"(({dividend}) div nullif({divisor}, 0))"


def truncated_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Divide and truncate to ``scale`` decimals. The dividend may have up to two decimals."""
    unscaled = integer_quotient(
        f"CAST({dividend} AS DECIMAL(24, 2)) * {10**scale}", divisor
    )
    return f"({unscaled} * {Decimal(1).scaleb(-scale):f})"


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Divide with one extra digit, then round half away from zero to ``scale`` decimals."""
    return f"round({truncated_quotient(dividend, divisor, scale + 1)}, {scale})"


def percentage(part: str, total: str, scale: int) -> str:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero."""
    return f"round({truncated_quotient(part, total, scale + 3)} * 100, {scale})"


def rate(part: str, total: str) -> str:
    """Return a percentage of a count as ``DECIMAL(5, 1)``, the type all reports use for rates."""
    return f"CAST({percentage(part, total, 1)} AS DECIMAL(5, 1))"


def format_percentage(part: str, total: str, scale: int) -> str:
    """Format a percentage, e.g. ``40.00 %``. An undefined value yields only the percent sign."""
    return f"concat_ws('', CAST({percentage(part, total, scale)} AS STRING), ' %')"
