"""Convert raw CSV fields to typed values. Unparseable values become null instead of raising.

Spark's casts are more permissive than the export format (exponents, control characters, ISO dates
with trailing text), so each field is first validated against the regex for its type.
"""

from __future__ import annotations

from wardlight.schema import Table

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
# Month/day/year with optional zero padding. Year 0 is invalid.
DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"

# Valid scores are 1 to 10, but any value that fits in an unsigned byte is stored as entered.
MAX_STORED_SCORE = 255
# Placeholder room type that the export uses for visits without a room.
NO_ROOM = "N/A"


def _matches(text: str, pattern: str) -> str:
    """Check that a field is non-empty and matches ``pattern``, ignoring outer ASCII whitespace."""
    return rf"({text} != '' AND {text} RLIKE r'\A\s*{pattern}\s*\z')"


def is_blank(text: str) -> str:
    """Check if a field is empty or ASCII whitespace. The comparison short-circuits most fields."""
    return rf"({text} < '!' AND btrim({text}, ' \t\n\u000B\u000C\r') = '')"


def to_number(text: str, sql_type: str) -> str:
    pattern = DECIMAL_PATTERN if sql_type.startswith("decimal") else INTEGER_PATTERN
    return f"IF({_matches(text, pattern)}, try_cast({text} AS {sql_type}), NULL)"


def to_date(text: str) -> str:
    year = f"left(substring_index({text}, '/', -1), 4)"
    month = f"string(try_cast(substring_index({text}, '/', 1) AS INT))"
    day = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    iso_date = f"concat({year}, '-', {month}, '-', {day})"
    return f"IF({_matches(text, DATE_PATTERN)}, try_cast({iso_date} AS DATE), NULL)"


def to_score(text: str) -> str:
    score = to_number(text, "smallint")
    return f"IF({score} BETWEEN 0 AND {MAX_STORED_SCORE}, try_cast({text} AS SMALLINT), NULL)"


def to_text(text: str, ends_line: bool) -> str:
    """Convert empty strings to null, and remove CRs from a line's last field to handle CRLF."""
    value = f"nullif({text}, '')"
    return rf"replace({value}, '\r')" if ends_line else value


def convert_field(table: Table, column: str, text: str) -> str:
    """Convert the raw field ``text`` to the type of ``column`` in ``table``."""
    sql_type = table.columns[column]
    if column == "satisfaction_score":
        return to_score(text)
    if column == "room_type":
        return f"IF({text} IN ('', '{NO_ROOM}'), NULL, {text})"
    if sql_type == "string":
        return to_text(text, ends_line=column == table.file_fields[-1])
    if sql_type == "date":
        return to_date(text)
    return to_number(text, sql_type)
