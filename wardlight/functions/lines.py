"""Expressions over a delivery's raw CSV lines. Every comma is a delimiter; there is no quoting."""

from __future__ import annotations

from collections.abc import Callable

from wardlight.schema import TABLES, Table

SPLIT_FIELDS = "split(line_text, ',', -1)"
FIRST_FIELD = "substring_index(line_text, ',', 1)"
FIELD_COUNT = "(octet_length(line_text) - octet_length(replace(line_text, ',')) + 1)"
IS_DATA_LINE = r"(NOT is_header AND line_text RLIKE r'[^ \t\r]')"


def lookup_by_file(get_value: Callable[[Table], object]) -> str:
    """Map ``file_name`` to a per-table constant, or to null if the file has no target table."""
    branches = " ".join(
        f"WHEN '{table.file_name}' THEN {get_value(table)!r}" for table in TABLES
    )
    return f"CASE file_name {branches} END"


IS_WELL_FORMED = (
    f"({FIELD_COUNT} = {lookup_by_file(lambda table: len(table.file_fields))})"
)


def has_expected_field_count(table: Table) -> str:
    return f"{FIELD_COUNT} = {len(table.file_fields)}"


def is_table_row(table: Table) -> str:
    """Check if a line is a well-formed data row of ``table``. Blank lines fail the field count."""
    return f"(NOT is_header AND {has_expected_field_count(table)})"


def field(table: Table, column: str) -> str:
    """Extract the raw value of ``column`` from a split line's ``fields`` array."""
    return f"get(fields, {table.file_fields.index(column)})"
