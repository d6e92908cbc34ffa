"""Executable specifications: reference DuckDB SQL defining the result of each exact query.

The files are in the ``sql`` folder next to the query's code. They favour readability over
scalability, and the tests validate the Spark jobs against them. ``@name`` in a file expands to the
specification with that name as a subquery.

DuckDB divides decimals in floating point, so the files round with integer arithmetic: they count
half-units of the last digit, as in ``2000 * part // whole`` for a rate, and then take
``(halves + 1) // 2``.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def spec_names() -> list[str]:
    return sorted(_FILES)


def spec_sql(name: str) -> str:
    """Return a spec as one self-contained SQL statement over views named after the input tables."""
    sql = _FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"@(\w+)", lambda match: f"(\n{spec_sql(match[1])}\n)", sql)
