"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlight.schema import LOOKUPS, TABLES, VISITS, Table
from wardlight.sources.deliveries import LANDING_TABLES
from wardlight.specs import spec_sql

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
}
DUCKDB_TYPES = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}

Delivery = Mapping[str, Sequence[str]]


def write_rows(
    path: Path, columns: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> None:
    """Write tuple or dict rows to a Parquet file, filling missing columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_warehouse(
    folder: Path,
    visits: Iterable[Mapping] = (),
    dimensions: Mapping[Table, Iterable] | None = None,
) -> Path:
    """Write all eight warehouse tables. ``visit_id`` defaults to the 1-based row number."""
    visit_rows = [
        {"visit_id": row_number, **visit} for row_number, visit in enumerate(visits, 1)
    ]
    for table in TABLES:
        rows = visit_rows if table is VISITS else (dimensions or {}).get(table, ())
        write_rows(
            folder / f"{table.name}.parquet" / "part-0.parquet", table.columns, rows
        )
    return folder


def write_landing_tables(
    folder: Path, deliveries: Mapping[int, Delivery], part: str = "part-0"
) -> Path:
    """Add deliveries to the four landing tables, with their lines in reverse order."""
    table_by_file = {table.file_name: name for table, name in LANDING_TABLES.items()}
    lookup_table = LANDING_TABLES[LOOKUPS[0]]
    rows_by_table = {name: [] for name in table_by_file.values()}
    for delivery_id, files in deliveries.items():
        for file_name, lines in files.items():
            rows_by_table[table_by_file.get(file_name, lookup_table)] += [
                dict(
                    delivery_id=delivery_id,
                    file_name=file_name,
                    line_no=line_no,
                    line_text=text,
                )
                for line_no, text in enumerate(lines, 1)
            ]
    for name, lines in rows_by_table.items():
        columns = {"delivery_id": "bigint", "line_no": "bigint", "line_text": "string"}
        if name == lookup_table:
            columns["file_name"] = "string"
        write_rows(
            folder / f"{name}.parquet" / f"{part}.parquet", columns, reversed(lines)
        )
    return folder


def write_csv(folder: Path, delivery: Delivery, line_ending: str = "\n") -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for file_name, lines in delivery.items():
        (folder / file_name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return folder


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring row order and comparing floats with a tolerance."""

    def sort_key(row: Sequence) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: Path, sql: str) -> None:
    """Assert that column names, column types and rows match a DuckDB query on ``folder``."""
    expected = connect_duckdb(folder).sql(sql)
    types = [
        DUCKDB_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    schema = list(zip(expected.columns, types))
    assert df.dtypes == schema, f"{df.dtypes} != {schema}"
    assert_same_rows(collect_rows(df), expected.fetchall())


def assert_matches_spec(df: DataFrame, folder: Path, name: str) -> None:
    assert_matches_sql(df, folder, spec_sql(name))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def without_broadcasts(spark: SparkSession):
    """Disable automatic broadcast joins; in production, the patients table is too large for them."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
