"""Read deliveries as text lines from CSV files or Parquet landing tables.

A delivery is one export of up to eight files; a higher ``delivery_id`` is more recent. Both sources
return the columns ``delivery_id, file_name, line_no, is_header, line_text``. Lines are split on LF,
so the CR of a CRLF ending remains in ``line_text``.
"""

from __future__ import annotations

import re
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.lines import has_expected_field_count, is_table_row
from wardlight.operators.frames import empty_frame, union_all
from wardlight.operators.ordered import accumulate, position
from wardlight.schema import LOOKUPS, PATIENTS, PROVIDERS, TABLES, VISITS, Table
from wardlight.sources.folders import Location, PathLike
from wardlight.sources.text import TextFiles
from wardlight.sources.versions import table_location

LANDED_SCHEMA = "delivery_id bigint, file_name string, line_no bigint, line_text string"

# The landing table for each source file. Only the shared lookup table stores the file name.
LANDING_TABLES = {
    VISITS: "visit_lines",
    PATIENTS: "patient_lines",
    PROVIDERS: "provider_lines",
    **dict.fromkeys(LOOKUPS, "lookup_lines"),
}


class Deliveries(Protocol):
    def lines(self, *tables: Table) -> DataFrame:
        """Return the source lines for ``tables``, or all received lines if none are given."""

    def numbered_visit_lines(self, delivery_id: int | None = None) -> DataFrame:
        """Return the visit lines with a 1-based ``visit_id`` per delivery, in file order."""


def open_deliveries(
    spark: SparkSession, source: PathLike, after: int | None = None
) -> Deliveries:
    """Open a folder of landing tables, of CSV files, or of numbered subfolders of CSV files.

    If ``after`` is set, only later deliveries are read, so retained history adds no read cost.
    """
    folder = Location(spark, source)
    if any(table_location(folder, name).exists() for name in LANDING_TABLES.values()):
        return LandedDeliveries(folder, after)
    return CsvDeliveries(folder, after)


def to_line_schema(landing_df: DataFrame, table: Table) -> DataFrame:
    """Project ``table``'s landing rows, batch or streaming, onto the common line schema.

    Lines from a file that does not belong in that landing table get a null ``file_name``.
    """
    if table in LOOKUPS:
        lookup_file_names = tuple(lookup.file_name for lookup in LOOKUPS)
        file_name_expr = f"IF(file_name IN {lookup_file_names}, file_name, NULL)"
    else:
        file_name_expr = repr(table.file_name)
    return landing_df.selectExpr(
        "delivery_id",
        f"{file_name_expr} AS file_name",
        "line_no",
        "line_no <= 1 AS is_header",
        "line_text",
    )


class LandedDeliveries:
    """Deliveries stored in Parquet landing tables, one row per line, in no particular order."""

    def __init__(self, folder: Location, after: int | None):
        self.folder = folder
        self.after = after

    def lines(self, *tables: Table) -> DataFrame:
        tables_by_landing_name = {
            LANDING_TABLES[table]: table for table in tables or TABLES
        }
        reader = self.folder.spark.read.schema(LANDED_SCHEMA)
        lines_df = union_all(
            to_line_schema(
                reader.parquet(table_location(self.folder, name).path), table
            )
            for name, table in tables_by_landing_name.items()
        )
        if self.after is not None:
            lines_df = lines_df.filter(F.col("delivery_id") > self.after)
        if tables:
            lines_df = lines_df.filter(
                F.col("file_name").isin([table.file_name for table in tables])
            )
        return lines_df

    def numbered_visit_lines(self, delivery_id: int | None = None) -> DataFrame:
        lines_df = self.lines(VISITS)
        if delivery_id is not None:
            lines_df = lines_df.filter(F.col("delivery_id") == delivery_id)
        return accumulate(
            lines_df.filter(is_table_row(VISITS)).select(
                "delivery_id", "line_no", "line_text"
            ),
            keys=["delivery_id"],
            order=["line_no"],
            outputs={"visit_id": position()},
            counted=lines_df,
        )


class CsvDeliveries:
    """Deliveries stored as CSV folders. The id is the folder name if numeric, otherwise 1.

    All files for a table are read together, so plans do not grow with the number of deliveries.
    """

    def __init__(self, folder: Location, after: int | None):
        folder = Location(folder.spark, folder.qualified())
        files = _list_csv_files([folder]) or _list_csv_files(
            [child for child in folder.children() if re.fullmatch("[0-9]+", child.name)]
        )
        if not files:
            raise FileNotFoundError(f"{folder.path} holds no delivery")
        self.files = [
            file for file in files if after is None or _parse_delivery_id(file) > after
        ]
        self.no_lines = to_line_schema(empty_frame(folder.spark, LANDED_SCHEMA), VISITS)

    def lines(self, *tables: Table) -> DataFrame:
        table_dfs = (
            _with_delivery_columns(TextFiles(files).lines(), files)
            for table in tables or TABLES
            if (files := self._files_of(table))
        )
        return union_all([self.no_lines, *table_dfs])

    def numbered_visit_lines(self, delivery_id: int | None = None) -> DataFrame:
        lines_df = self.no_lines.withColumn("visit_id", F.expr("0L"))
        if files := self._files_of(VISITS, delivery_id):
            numbered_df = TextFiles(files).numbered_lines(
                has_expected_field_count(VISITS), "visit_id"
            )
            lines_df = lines_df.unionByName(_with_delivery_columns(numbered_df, files))
        return lines_df

    def _files_of(self, table: Table, delivery_id: int | None = None) -> list[Location]:
        table_files = (file for file in self.files if file.name == table.file_name)
        return [
            file
            for file in table_files
            if delivery_id in (None, _parse_delivery_id(file))
        ]


def _list_csv_files(folders: list[Location]) -> list[Location]:
    names = {table.file_name for table in TABLES}
    return [
        file
        for folder in folders
        for file in folder.children("*.csv")
        if file.name in names
    ]


def _parse_delivery_id(file: Location) -> int:
    folder_name = file.path.split("/")[-2]
    return int(folder_name) if re.fullmatch("[0-9]+", folder_name) else 1


def _with_delivery_columns(lines_df: DataFrame, files: list[Location]) -> DataFrame:
    """Replace ``file_path`` with ``delivery_id`` and ``file_name`` for one table's files.

    A table can only have multiple files if they are in numbered delivery folders.
    """
    folder_expr = "substring_index(substring_index(file_path, '/', -2), '/', 1)"
    delivery_expr = _parse_delivery_id(files[0]) if len(files) == 1 else folder_expr
    delivery_columns = (
        f"bigint({delivery_expr}) AS delivery_id",
        f"'{files[0].name}' AS file_name",
    )
    return lines_df.selectExpr(*delivery_columns, "*").drop("file_path")
