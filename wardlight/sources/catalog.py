"""Register SQL views over the warehouse and keep them pointed at its latest version."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from wardlight.concurrency import run_concurrently
from wardlight.schema import TABLES, Table
from wardlight.sources.versions import READER_MARKER, VersionedFolder
from wardlight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _SessionView:
    root: str
    template: str


_session_views: WeakKeyDictionary[SparkSession, dict[str, _SessionView]] = (
    WeakKeyDictionary()
)


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def define_view(
    warehouse: Warehouse, name: str, template: str, database: str | None = None
) -> str:
    """Create or replace a view and return its SQL identifier.

    ``{table_name}`` in ``template`` is a placeholder for that warehouse table. The view stores its
    SQL text and is resolved on every read. Without ``database``, it is a session-scoped temporary
    view. Otherwise it is persisted in the catalog and reads from that database's table views.
    """
    if database is not None:
        view = _qualified_name(database, name)
        query = template.format(
            **{table.name: _qualified_name(database, table.name) for table in TABLES}
        )
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return view
    sources = [table for table in TABLES if f"{{{table.name}}}" in template]
    query = template.format(
        **{table.name: _parquet_table_ref(warehouse, table) for table in sources}
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS {query}"
    )
    views = _session_views.setdefault(warehouse.spark, {})
    views[name] = _SessionView(warehouse.root.qualified(), template)
    return quote_identifier(name)


def define_table_views(
    warehouse: Warehouse, database: str | None = None
) -> dict[str, str]:
    """Register views of all eight tables and return their SQL identifiers by table name."""
    spark = warehouse.spark
    escaped_root = warehouse.root.qualified().replace("\\", "\\\\").replace("'", "\\'")

    def create_table_view(table: Table) -> tuple[str, str]:
        if database is None:
            return table.name, define_view(
                warehouse, table.name, f"SELECT * FROM {{{table.name}}}"
            )
        view = _qualified_name(database, table.name)
        source = _parquet_table_ref(warehouse, table)
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT '{escaped_root}' AS SELECT * FROM {source}"
        )
        return table.name, view

    if database is not None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    views = dict(run_concurrently(spark, create_table_view, TABLES))
    if database is not None and warehouse.folder is not warehouse.root:
        _write_reader_marker(warehouse, database)
    return views


def repoint_views(warehouse: Warehouse) -> None:
    """Repoint all views from earlier versions of the warehouse to this version.

    This covers the temporary views of this process and the databases registered as readers, except
    those since reassigned to another warehouse. A database missing from this session's catalog
    stays pinned to its version, which is therefore not listed as superseded.
    """
    catalog = warehouse.spark.catalog
    root = warehouse.root.qualified()
    for database, version in (
        VersionedFolder(warehouse.spark, warehouse.root).readers().items()
    ):
        visits_view = _qualified_name(database, TABLES[0].name)
        if version.folder.name == warehouse.folder.name:
            continue
        if not catalog.tableExists(visits_view):
            log.warning(
                "Database %s is not in this catalog, so its views were not moved",
                database,
            )
        elif catalog.getTable(visits_view).description == root:
            define_table_views(warehouse, database)
        else:
            _write_reader_marker(warehouse, database)
    for session, views in list(_session_views.items()):
        for name, view in list(views.items()):
            in_scope = (
                view.root == root
                and session.sparkContext is warehouse.spark.sparkContext
            )
            if in_scope and session.catalog.tableExists(quote_identifier(name)):
                define_view(Warehouse(session, warehouse.root), name, view.template)


def _write_reader_marker(warehouse: Warehouse, database: str) -> None:
    (warehouse.folder / f"{READER_MARKER}{database.lower()}").touch()


def _qualified_name(database: str, name: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(name)}"


def _parquet_table_ref(warehouse: Warehouse, table: Table) -> str:
    return f"parquet.{quote_identifier(warehouse.location(table).qualified())}"
