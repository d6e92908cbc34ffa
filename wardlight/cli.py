"""Command-line interface. Each named query is a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

from wardlight.ingest.refresh import load_warehouse
from wardlight.plans.reports import define_report_views
from wardlight.registry import Query, named_queries
from wardlight.session import get_session
from wardlight.sources.catalog import define_table_views
from wardlight.sources.versions import VersionedFolder
from wardlight.sources.warehouse import Warehouse
from wardlight.streaming.runner import TriggerConfig

# Options shared by several queries. The type of any other option is inferred from its default.
SHARED_OPTIONS = {
    "as_of": dict(
        type=date.fromisoformat, default=None, help="the reporting day; default: today"
    ),
    "target": dict(
        help="the folder that the job maintains; default: a trial run that is not kept"
    ),
    "database": dict(help="the catalog database in which all sessions find the views"),
    "secret": dict(
        help="the key behind the pseudonyms, or @FILE; default: a new one, not kept"
    ),
    "pace": dict(
        type=TriggerConfig,
        help="keep running, such as every '5 minutes'; default: catch up",
    ),
}
# Errors caused by an invalid path, option or SQL statement. Reported without a traceback.
USAGE_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    AnalysisException,
    IllegalArgumentException,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    try:
        return options.run(get_session(options.master), options)
    except USAGE_ERRORS as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlight",
        description="Hospital visit analytics.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: object, handler: object
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(doc_source).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _run_load, _run_load)
    load_parser.add_argument("source")
    load_parser.add_argument("warehouse_dir")
    load_parser.add_argument(
        "--after", type=int, help="consider only deliveries with a higher id"
    )
    load_parser.add_argument(
        "--database", help="name the eight tables in this catalog database"
    )

    sql_parser = add_command("sql", _run_sql, _run_sql)
    sql_parser.add_argument("warehouse_dir")
    sql_parser.add_argument("statement")
    _add_output_options(sql_parser)

    add_command(
        "superseded", _list_superseded_versions, _list_superseded_versions
    ).add_argument("target")

    for name, query in named_queries().items():
        _add_query_options(add_command(name, query, _run_query), query)
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    _, path_parameter, *parameters = inspect.signature(query).parameters.values()
    parser.set_defaults(query=query)
    parser.add_argument(path_parameter.name)
    for parameter in parameters:
        default = parameter.default
        arg_type = date.fromisoformat if isinstance(default, date) else type(default)
        option = SHARED_OPTIONS.get(
            parameter.name, dict(type=arg_type, help=f"default: {default}")
        )
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(flag, **{"default": default, **option})
    _add_output_options(parser)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show", type=int, default=40, help="how many rows to print; default: 40"
    )
    parser.add_argument("--export", help="write all rows to this new folder instead")
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json", "orc"), default="parquet"
    )


def _write_output(df: DataFrame, options: argparse.Namespace) -> int:
    if options.export:
        df.write.save(options.export, options.format, header=True)
    else:
        df.show(options.show, truncate=False)
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    _, *parameters = inspect.signature(options.query).parameters
    return _write_output(
        options.query(spark, *(getattr(options, name) for name in parameters)), options
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Refresh the warehouse and print a JSON report. Fails unless the newest delivery loaded."""
    report = load_warehouse(
        spark, options.source, options.warehouse_dir, options.after, options.database
    )
    print(json.dumps(asdict(report), indent=2))
    return 0 if report.is_current else 1


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one Spark SQL statement against the warehouse tables and report views."""
    warehouse = Warehouse(spark, options.warehouse_dir)
    define_table_views(warehouse)
    define_report_views(warehouse)
    return _write_output(spark.sql(options.statement), options)


def _list_superseded_versions(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the old version folders under a job's target, which a retention job may remove."""
    for folder in VersionedFolder(spark, options.target).superseded():
        print(folder)
    return 0
