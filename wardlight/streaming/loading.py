"""Streaming ingestion of visit lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.lines import SPLIT_FIELDS, IS_DATA_LINE, is_table_row
from wardlight.functions.measures import alias_expressions
from wardlight.ingest.cleaning import LINEAGE_COLUMNS, typed_columns
from wardlight.schema import VISITS
from wardlight.sources.deliveries import LANDED_SCHEMA, LANDING_TABLES, to_line_schema
from wardlight.sources.folders import Location, PathLike
from wardlight.sources.scratch import new_scratch_path
from wardlight.sources.versions import table_location
from wardlight.streaming.runner import AVAILABLE_NOW, TriggerConfig, TableStream

JOB = "visit-load"
SINK = "visits"
SINK_SCHEMA = ", ".join(
    [
        "delivery_id bigint, line_no bigint, rejected_text string",
        *(f"{column} {VISITS.columns[column]}" for column in VISITS.attributes),
        "outcome string",
    ]
)


def start_visit_load(
    spark: SparkSession,
    source: PathLike,
    target: PathLike,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Clean the visit lines that land in ``source`` and append them to ``target`` exactly once.

    Typed visits and quarantined lines are two partitions of one file sink. The input is therefore
    read once, and each micro-batch commits both atomically.
    """
    landing_table = table_location(Location(spark, source), LANDING_TABLES[VISITS])
    stream = TableStream(landing_table, LANDED_SCHEMA, trigger)
    lines_df = to_line_schema(stream.rows(), VISITS).filter(IS_DATA_LINE)
    classified_df = lines_df.selectExpr(
        "*", f"{is_table_row(VISITS)} AS is_visit"
    ).selectExpr(
        *LINEAGE_COLUMNS,
        "IF(is_visit, NULL, line_text) AS rejected_text",
        f"IF(is_visit, {SPLIT_FIELDS}, NULL) AS fields",
        "IF(is_visit, 'loaded', 'quarantined') AS outcome",
    )
    output_df = classified_df.selectExpr(
        *LINEAGE_COLUMNS,
        "rejected_text",
        *alias_expressions(typed_columns(VISITS)),
        "outcome",
    )
    writer = output_df.writeStream.format("parquet").partitionBy("outcome")
    return stream.start(writer.option("path", _sink_path(spark, target)), target, JOB)


def _sink_path(spark: SparkSession, target: PathLike) -> str:
    return table_location(Location(spark, target), SINK).path


def _read_sink(spark: SparkSession, target: PathLike, outcome: str) -> DataFrame:
    sink_df = spark.read.schema(SINK_SCHEMA).parquet(_sink_path(spark, target))
    return sink_df.filter(f"outcome = '{outcome}'")


def read_loaded_visits(spark: SparkSession, target: PathLike) -> DataFrame:
    """Read the typed visits loaded so far, with their source delivery id and line number."""
    return _read_sink(spark, target, "loaded").select(
        *LINEAGE_COLUMNS, *VISITS.attributes
    )


def read_quarantined_lines(spark: SparkSession, target: PathLike) -> DataFrame:
    """The lines that were set aside for having the wrong number of fields."""
    quarantined_df = _read_sink(spark, target, "quarantined")
    return quarantined_df.selectExpr(*LINEAGE_COLUMNS, "rejected_text AS line_text")


def stream_load_visits(
    spark: SparkSession,
    source: PathLike,
    target: PathLike | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load the visit lines that have arrived since the last run and return all typed visits."""
    target = target or new_scratch_path(spark, JOB)
    start_visit_load(spark, source, target, trigger).awaitTermination()
    return read_loaded_visits(spark, target)
