"""SparkSession helpers with defaults tuned for these jobs. Any other session works too."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One analysis generates several hundred classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each application has a single user, so its sessions do not need isolated class loaders.
    "spark.sql.artifact.isolation.enabled": "false",
    # Sketches are built for a few hundred groups. Above the default of 128, Spark falls back to
    # sort-based aggregation over all visits.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Prefer shuffled hash join to sort-merge join when a dimension's partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("wardlight")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring its previous state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
