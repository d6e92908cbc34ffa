"""Intermediate tables, stored in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlight.sources.folders import OwnedFolder, Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if cache_key not in _application_folders:
            folder = OwnedFolder(Location(spark, parent), "wardlight")
            folder.remove_at_exit()
            _application_folders[cache_key] = folder.path
        return _application_folders[cache_key]


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This computes the rows once and truncates their lineage. Unlike a checkpoint, a written table
    also gives the planner accurate size statistics, so a later join can broadcast it if it is small.
    """
    spark = df.sparkSession
    folder = OwnedFolder(Location(spark, _get_application_folder(spark)), prefix)
    df.write.parquet(folder.path, mode="append", compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    with _lock:
        _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    with _lock:
        folders = [_table_folders.pop(df) for df in dfs]
    for folder in folders:
        folder.remove()


def materialize_and_measure(
    df: DataFrame, prefix: str, agg_expr: str
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with a SQL aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"{agg_expr} AS value")), prefix
    )
    return materialized_df, observation.get["value"]
