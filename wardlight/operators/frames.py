"""Helpers for building, aggregating, repartitioning and caching DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.measures import alias_expressions


def aggregate(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates. With no keys, return one row."""
    return rows.groupBy(*keys).agg(*map(F.expr, alias_expressions(aggregates)))


def sum_aggregates(measures: Iterable[str]) -> dict[str, str]:
    """Return the sum expressions that roll up pre-aggregated ``measures``."""
    return {name: f"sum({name})" for name in measures}


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], total_size: int, partition_size: int
) -> DataFrame:
    """Repartition by ``keys``, exceeding the shuffle partition count if ``total_size`` needs it."""
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(min_partitions, math.ceil(total_size / partition_size)), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema).fields
    null_exprs = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})" for field in fields
    }
    return spark.range(1).selectExpr(*alias_expressions(null_exprs)).filter("false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
