"""Rankings of diagnoses, providers and cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.comparisons import ranked, top
from wardlight.operators.star import (
    compute_breakdown,
    aggregate_visits,
    with_attributes,
)
from wardlight.schema import PROVIDERS
from wardlight.sources.folders import PathLike
from wardlight.sources.warehouse import Warehouse

# Below this many visits, a provider's mean score is too noisy to rank.
MIN_RANKED_VISITS = 100


def top_diagnoses(
    spark: SparkSession, warehouse_dir: PathLike, n: int = 3
) -> DataFrame:
    """Return the top ``n`` diagnoses by total billing, breaking ties by name in ascending order."""
    totals = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["diagnosis"], ["total_billed"]
    )
    return top(totals, n, "total_billed", ["diagnosis"])


def ranked_diagnoses(
    spark: SparkSession, warehouse_dir: PathLike, n: int = 3
) -> DataFrame:
    """Return diagnoses ranked in the top ``n`` by billing. Ties can yield more than ``n`` rows."""
    totals = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["diagnosis"], ["total_billed"]
    )
    return ranked(totals, n, "total_billed")


def top_cities(spark: SparkSession, warehouse_dir: PathLike, n: int = 10) -> DataFrame:
    """Return the top ``n`` patient cities by visit count."""
    counts = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["city", "region"], ["total_visits"]
    )
    return top(counts, n, "total_visits", ["city", "region"])


def provider_league(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return visit count, revenue, satisfaction and emergency rate by provider name.

    Providers with the same name are aggregated together.
    """
    measures = ["total_visits", "total_billed", "avg_satisfaction", "emergency_pct"]
    provider_stats = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["provider_name"], measures
    )
    return provider_stats.orderBy(F.desc("total_visits"))


def _rated_providers(
    spark: SparkSession, warehouse_dir: PathLike, min_visits: int
) -> DataFrame:
    measures = ["total_visits", "avg_satisfaction"]
    provider_stats = compute_breakdown(
        Warehouse(spark, warehouse_dir), ["provider_name"], measures
    )
    eligible = provider_stats.filter(F.col("total_visits") >= min_visits)
    return eligible.selectExpr("provider_name", "avg_satisfaction AS avg_sat")


def _select_top_provider(ratings: DataFrame, order: Column, flag: str) -> DataFrame:
    return (
        ratings.orderBy(order, "provider_name").limit(1).withColumn("flag", F.lit(flag))
    )


def _select_best_provider(ratings: DataFrame) -> DataFrame:
    return _select_top_provider(ratings, F.desc_nulls_last("avg_sat"), "Best")


def _select_worst_provider(ratings: DataFrame) -> DataFrame:
    return _select_top_provider(ratings, F.asc_nulls_first("avg_sat"), "Worst")


def best_provider(
    spark: SparkSession, warehouse_dir: PathLike, min_visits: int = MIN_RANKED_VISITS
) -> DataFrame:
    """Return the provider name with the highest mean score among those meeting ``min_visits``.

    The result is empty if no provider qualifies.
    """
    return _select_best_provider(_rated_providers(spark, warehouse_dir, min_visits))


def worst_provider(
    spark: SparkSession, warehouse_dir: PathLike, min_visits: int = MIN_RANKED_VISITS
) -> DataFrame:
    """Return the provider name with the lowest mean score among those meeting ``min_visits``.

    A null mean score ranks lowest.
    """
    return _select_worst_provider(_rated_providers(spark, warehouse_dir, min_visits))


def best_and_worst_provider(
    spark: SparkSession, warehouse_dir: PathLike, min_visits: int = MIN_RANKED_VISITS
) -> DataFrame:
    """Return the union of ``best_provider`` and ``worst_provider`` from one scan of the visits."""
    ratings = _rated_providers(spark, warehouse_dir, min_visits)
    return _select_best_provider(ratings).unionByName(_select_worst_provider(ratings))


def top_providers_by_region(
    spark: SparkSession, warehouse_dir: PathLike, n: int = 3
) -> DataFrame:
    """Return the providers ranked in the top ``n`` by billing within each patient region."""
    warehouse = Warehouse(spark, warehouse_dir)
    visits = with_attributes(
        warehouse, warehouse.visits.filter("provider_id IS NOT NULL"), "region"
    )
    top_providers = ranked(
        aggregate_visits(visits, "region", "provider_id"),
        n,
        "total_billed",
        within=["region"],
    )
    return top_providers.join(warehouse.table(PROVIDERS), "provider_id", "left").select(
        "region", "provider_id", "provider_name", "total_visits", "total_billed", "rnk"
    )
