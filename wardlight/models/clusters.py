"""Patient segmentation using k-means clustering on visit history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.functions.dates import YEAR_END_CLOSE
from wardlight.functions.measures import alias_expressions
from wardlight.operators.frames import aggregate
from wardlight.pathways.patients import patient_visits
from wardlight.plans.reports import recency_months
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize_and_measure
from wardlight.sources.warehouse import Warehouse

Point = Sequence[float]

# Unscaled patient features. Visits and spend span orders of magnitude, so they are log-transformed.
FEATURE_EXPRS = {
    "frequency": "log1p(total_visits)",
    "spend": "log1p(greatest(total_spend, 0))",
    "recency": "double(recency_months)",
}
# Grid cell width in standard deviations. For training, each cell's patients are aggregated into one
# weighted point. This shifts the centres by far less than a cell and makes training time
# independent of the patient count. Each patient is still assigned using their own features.
CELL_WIDTH = 0.1
# A single run often converges to a local optimum that is 10% worse than the best.
RESTARTS = 8


def patient_clusters(
    spark: SparkSession,
    warehouse_dir: PathLike,
    k: int = 5,
    as_of: date | None = YEAR_END_CLOSE,
) -> DataFrame:
    """Assign each patient to one of ``k`` k-means clusters by frequency, spend and recency."""
    totals = aggregate(
        patient_visits(Warehouse(spark, warehouse_dir)),
        ["patient_id"],
        {
            "total_visits": "count(*)",
            "total_spend": "sum(visit_cost)",
            "last_visit": "max(date_of_visit)",
        },
    )
    patients = totals.withColumn("recency_months", F.expr(recency_months(as_of))).drop(
        "last_visit"
    )
    points = _standardise_features(patients)
    centres = _fill_empty_clusters(points, _fit_best_centres(points, k), k)
    return _assign_clusters(points, centres).select(*patients.columns, "cluster_id")


def _standardise_features(patients: DataFrame) -> DataFrame:
    """Add ``FEATURE_EXPRS`` columns scaled to mean 0 and variance 1. Constant features become 0."""
    stats_exprs = ", ".join(
        f"array(avg({expr}), stddev_pop({expr}))" for expr in FEATURE_EXPRS.values()
    )
    materialized, stats = materialize_and_measure(
        patients, "patients", f"struct({stats_exprs})"
    )
    scaled_exprs = {
        name: f"({expr} - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"
        for (name, expr), (mean, stddev) in zip(FEATURE_EXPRS.items(), stats)
    }
    return materialized.selectExpr("*", *alias_expressions(scaled_exprs))


def _fit_best_centres(points: DataFrame, k: int) -> list[Point]:
    """Return the centres of the lowest-cost k-means run, or the mean if there are too few cells."""
    grid_columns = {
        f"{feature}_cell": F.floor(F.col(feature) / CELL_WIDTH)
        for feature in FEATURE_EXPRS
    }
    centroid_exprs = {feature: f"avg({feature})" for feature in FEATURE_EXPRS}
    cells, cell_count = materialize_and_measure(
        aggregate(
            points.withColumns(grid_columns),
            list(grid_columns),
            {"weight": "count(*)", **centroid_exprs},
        ),
        "cells",
        "count(*)",
    )
    if cell_count < k:
        return [[0.0] * len(FEATURE_EXPRS)]
    vectors = VectorAssembler(
        inputCols=list(FEATURE_EXPRS), outputCol="features"
    ).transform(cells)

    def fit(seed: int) -> tuple[float, list[Point]]:
        # k initialisation steps give k candidate centres even if outliers dominate the first steps.
        k_means = KMeans(
            k=k, initSteps=k, seed=seed, weightCol="weight", tol=CELL_WIDTH / 10
        )
        model = k_means.fit(vectors)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    _, centres = min(run_concurrently(points.sparkSession, fit, range(RESTARTS)))
    return sorted(centres)


def _fill_empty_clusters(
    points: DataFrame, centres: list[Point], k: int
) -> list[Point]:
    """Reseed missing or empty clusters with the points farthest from their assigned centres.

    Stops once there are ``k`` non-empty clusters or every point coincides with a centre.
    """
    while True:
        clusters = aggregate(
            _assign_clusters(points, centres),
            ["cluster_id"],
            {
                "distance": "max(distance)",
                "outlier": f"max_by(array({', '.join(FEATURE_EXPRS)}), distance)",
            },
        ).collect()
        farthest = max(clusters, key=lambda cluster: cluster.distance, default=None)
        if len(clusters) == k or farthest is None or farthest.distance == 0:
            return centres
        centres = sorted(
            [farthest.outlier, *(centres[cluster.cluster_id] for cluster in clusters)]
        )


def _assign_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and the squared ``distance`` to it."""

    def squared_distance(centre: Point) -> str:
        diffs = [
            f"({feature} - ({value!r}D))"
            for feature, value in zip(FEATURE_EXPRS, centre)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return points.selectExpr(
        "*", f"array({', '.join(map(squared_distance, centres))}) AS distances"
    ).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_id",
    )
