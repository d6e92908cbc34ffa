"""Ridge-penalised linear and logistic regression on visits.

All features are categorical or low-cardinality numeric, so training rows are first aggregated into
weighted groups with identical features. The fit is the same as on individual rows, but the visits
are scanned only once, and the solver's input is bounded by the feature cardinality. Every category
value seen in training gets a coefficient. The solver is L-BFGS, whose cost is linear in the number
of coefficients.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.frames import aggregate, cached
from wardlight.sources.scratch import materialize_and_measure, release

log = logging.getLogger(__name__)

# Regularisation strength, as a number of pseudo-observations in which a feature has no effect.
LINEAR_PRIOR_ROWS = 2
LOGISTIC_PRIOR_ROWS = 30
CELLS_PER_TASK = 250_000
_SOLVER_PARAMS = {
    "standardization": False,
    "weightCol": "weight",
    "maxIter": 500,
    "tol": 1e-7,
}
_LABEL_VARIANCE = "sum(weight * label * label) / sum(weight) - power(sum(weight * label) / sum(weight), 2)"


@dataclass(frozen=True)
class Features:
    """Features as named SQL expressions. Null is its own category; numeric nulls become 0."""

    categories: Mapping[str, str]
    numbers: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.categories, *self.numbers]

    def add_to(self, rows: DataFrame) -> DataFrame:
        numeric_exprs = {
            name: f"double(nvl({expr}, 0))" for name, expr in self.numbers.items()
        }
        feature_exprs = {**self.categories, **numeric_exprs}
        return rows.withColumns(
            {name: F.expr(expr) for name, expr in feature_exprs.items()}
        )

    def with_levels(self, rows: DataFrame) -> DataFrame:
        """Add a ``levels`` array with ``name=value`` per category, or just ``name`` if null."""
        levels = ", ".join(
            f"concat_ws('=', '{name}', string({name}))" for name in self.categories
        )
        return rows.withColumn("levels", F.expr(f"array({levels})"))


def predict_value(
    training: DataFrame, rows: DataFrame, features: Features, label: str
) -> DataFrame:
    """Fit a linear regression on the expression ``label`` and add ``prediction`` to ``rows``."""

    def build_estimator(num_rows: int, label_stddev: float) -> Estimator:
        # Spark divides this penalty by the labels' standard deviation.
        penalty = LINEAR_PRIOR_ROWS / num_rows * label_stddev
        return LinearRegression(solver="l-bfgs", regParam=penalty, **_SOLVER_PARAMS)

    agg_df = aggregate(
        features.add_to(training),
        features.names,
        {"weight": "count(*)", "label": f"avg({label})"},
    )
    return _fit_and_predict(
        agg_df, rows, features, build_estimator, F.col("prediction"), uninformed=0.0
    )


def predict_chance(
    training: DataFrame, rows: DataFrame, features: Features, label: str
) -> DataFrame:
    """Add ``prediction`` to ``rows``: the probability that the condition ``label`` is true."""

    def build_estimator(num_rows: int, label_stddev: float) -> Estimator:
        penalty = LOGISTIC_PRIOR_ROWS / num_rows
        return LogisticRegression(family="binomial", regParam=penalty, **_SOLVER_PARAMS)

    labelled_df = features.add_to(training).withColumn(
        "label", F.expr(f"double({label})")
    )
    agg_df = aggregate(labelled_df, [*features.names, "label"], {"weight": "count(*)"})
    probability = vector_to_array(F.col("probability"))[1]
    return _fit_and_predict(
        agg_df, rows, features, build_estimator, probability, uninformed=0.5
    )


def _fit_and_predict(
    agg_df: DataFrame,
    rows: DataFrame,
    features: Features,
    build_estimator: Callable[[int, float], Estimator],
    prediction: Column,
    uninformed: float,
) -> DataFrame:
    # Round the labels and fix the row order so the fit does not depend on input partitioning.
    train_df, (num_groups, num_rows, min_label, max_label, variance) = (
        materialize_and_measure(
            features.with_levels(agg_df).withColumn("label", F.round("label", 9)),
            "training",
            f"struct(count(*), sum(weight), min(label), max(label), {_LABEL_VARIANCE})",
        )
    )
    if min_label == max_label:
        release(train_df)
        return rows.withColumn(
            "prediction", F.lit(uninformed if min_label is None else min_label)
        )

    # Safe to collect: there is one row per coefficient, so this is no larger than the model.
    levels = sorted(
        row[0] for row in train_df.select(F.explode("levels")).distinct().collect()
    )
    encoder = PipelineModel(
        [
            CountVectorizerModel.from_vocabulary(
                levels, inputCol="levels", outputCol="indicators"
            ),
            VectorAssembler(
                inputCols=["indicators", *features.numbers], outputCol="features"
            ),
        ]
    )
    partitioned_df = train_df.repartition(
        num_groups // CELLS_PER_TASK + 1, *features.names
    )
    sorted_df = encoder.transform(
        partitioned_df.sortWithinPartitions(*features.names, "label")
    )
    with cached(sorted_df.select("features", "label", "weight")) as encoded_df:
        model = build_estimator(num_rows, abs(variance) ** 0.5).fit(encoded_df)
    release(train_df)
    if model.summary.totalIterations >= model.getMaxIter():
        log.warning("The fit had not converged after %d iterations", model.getMaxIter())
    # Clear the training summary: it holds the session, which cannot be serialized to scoring tasks.
    model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    scored_df = model.transform(
        encoder.transform(features.with_levels(features.add_to(rows)))
    )
    return scored_df.select(*rows.columns, prediction.alias("prediction"))
