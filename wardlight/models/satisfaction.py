"""Provider satisfaction scores adjusted for case mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.measures import HAS_PROVIDER, HAS_VALID_SCORE
from wardlight.operators.frames import aggregate
from wardlight.operators.matrices import solve
from wardlight.operators.skew import lookup
from wardlight.operators.star import aggregate_visits
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize_and_measure
from wardlight.sources.warehouse import Warehouse


def adjusted_provider_satisfaction(
    spark: SparkSession, warehouse_dir: PathLike, penalty: float = 10.0
) -> DataFrame:
    """Return each provider's mean score, both raw and adjusted for the diagnoses they treat.

    A valid score is modelled as the overall mean plus a provider effect plus a diagnosis effect.
    The effects are fitted by ridge regression with L2 strength ``penalty``, which shrinks
    providers with few scores toward the mean.

    The solution is exact. Given the diagnosis effects, each provider's effect is a shrunken mean.
    Substituting it leaves one linear equation per diagnosis, regardless of the number of providers.
    """
    scored_df = Warehouse(spark, warehouse_dir).visits.filter(
        f"{HAS_PROVIDER} AND {HAS_VALID_SCORE}"
    )
    provider_window = Window.partitionBy("provider_id")
    stats_df, global_mean = materialize_and_measure(
        aggregate_visits(scored_df, "provider_id", "diagnosis_id").select(
            "provider_id",
            F.col("diagnosis_id").alias("item"),
            "scored_visits",
            "score_sum",
            F.sum("scored_visits").over(provider_window).alias("provider_visits"),
            F.sum("score_sum").over(provider_window).alias("provider_sum"),
        ),
        "scores",
        "nvl(sum(score_sum) / sum(scored_visits), 0)",
    )
    stats_df = stats_df.selectExpr(
        "*",
        f"score_sum - scored_visits * {global_mean!r}D AS excess",
        f"provider_sum - provider_visits * {global_mean!r}D AS provider_excess",
        f"provider_visits + {penalty!r}D AS provider_weight",
    )
    effects_df = _solve_diagnosis_effects(stats_df, penalty)
    return aggregate(
        lookup(stats_df, effects_df, ["item"], row_id="provider_id", match_nulls=True),
        ["provider_id"],
        {
            "scored_visits": "sum(scored_visits)",
            "avg_satisfaction": "sum(score_sum) / sum(scored_visits)",
            "adjusted_satisfaction": (
                f"{global_mean!r}D + sum((excess - scored_visits * solution) / provider_weight)"
            ),
        },
    )


def _solve_diagnosis_effects(stats_df: DataFrame, penalty: float) -> DataFrame:
    """Solve the normal equations for diagnosis effects, with provider effects eliminated."""
    equations_df = aggregate(
        stats_df,
        ["item"],
        {
            "diagonal": f"sum(scored_visits) + {penalty!r}D",
            "constant": "sum(excess - scored_visits * provider_excess / provider_weight)",
        },
    )
    case_mix_df = stats_df.selectExpr(
        "provider_id AS row", "item", "scored_visits / sqrt(provider_weight) AS weight"
    )
    return solve(equations_df, case_mix_df)
