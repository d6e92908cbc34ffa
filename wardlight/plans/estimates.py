"""Approximate aggregates from mergeable sketches, whose size is independent of the visit count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.measures import (
    HAS_PATIENT,
    IS_COSTED,
    IS_DATED,
    alias_expressions,
)
from wardlight.operators.frames import aggregate
from wardlight.schema import DEPARTMENTS
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize
from wardlight.sources.warehouse import Warehouse

# A large scan produces one sketch per task and group. Pre-merge them into this many buckets per
# group so that no single task has to fetch them all.
MERGE_PARTS = 256


@dataclass(frozen=True)
class Sketch:
    """SQL aggregate expressions to ``build`` a sketch from visits and ``merge`` a sketch column."""

    build: str
    merge: str

    @property
    def merged(self) -> dict[str, str]:
        return {"visits": "sum(visits)", "sketch": self.merge}

    def of(self, visits: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``sketch`` and exact ``visits`` count for each group."""
        partial_sketches = aggregate(
            visits.withColumn("part", F.expr(f"spark_partition_id() % {MERGE_PARTS}")),
            [*keys, "part"],
            {"visits": "count(*)", "sketch": self.build},
        )
        return aggregate(partial_sketches, keys, self.merged)


# HyperLogLog, with standard errors of about 0.8% and 0.4%. Overlaps need higher precision because
# they are computed as differences of estimates.
PATIENT_COUNT_SKETCH = Sketch("hll_sketch_agg(patient_id, 14)", "hll_union_agg(sketch)")
PATIENT_OVERLAP_SKETCH = Sketch(
    "hll_sketch_agg(patient_id, 16)", "hll_union_agg(sketch)"
)
# KLL, with a rank error under 0.1%. It is randomised, so reruns can differ by that much.
COST_QUANTILE_SKETCH = Sketch(
    "kll_sketch_agg_bigint(visit_cost, 4096)", "kll_merge_agg_bigint(sketch, 4096)"
)


def approx_unique_patients(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Estimate distinct patient counts by department and year, with all subtotals.

    ``rolled_up`` is the grouping ID: 1 across years, 2 across departments, 3 for the grand total.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    visits = warehouse.visits.filter(IS_DATED)
    return (
        PATIENT_COUNT_SKETCH.of(visits, ["department_id", "visit_year"])
        .join(warehouse.table(DEPARTMENTS), "department_id", "left")
        .cube("department", "visit_year")
        .agg(
            *map(
                F.expr,
                alias_expressions(
                    PATIENT_COUNT_SKETCH.merged | {"rolled_up": "int(grouping_id())"}
                ),
            )
        )
        .selectExpr(
            "rolled_up",
            "department",
            "visit_year",
            "visits AS total_visits",
            "hll_sketch_estimate(sketch) AS approx_patients",
        )
    )


def approx_cost_percentiles(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Estimate p50, p90 and p99 visit costs (robust to outliers) by department and service type."""
    warehouse = Warehouse(spark, warehouse_dir)
    group_keys = ["department", "service_type"]
    sketches = COST_QUANTILE_SKETCH.of(
        warehouse.visits.filter(IS_COSTED), ["department_id", "service_type"]
    )
    enriched_sketches = sketches.join(
        warehouse.table(DEPARTMENTS), "department_id", "left"
    )
    percentile_exprs = {
        f"p{percentile}_cost": f"kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D)"
        for percentile in (50, 90, 99)
    }
    return aggregate(
        enriched_sketches, group_keys, COST_QUANTILE_SKETCH.merged
    ).selectExpr(
        *group_keys, "visits AS costed_visits", *alias_expressions(percentile_exprs)
    )


def approx_shared_patients(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Estimate the patient union and intersection sizes for each pair of departments.

    Visits are aggregated to one sketch per department. The self-join runs on those sketches rather
    than on patients or visits, and produces one pair per result row.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    visits = warehouse.visits.filter(HAS_PATIENT)
    sketches = materialize(
        PATIENT_OVERLAP_SKETCH.of(visits, ["department_id"])
        .join(warehouse.table(DEPARTMENTS), "department_id", "left_semi")
        .selectExpr(
            "department_id", "sketch", "rank() OVER (ORDER BY department_id) AS place"
        ),
        "sketches",
    )
    sketches_a = sketches.toDF("department_a", "patients_a", "place")
    sketches_b = sketches.filter("place > 1").selectExpr(
        "department_id AS department_b",
        "sketch AS patients_b",
        "explode(sequence(1, place - 1)) AS place",
    )
    estimates = sketches_b.join(sketches_a, "place").selectExpr(
        "department_a",
        "department_b",
        "hll_sketch_estimate(patients_a) AS in_a",
        "hll_sketch_estimate(patients_b) AS in_b",
        "hll_sketch_estimate(hll_union(patients_a, patients_b)) AS approx_either",
    )
    return estimates.selectExpr(
        "department_a",
        "department_b",
        "approx_either",
        "greatest(0, least(in_a + in_b - approx_either, approx_either)) AS approx_shared",
    )
