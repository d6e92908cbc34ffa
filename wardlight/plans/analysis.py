"""The standard analysis: eight stages from a first look at the tables to the standing reports."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.functions.dates import YEAR_END_CLOSE
from wardlight.functions.measures import (
    BASE_AGGREGATES,
    AGGREGATES,
    required_aggregates,
)
from wardlight.operators.frames import aggregate, cached
from wardlight.plans import (
    breakdowns,
    headlines,
    profiles,
    rankings,
    reports,
    segments,
    trends,
)
from wardlight.sources.folders import PathLike
from wardlight.sources.targets import open_target
from wardlight.sources.versions import VersionedFolder
from wardlight.sources.warehouse import Warehouse

MANIFEST = "manifest"
MANIFEST_SCHEMA = "stage int, result_name string, row_count bigint"

# Each result is stored under the name of its function. The stage after these reads the reports.
STAGES = {
    1: [profiles.table_inventory, profiles.profile_columns],
    2: [
        profiles.dimension_members,
        profiles.cities_per_region,
        profiles.provider_roster,
    ],
    3: [headlines.activity_ranges],
    4: [headlines.headline_measures, headlines.kpi_summary],
    5: [
        breakdowns.visits_by_department,
        breakdowns.visits_by_diagnosis,
        breakdowns.visits_by_procedure,
        breakdowns.visits_by_service_type,
        breakdowns.visits_by_region,
        breakdowns.visits_by_gender,
        breakdowns.visits_by_race,
        breakdowns.visits_by_insurer,
        breakdowns.visits_by_referral_source,
        breakdowns.payment_status_share,
    ],
    6: [
        rankings.top_diagnoses,
        rankings.ranked_diagnoses,
        rankings.provider_league,
        rankings.best_and_worst_provider,
        rankings.top_cities,
    ],
    7: [
        trends.yearly_trend,
        trends.monthly_trend,
        trends.seasonality,
        trends.running_billed,
        trends.month_over_month,
        breakdowns.department_vs_average,
        breakdowns.department_share,
        breakdowns.service_type_share,
        segments.visit_cost_bands,
        segments.patient_value_segments,
        segments.age_group_summary,
    ],
}
REPORT_STAGE = 8

# The tallies from which most results are merged. All but two stay small however many visits come.
SUMMARIES = {
    (
        "service_type",
        "referral_source",
        "payment_status",
        "insurance_id",
        "cost_band",
    ): AGGREGATES,
    ("department_id", "diagnosis_id"): BASE_AGGREGATES,
    ("visit_month", "procedure_id"): BASE_AGGREGATES,
    ("provider_id",): required_aggregates("emergency_pct"),
    ("patient_id",): required_aggregates("dated_visits"),
}


def run_analysis(
    spark: SparkSession,
    warehouse_dir: PathLike,
    target: PathLike | None = None,
    as_of: date | None = YEAR_END_CLOSE,
) -> DataFrame:
    """Store every result of the analysis under ``target`` and return the manifest of them.

    All results come from one version of the warehouse and replace those of an earlier run together.
    Read one back with ``read_published(spark, target, result_name)``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    results = _get_result_builders(warehouse, as_of)
    output = VersionedFolder(spark, open_target(spark, target, "analysis"))

    with _cached_summaries(warehouse), output.publishing() as version:

        def store(result: tuple[int, str]) -> str:
            stage, name = result
            written = Observation()
            rows = results[result]().observe(written, F.expr("count(*) AS row_count"))
            rows.write.parquet(version.path(name))
            return f"({stage}, '{name}', {written.get['row_count']}L)"

        entries = ", ".join(run_concurrently(spark, store, results))
        manifest = spark.sql(
            f"VALUES {entries} AS entry(stage, result_name, row_count)"
        )
        manifest.coalesce(1).write.parquet(version.path(MANIFEST))
    return version.read(MANIFEST, MANIFEST_SCHEMA)


def _get_result_builders(
    warehouse: Warehouse, as_of: date | None
) -> dict[tuple[int, str], Callable[[], DataFrame]]:
    """How to build each result, by stage and name."""
    spark = warehouse.spark
    views = reports.define_report_views(warehouse, as_of)

    def top_patients() -> DataFrame:
        return reports.highest_spenders(spark.table(views[reports.PATIENT_REPORT]))

    def sorted_report(name: str) -> DataFrame:
        return reports.sort_report(name, spark.table(views[name]))

    return {
        **{
            (stage, query.__name__): partial(query, spark, warehouse)
            for stage, queries in STAGES.items()
            for query in queries
        },
        (REPORT_STAGE, reports.top_patients_by_spend.__name__): top_patients,
        **{
            (REPORT_STAGE, name): partial(sorted_report, name)
            for name in reports.REPORT_SORT_COLUMNS
        },
    }


@contextmanager
def _cached_summaries(warehouse: Warehouse) -> Iterator[None]:
    """Cache the ``SUMMARIES`` for a block, and offer them to every query on ``warehouse``."""
    with ExitStack() as caches:
        caches.callback(warehouse.summaries.clear)
        for grain, tallies in SUMMARIES.items():
            summary = aggregate(warehouse.visits, grain, tallies)
            warehouse.summaries[grain] = caches.enter_context(cached(summary))
        run_concurrently(
            warehouse.spark, lambda rows: rows.count(), warehouse.summaries.values()
        )
        yield
