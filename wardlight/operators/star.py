"""Star schema joins and aggregations of visits by dimension attributes.

All joins are left joins, so a visit with a null or unknown foreign key is kept with null
attributes. An attribute name shared by patients and providers resolves to the patient dimension.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from wardlight.functions.measures import (
    BASE_AGGREGATES,
    AGGREGATES,
    measure_expressions,
    required_aggregates,
)
from wardlight.operators.frames import aggregate, sum_aggregates
from wardlight.operators.skew import lookup
from wardlight.schema import DIMENSIONS, Table
from wardlight.sources.warehouse import Warehouse


def _plan_dimension_joins(
    available: Iterable[str], required: Iterable[str]
) -> dict[Table, list[str]]:
    """Return the dimensions to join, in order, with the columns to select from each."""
    available = set(available)
    pending = [column for column in required if column not in available]
    join_plan: dict[Table, list[str]] = {dimension: [] for dimension in DIMENSIONS}
    while pending:
        column = pending.pop(0)
        source_table = next(
            (table for table in DIMENSIONS if column in table.attributes), None
        )
        if source_table is None:
            raise ValueError(
                f"{column} is neither in the rows nor in a dimension they refer to"
            )
        if column not in join_plan[source_table]:
            join_plan[source_table].append(column)
        if source_table.key not in available:
            pending.append(source_table.key)
    return {dimension: columns for dimension, columns in join_plan.items() if columns}


def with_attributes(
    warehouse: Warehouse,
    visits: DataFrame,
    *attributes: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add dimension attributes to each visit. Prefer ``aggregate_by_attributes`` for totals only.

    If ``visits`` is expensive to compute, pass a cheaper DataFrame of the same visits as
    ``counted`` for hot key detection.
    """
    counted = visits if counted is None else counted
    for dimension, columns in _plan_dimension_joins(visits.columns, attributes).items():
        visits = lookup(
            visits,
            warehouse.table(dimension).select(dimension.key, *columns),
            [dimension.key],
            row_id="visit_id",
            counted=counted if dimension.key in counted.columns else None,
        )
    return visits


def aggregate_visits(visits: DataFrame, *keys: str) -> DataFrame:
    """Compute the base aggregates grouped by visit columns. Spark prunes any that are unused."""
    return aggregate(visits, keys, BASE_AGGREGATES)


def aggregate_all_visits(
    warehouse: Warehouse,
    keys: Sequence[str],
    tallies: Mapping[str, str] = BASE_AGGREGATES,
) -> DataFrame:
    """Aggregate all visits by visit columns, rolling up a precomputed summary if one matches."""
    for grain, summary in warehouse.summaries.items():
        available_aggs = {(name, AGGREGATES.get(name)) for name in summary.columns}
        if set(keys) <= set(grain) and available_aggs.issuperset(tallies.items()):
            count_columns = [
                name for name in tallies if tallies[name].startswith("count")
            ]
            rollup_aggs = sum_aggregates(tallies) | {
                name: f"nvl(sum({name}), 0)" for name in count_columns
            }
            is_same_grain = len(keys) == len(grain)
            return (
                summary.select(*keys, *tallies)
                if is_same_grain
                else aggregate(summary, keys, rollup_aggs)
            )
    return aggregate(warehouse.visits, keys, tallies)


def aggregate_by_attributes(
    warehouse: Warehouse,
    df: DataFrame,
    by: Sequence[str],
    tallies: Mapping[str, str] = BASE_AGGREGATES,
) -> DataFrame:
    """Aggregate ``df`` by any combination of its own columns and dimension attributes.

    Rows are pre-aggregated by foreign key before each join and re-aggregated after it, so the
    aggregates in ``tallies`` must be additive. A join sees a hot key once rather than once per
    visit, and dimension members with equal attributes are merged into one row.
    """
    join_plan = _plan_dimension_joins(df.columns, by)
    required_columns = dict.fromkeys([*by, *(dimension.key for dimension in join_plan)])
    grain = [column for column in required_columns if column in df.columns]
    is_all_visits = df is warehouse.visits
    result = (
        aggregate_all_visits(warehouse, grain, tallies)
        if is_all_visits
        else aggregate(df, grain, tallies)
    )
    for dimension, columns in join_plan.items():
        dim_df = warehouse.table(dimension).select(dimension.key, *columns)
        grain = [
            column for column in grain if column != dimension.key or column in by
        ] + columns
        result = aggregate(
            result.join(dim_df, dimension.key, "left"), grain, sum_aggregates(tallies)
        )
    return result


def compute_breakdown(
    warehouse: Warehouse, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute aggregates and measures over all visits, by visit columns or dimension attributes."""
    aggregated = aggregate_by_attributes(
        warehouse, warehouse.visits, by, required_aggregates(*measures)
    )
    return aggregated.selectExpr(*by, *measure_expressions(*measures))
