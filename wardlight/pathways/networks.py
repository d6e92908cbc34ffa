"""Graph analyses of patient flow between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.measures import HAS_PROVIDER
from wardlight.operators.frames import aggregate
from wardlight.operators.graphs import connected_components, page_rank
from wardlight.operators.ordered import accumulate, lag_value
from wardlight.operators.skew import lookup
from wardlight.pathways.patients import VISIT_ORDER, patient_visits
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize
from wardlight.sources.warehouse import Warehouse


def handovers(warehouse: Warehouse) -> DataFrame:
    """Return one row each time a patient changed provider, from ``source`` to ``target``."""
    lagged_visits = accumulate(
        patient_visits(warehouse).filter(HAS_PROVIDER),
        keys=["patient_id"],
        order=VISIT_ORDER,
        outputs={"source": lag_value("provider_id")},
    )
    return lagged_visits.filter("source != provider_id").selectExpr(
        "patient_id", "source", "provider_id AS target"
    )


def _provider_nodes(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.visits.filter(HAS_PROVIDER)
        .selectExpr("provider_id AS node")
        .distinct()
    )


def care_networks(
    spark: SparkSession, warehouse_dir: PathLike, min_patients: int = 5
) -> DataFrame:
    """Assign each provider to a network, its connected component in the handover graph.

    Two providers share an edge if at least ``min_patients`` distinct patients moved between them,
    in either direction. The network id is the lowest provider id in the component.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    undirected = handovers(warehouse).selectExpr(
        "patient_id", "least(source, target) AS low", "greatest(source, target) AS high"
    )
    pair_counts = aggregate(
        undirected, ["low", "high"], {"patients": "count(DISTINCT patient_id)"}
    )
    edges = pair_counts.filter(f"patients >= {min_patients}")
    components = materialize(
        connected_components(_provider_nodes(warehouse), edges), "networks"
    )
    component_sizes = aggregate(components, ["component"], {"network_size": "count(*)"})
    return lookup(components, component_sizes, ["component"], row_id="node").selectExpr(
        "node AS provider_id", "component AS network_id", "network_size"
    )


def provider_flow_rank(
    spark: SparkSession,
    warehouse_dir: PathLike,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each provider's centrality using PageRank over the handover graph.

    Each edge is weighted by the number of distinct patients with that handover.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    weight_aggs = {"weight": "count(DISTINCT patient_id)"}
    edges = materialize(
        aggregate(handovers(warehouse), ["source", "target"], weight_aggs), "handovers"
    )
    incoming_weights = aggregate(edges, ["target"], {"weight": "sum(weight)"}).toDF(
        "node", "weight"
    )
    scores = page_rank(_provider_nodes(warehouse), edges, iterations, damping)
    return scores.join(incoming_weights, "node", "left").selectExpr(
        "node AS provider_id",
        "nvl(weight, 0) AS incoming_weight",
        "score AS flow_score",
    )
