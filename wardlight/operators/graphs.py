"""Graph algorithms on edge tables. State is checkpointed to scratch to truncate its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.frames import aggregate
from wardlight.operators.skew import lookup, repeated_lookup
from wardlight.sources.scratch import materialize, materialize_and_measure, release

_LINK_ID = "xxhash64(high, low)"
_EDGE_ID = "xxhash64(source, target)"
_SOURCE = ["source", "source_is_pool"]
_TARGET = ["target", "target_is_pool"]
# PageRank checkpoint interval. Bounds the iterations recomputed after an executor is lost.
STEPS_PER_WRITE = 5


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component``: the lowest node id reachable over undirected edges."""
    joined_df = nodes_df.join(component_stars(edges_df), "node", "left")
    return joined_df.selectExpr("node", "nvl(centre, node) AS component")


def component_stars(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``centre``, the lowest node id in its component.

    ``edges_df`` has the columns ``low`` and ``high``, with ``low < high``. This is the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It rewires edges toward lower ids until each component is a star. The edge
    count never grows, and the number of iterations is logarithmic in the path length.
    """
    edges_df = materialize(edges_df.select("high", "low"), "links")
    changed = True
    while changed:
        previous_df = edges_df
        rewired_df = _large_star(edges_df)
        edges_df, changed = materialize_and_measure(
            _small_star(rewired_df), "links", "bool_or(rewired)"
        )
        release(previous_df, rewired_df)
    return edges_df.selectExpr("high AS node", "low AS centre")


def _parents(edges_df: DataFrame) -> DataFrame:
    """Return the lowest neighbour of each ``high`` node as its ``parent``."""
    return aggregate(edges_df, ["high"], {"parent": "min(low)"})


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with its parent, if it has one."""
    parents_df = _parents(edges_df).withColumnRenamed("high", "low")
    rewired_df = lookup(edges_df, parents_df, ["low"], _LINK_ID).selectExpr(
        "high", "nvl(parent, low) AS low", "parent IS NOT NULL AS rewired"
    )
    return materialize(rewired_df, "links")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's lower neighbours to that node's parent."""
    rewired_df = lookup(edges_df, _parents(edges_df), ["high"], _LINK_ID).selectExpr(
        "IF(low = parent, high, low) AS high",
        "parent AS low",
        "rewired OR low != parent AS rewired",
    )
    return aggregate(rewired_df, ["high", "low"], {"rewired": "bool_or(rewired)"})


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` in a fixed number of iterations.

    ``edges_df`` is a materialized table of ``source``, ``target`` and ``weight``. Initial scores
    are uniform, and dangling nodes distribute their score across all nodes, so scores sum to 1.
    """
    nodes_df, node_count = materialize_and_measure(
        nodes_df, "nodes", "greatest(count(*), 1)"
    )
    transitions_df = materialize(
        _build_transition_matrix(nodes_df, edges_df, node_count, damping), "transitions"
    )
    scores_df = transitions_df.filter("source_is_pool").selectExpr(
        *_TARGET, f"share / {node_count} AS score"
    )
    checkpoints: list[DataFrame] = []
    with repeated_lookup(
        transitions_df, _SOURCE, _EDGE_ID, sized_like=nodes_df
    ) as join_scores:
        for steps_left in reversed(range(iterations)):
            contributions_df = join_scores(scores_df.toDF(*_SOURCE, "score"))
            scores_df = aggregate(
                contributions_df, _TARGET, {"score": "sum(share * score)"}
            )
            if steps_left % STEPS_PER_WRITE == 0:
                scores_df = materialize(scores_df, "scores")
                release(*checkpoints)
                checkpoints = [scores_df]
    return scores_df.filter("NOT target_is_pool").selectExpr("target AS node", "score")


def _build_transition_matrix(
    nodes_df: DataFrame, edges_df: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build a sparse matrix with the ``share`` of each source's score sent to each target.

    Teleport and dangling-node mass is distributed evenly across all nodes. Summing it would take
    an extra job per iteration, so it is modelled as a virtual *pool* node, which has an edge to
    every node and holds the amount each will receive next. To avoid lagging by an iteration, the
    pool is credited with a node's teleport mass in the same step that the node receives it.
    """
    outflow_df = aggregate(edges_df, ["source"], {"outflow": "sum(weight)"})
    edge_shares_df = lookup(edges_df, outflow_df, ["source"], _EDGE_ID).selectExpr(
        "source",
        "false AS source_is_pool",
        "target",
        f"{damping!r}D * weight / outflow AS share",
    )
    from_pool_df = nodes_df.selectExpr("0L", "true", "node", "1D")
    to_nodes_df = edge_shares_df.union(from_pool_df).withColumn(
        "target_is_pool", F.lit(False)
    )
    teleport_share = f"IF(outflow IS NULL, 1, 1 - {damping!r}D)"
    to_pool_df = aggregate(
        lookup(
            to_nodes_df,
            outflow_df.toDF("target", "outflow"),
            ["target"],
            _EDGE_ID,
            counted=edges_df,
        ),
        _SOURCE,
        {"share": f"sum(share * {teleport_share}) / {node_count}"},
    )
    return to_nodes_df.unionByName(
        to_pool_df.selectExpr("*", "0L AS target", "true AS target_is_pool")
    )
