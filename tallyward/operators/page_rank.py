"""Weighted PageRank over a small number of independent graphs at once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, create_map, lit, when, zeroifnull

from tallyward.operators.skew import (
    KeySkewProfile,
    join_salted,
    skew_join,
    ensure_skew_profile,
    add_salt,
)
from tallyward.session import get_shuffle_partitions
from tallyward.storage.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_NODE_KEY = ["node", "graph"]
_MIN_EDGES_PER_TASK = 20_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` for `nodes` (graph, node), given `edges` (graph, node, target, weight).

    Each node distributes its score over its outgoing edges by weight; dangling nodes distribute it
    uniformly over their graph. Scores sum to 1 per graph, so any mass not propagated along edges in an
    iteration is shared equally by all nodes. Only one total per graph is collected to the driver per iteration.
    """
    node_counts = dict(nodes.groupBy("graph").count().collect())
    edges, edge_count = materialize_with_count(edges)
    node_skew = ensure_skew_profile(edges, _NODE_KEY, edge_count)
    totals_expr = array(
        *(
            zeroifnull(F.sum(when(col("graph") == graph, col("received"))))
            for graph in node_counts
        )
    )

    contributions = nodes.select(*_NODE_KEY, lit(0.0).alias("received")).filter(
        lit(False)
    )
    base_scores = {graph: 1 / node_count for graph, node_count in node_counts.items()}
    transitions = _normalize_edge_weights(edges, node_skew, edge_count).persist()
    try:
        for _ in range(iterations if edge_count else 0):
            by_target = join_salted(transitions, contributions, node_skew).groupBy(
                "graph", col("target").alias("node")
            )
            next_contributions = by_target.agg(
                (damping * F.sum(col("share") * _compute_score(base_scores))).alias(
                    "received"
                )
            )
            contributions, graph_totals = materialize_with_metrics(
                next_contributions, totals_expr
            )
            base_scores = {
                graph: (1 - total) / node_counts[graph]
                for graph, total in zip(node_counts, graph_totals, strict=True)
            }
    finally:
        transitions.unpersist()
    return nodes.join(contributions, _NODE_KEY, "left").select(
        *nodes.columns, _compute_score(base_scores).alias("score")
    )


def _normalize_edge_weights(
    edges: DataFrame, node_skew: KeySkewProfile, edge_count: int
) -> DataFrame:
    """Compute each edge's `share` of its node's outgoing weight, pre-partitioned so iterations shuffle only scores."""
    out_weights = edges.groupBy(*_NODE_KEY).agg(F.sum("weight").alias("outflow"))
    joined = skew_join(edges, out_weights, node_skew, spread_by=["target"], how="inner")
    transitions = add_salt(
        materialize(
            joined.selectExpr(*_NODE_KEY, "target", "weight / outflow AS share")
        ),
        node_skew,
        ["target"],
    )
    num_partitions = min(
        get_shuffle_partitions(edges.sparkSession),
        edge_count // _MIN_EDGES_PER_TASK + 1,
    )
    return transitions.repartition(
        num_partitions, *node_skew.join_columns
    ).sortWithinPartitions(*node_skew.join_columns)


def _compute_score(base_scores: Mapping[str, float]) -> Column:
    base_score_map = create_map(
        *(lit(element) for entry in base_scores.items() for element in entry)
    )
    return (
        zeroifnull("received")
        + base_score_map.cast("map<string, double>")[col("graph")]
    )
