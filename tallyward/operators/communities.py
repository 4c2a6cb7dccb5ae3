"""Community detection on weighted graphs using the Louvain method (Blondel et al., 2008) with parallel node moves.

Maximizes modularity: the fraction of edge weight within communities beyond that expected from node degrees alone.
Nodes move while modularity improves; communities are then contracted into single nodes and the process repeats.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, when, zeroifnull

from tallyward.operators.components import (
    symmetrize_edges,
    compose_labels,
    relabel_edges,
)
from tallyward.operators.skew import (
    KeySkewProfile,
    broadcast_if_small,
    skew_join,
    ensure_skew_profile,
)
from tallyward.storage.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


class _Graph(NamedTuple):
    edges: DataFrame
    size: int
    hubs: KeySkewProfile
    total_weight: int
    resolution: float


class _MoveProposals(NamedTuple):
    """Each node's current `label` and proposed `option`, the number of proposed moves, and the current modularity."""

    nodes: DataFrame
    movers: int
    modularity: float


def detect_communities(
    input_edges: DataFrame, resolution: float = 1.0, tolerance: float = 1e-3
) -> DataFrame:
    """Assign a `community` to each node in an undirected (node, neighbour, weight) edge list.

    A higher `resolution` gives smaller communities. Iteration stops once the modularity gain is at most `tolerance`.
    Integer weights sum exactly, which makes the result independent of row order.
    """
    edges, edge_count = materialize_with_count(
        _merge_parallel_edges(
            symmetrize_edges(input_edges.toDF("node", "neighbour", "weight"))
        )
    )
    labels, initial_edge_count = None, edge_count
    while True:
        singletons, total_weight = materialize_with_metrics(
            _init_singleton_communities(edges), F.sum("degree")
        )
        graph = _Graph(
            edges,
            edge_count,
            ensure_skew_profile(edges, ["node"], edge_count),
            total_weight or 1,
            resolution,
        )
        level_labels, gain = _optimize_modularity(graph, singletons, tolerance)
        label_mapping = broadcast_if_small(level_labels, initial_edge_count)
        labels = (
            level_labels
            if labels is None
            else materialize(compose_labels(labels, label_mapping, initial_edge_count))
        )
        if gain <= tolerance:
            return labels.toDF("node", "community")
        edges, edge_count = materialize_with_count(
            _merge_parallel_edges(
                relabel_edges(
                    edges, broadcast_if_small(level_labels, edge_count), graph.hubs
                )
            )
        )


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("label", col("node"))
    )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _optimize_modularity(
    graph: _Graph, assignments: DataFrame, tolerance: float
) -> tuple[DataFrame, float]:
    """Move nodes until modularity converges, and return their labels and the total modularity gain.

    Individually beneficial moves can reduce modularity when applied together. In that case the
    iteration is discarded and retried with half as many nodes.
    """
    initial = best = _propose_moves(graph, assignments)
    sample_modulus = 1
    for attempt in count():
        if best.movers < sample_modulus:
            break
        label_expr = f"IF(pmod(xxhash64({attempt}, node), {sample_modulus}) = 0, option, label) AS label"
        trial = _propose_moves(
            graph, best.nodes.selectExpr("node", "degree", label_expr)
        )
        if (gain := round(trial.modularity - best.modularity, 12)) <= 0:
            sample_modulus *= 2
            continue
        best = trial
        if gain * sample_modulus <= tolerance:
            break
    return best.nodes.select("node", "label"), best.modularity - initial.modularity


def _propose_moves(graph: _Graph, assignments: DataFrame) -> _MoveProposals:
    """For each node, find the current or neighbouring community with the highest modularity gain."""
    volumes = broadcast_if_small(
        assignments.groupBy("label").agg(F.sum("degree").alias("volume")), graph.size
    )
    node_stats = skew_join(
        assignments,
        volumes,
        ensure_skew_profile(assignments, ["label"], graph.size),
        spread_by=["node"],
        how="inner",
    )
    node_lookup = broadcast_if_small(node_stats, graph.size)
    neighbour_labels = node_lookup.selectExpr(
        "node AS neighbour", "label AS option", "volume AS option_volume"
    )
    non_loop_edges = graph.edges.filter("node != neighbour")
    candidate_weights = (
        skew_join(
            non_loop_edges,
            neighbour_labels,
            graph.hubs.under("neighbour"),
            spread_by=["node"],
            how="inner",
        )
        .select("node", "option", "option_volume", "weight")
        .union(node_stats.select("node", "label", "volume", lit(0)))
        .groupBy("node", "option", "option_volume")
        .agg(F.sum("weight").alias("tie"))
    )
    expected_weight = (
        expr("option_volume - IF(option = label, degree, 0)")
        / graph.total_weight
        * col("degree")
    )
    candidates = skew_join(
        candidate_weights, node_lookup, graph.hubs, spread_by=["option"], how="inner"
    )
    # Two singletons could swap indefinitely, so a singleton only joins a higher-volume community (ties broken by label).
    can_move = expr(
        "volume > degree OR option_volume > volume OR (option_volume = volume AND option > label)"
    )
    gain = col("tie") - graph.resolution * expected_weight
    is_current = col("option") == col("label")
    scored_move = struct(
        gain,
        is_current,
        "option",
        when(can_move, col("option")).otherwise(col("label")).alias("wish"),
    )
    proposals = candidates.groupBy("node", "degree", "label").agg(
        F.max(scored_move)["wish"].alias("option"),
        F.max(when(is_current, gain)).alias("own_gain"),
    )
    # Self-loops contribute equally under any labelling, so they are excluded.
    modularity = zeroifnull(F.sum("own_gain")) / graph.total_weight
    return _MoveProposals(
        *materialize_with_metrics(proposals, count_if(~is_current), modularity)
    )
