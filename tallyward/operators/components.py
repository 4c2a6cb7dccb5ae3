"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node picks the first of itself and its neighbours in a random ordering as its
leader, and nodes with the same leader are contracted into one. The iteration count is logarithmic
in the size of the largest component, even for a path graph, and the edge count never increases.
Each ordering is used for two iterations, which is enough to collapse a star graph of any size.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, min_by, xxhash64

from tallyward.operators.skew import (
    KeySkewProfile,
    broadcast_if_small,
    skew_join,
    ensure_skew_profile,
)
from tallyward.storage.workspace import materialize_with_count


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (node, neighbour, ...) edge in both directions."""
    endpoints_expr = "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    return edges.selectExpr(endpoints_expr, *edges.drop("node", "neighbour").columns)


def relabel_edges(
    edges: DataFrame, labels: DataFrame, node_skew: KeySkewProfile
) -> DataFrame:
    """Relabel both endpoints of each edge using `labels` (node, label). `node_skew` identifies high-degree nodes."""
    for endpoint, opposite in (("node", "neighbour"), ("neighbour", "node")):
        edges = skew_join(
            edges,
            labels.toDF(endpoint, f"{endpoint}_label"),
            node_skew.under(endpoint),
            spread_by=[opposite],
            how="inner",
        )
    return edges.drop("node", "neighbour").withColumnsRenamed(
        {"node_label": "node", "neighbour_label": "neighbour"}
    )


def compose_labels(
    labels: DataFrame, label_mapping: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Map each node's label through `label_mapping`, leaving unmatched labels unchanged."""
    label_skew = ensure_skew_profile(labels, ["label"], row_count)
    joined = skew_join(
        labels, label_mapping.toDF("label", "onward"), label_skew, spread_by=["node"]
    )
    return joined.select("node", coalesce("onward", "label").alias("label"))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's `label` to the node with the lowest seeded hash among itself and its neighbours."""
    candidates = edges.select(
        "node", explode(array("node", "neighbour")).alias("candidate")
    )
    return candidates.groupBy("node").agg(
        min_by("candidate", xxhash64(lit(seed), "candidate")).alias("label")
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node in an undirected (node, neighbour) edge list with a representative node of its `component`."""
    edges, edge_count = materialize_with_count(
        symmetrize_edges(input_edges.toDF("node", "neighbour")).distinct()
    )
    levels = []
    for level in count():
        leaders, node_count = materialize_with_count(
            _choose_leaders(edges, seed=level // 2)
        )
        levels.append((leaders, node_count))
        contracted = relabel_edges(
            edges,
            broadcast_if_small(leaders, edge_count),
            ensure_skew_profile(edges, ["node"], edge_count),
        )
        edges, edge_count = materialize_with_count(
            contracted.filter("node != neighbour").distinct()
        )
        if edge_count == 0:
            break

    components, _ = levels.pop()
    for leaders, node_count in reversed(levels):
        components = compose_labels(
            leaders, broadcast_if_small(components, node_count), node_count
        )
    return components.toDF("node", "component")
