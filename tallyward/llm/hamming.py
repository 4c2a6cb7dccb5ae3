"""Link 64-bit fingerprints within a Hamming distance using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within distance d differ by at most d // 2 bits in one of their halves. Each half therefore keys a
hash table, and each fingerprint probes both tables with the small Hamming ball around its own half. Candidates are
then verified against the full distance.

Near-duplicates produce a few oversized buckets. Instead of being truncated or compared pairwise, these are recursively
re-indexed on the halves of their unindexed bits. The unindexed bits halve at each level, so every bucket ends up small.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from tallyward.operators.skew import skew_join, ensure_skew_profile
from tallyward.shipping import ship_library
from tallyward.storage.workspace import materialize, materialize_with_count

BUCKET_LIMIT = 1024
# `open_from` is the position of a bucket's lowest unindexed bit, and `key` holds the values of its indexed bits.
_BUCKET_KEY = ["open_from", "key"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return (node, neighbour) edges between distinct values of `fingerprint`.

    The edges form the same connected components as all pairs within `max_distance` would.
    No probe is compared with more than `bucket_limit` fingerprints.
    """
    if max_distance < 0 or bucket_limit < 2:
        raise ValueError(
            "the distance must not be negative, and a bucket must hold two fingerprints"
        )
    probes = fingerprints.selectExpr(
        "fingerprint", "0 AS open_from", "0L AS key", "0 AS flipped"
    )
    matches, unindexed_bits = [], 64
    while True:
        unindexed_bits //= 2
        probes = _expand_probes(probes, unindexed_bits, max_distance)
        entries = probes.filter("flipped = 0")
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized, oversized_count = materialize_with_count(
            bucket_sizes.filter(col("count") > bucket_limit).drop("count")
        )
        skew_profile = ensure_skew_profile(probes, _BUCKET_KEY)
        if oversized_count:
            entries = skew_join(
                entries,
                oversized,
                skew_profile,
                spread_by=["fingerprint"],
                how="left_anti",
            )
        # Force a sort-merge join: Spark estimates only one probe per fingerprint and would broadcast them all.
        buckets = (
            entries.groupBy(*_BUCKET_KEY)
            .agg(collect_list("fingerprint").alias("members"))
            .hint("merge")
        )
        matches.append(
            _verify_candidates(
                skew_join(
                    probes,
                    buckets,
                    skew_profile,
                    spread_by=["fingerprint"],
                    how="inner",
                ),
                max_distance,
            )
        )
        if not oversized_count:
            break
        probes = materialize(
            skew_join(
                probes,
                oversized,
                skew_profile,
                spread_by=["fingerprint"],
                how="left_semi",
            )
        )

    ship_library(fingerprints.sparkSession)
    # A retried task may emit different edges. Materialize them so downstream stages never mix two attempts.
    return materialize(
        reduce(DataFrame.union, matches).mapInArrow(
            _reduce_to_star_edges, "node long, neighbour long"
        )
    )


def _hamming_ball_masks(num_bits: int, radius: int) -> list[int]:
    """Return every mask of width `num_bits` with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in positions)
        for size in range(radius + 1)
        for positions in combinations(range(num_bits), size)
    ]


def _expand_probes(
    probes: DataFrame, segment_bits: int, max_distance: int
) -> DataFrame:
    """Expand each probe to the Hamming ball around each half of its unindexed bits. `flipped` counts the bit flips.

    For a remaining distance r, the low half needs radius r // 2 and the high half (r - 1) // 2. A pair only
    needs to be found from one side, so a fingerprint's first modified segment must decrease in value.
    """
    flips_sql = ", ".join(
        f"struct({half}, {mask}L)"
        for half in (0, 1)
        for mask in _hamming_ball_masks(segment_bits, (max_distance - half) // 2)
    )
    shift_sql = f"(open_from + half * {segment_bits})"
    return (
        probes.selectExpr("*", f"inline(array({flips_sql})) AS (half, flip)")
        .selectExpr(
            "*",
            f"shiftrightunsigned(fingerprint, {shift_sql}) & {(1 << segment_bits) - 1}L AS segment",
        )
        .filter(f"flipped + 2 * bit_count(flip) + half <= {max_distance}")
        .filter("flipped > 0 OR (segment ^ flip) <= segment")
        .selectExpr(
            "fingerprint",
            f"open_from + (1 - half) * {segment_bits} AS open_from",
            f"key | shiftleft(segment ^ flip, {shift_sql}) AS key",
            "flipped + bit_count(flip) AS flipped",
        )
    )


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    neighbours_sql = f"filter(members, member -> bit_count(member ^ fingerprint) BETWEEN 1 AND {max_distance})"
    return candidates.selectExpr("fingerprint", f"{neighbours_sql} AS near").filter(
        "size(near) > 0"
    )


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's matches to one edge from each non-root node to its component root, preserving connectivity."""
    for batch in batches:
        src_nodes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["near"].value_lengths().to_numpy()
        )
        nodes, endpoints = np.unique(
            np.concatenate([src_nodes, batch["near"].flatten().to_numpy()]),
            return_inverse=True,
        )
        roots = nodes[
            _find_component_roots(len(nodes), *endpoints.reshape(2, len(src_nodes)))
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "neighbour": roots[nodes != roots]}
        )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, alternating tree hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
