from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tallyward.analytics.referrals import provider_communities, with_previous_provider
from tallyward.operators.components import connected_components
from tallyward.operators.page_rank import page_rank
from tallyward.sources.records import read_encounters
from tests.support.brute_force import merge_overlapping_sets, group_members_by_label
from tests.support.compare import collect_sorted_rows
from tests.support.rows import A, B, encounter, create_df, epoch_ms, write_raw_tables


def test_connected_components_with_long_chain_star_and_random_edges(skewed_spark):
    rng = Random(1)
    edges = [(node, node + 1) for node in range(60)] + [
        (100, leaf) for leaf in range(101, 170)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)] + [
        (999, 999),
        (1, 0),
    ]
    components = connected_components(create_df(skewed_spark, "a long, b long", edges))
    assert group_members_by_label(
        collect_sorted_rows(components)
    ) == merge_overlapping_sets(edges)


def test_page_rank_with_dangling_nodes_and_edgeless_graph(skewed_spark):
    rng = np.random.default_rng(2)
    weights = rng.integers(1, 5, (20, 20)) * (rng.random((20, 20)) < 0.1)
    weights[0], weights[15:] = 3, 0
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(20, 1 / 20) for row in weights]
    )
    expected = np.full(20, 1 / 20)
    for _ in range(7):
        expected = 0.15 / 20 + 0.85 * expected @ transition_matrix

    nodes = create_df(
        skewed_spark,
        "graph string, node int",
        [*(("g", node) for node in range(20)), ("h", 0), ("h", 1)],
    )
    edge_rows = [
        ("g", int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    edges = create_df(
        skewed_spark, "graph string, node int, target int, weight long", edge_rows
    )
    scores = {
        (graph, node): score
        for graph, node, score in collect_sorted_rows(
            page_rank(nodes, edges, iterations=7)
        )
    }
    assert [scores["g", node] for node in range(20)] == pytest.approx(
        expected, rel=1e-12
    )
    assert scores["h", 0] == scores["h", 1] == pytest.approx(0.5)


def test_communities_match_practices_despite_referrals_hub_and_placeholder_patient(
    skewed_spark, tmp_path
):
    practices = [
        [f"P{practice}{member}" for member in range(5)] for practice in range(60)
    ]
    provider_sequences = [
        pair for practice in practices for pair in combinations(practice, 2)
    ] * 3
    provider_ids = [provider_id for practice in practices for provider_id in practice]
    provider_sequences += [(src[0], dst[1]) for src, dst in pairwise(practices)] * 2
    provider_sequences += [(provider_id, "HUB") for provider_id in provider_ids] + [
        Random(1).choices(provider_ids, k=200),
        ["ALONE"],
    ]
    encounters = [
        encounter(
            f"E{i}-{step}",
            patientid=str(i),
            providerid=provider_id,
            encounterdate=epoch_ms("2024-01-01", step),
        )
        for i, sequence in enumerate(provider_sequences)
        for step, provider_id in enumerate(sequence)
    ]
    edge_cases = [
        encounters[0],
        encounter("X", providerid=None),
        encounter("E0-0", providerid="P00", datasource=B),
    ]

    actual = collect_sorted_rows(
        provider_communities(
            skewed_spark,
            write_raw_tables(tmp_path, encounters=encounters + edge_cases),
            resolution=5,
        )
    )

    communities = group_members_by_label(
        (provider_id, community)
        for hospital, provider_id, community, _ in actual
        if hospital == A
    )
    assert communities == set(map(frozenset, [*practices, ["HUB"], ["ALONE"]]))
    assert {(min(members), len(members)) for members in communities} == {
        row[2:] for row in actual if row[0] == A
    }
    assert (B, "P00", "P00", 1) in actual


def test_communities_have_high_modularity_on_full_referral_graph(spark, sample_tables):
    folder = str(sample_tables / "sf0.1")
    community_by_provider = {
        row[:2]: (row[0], row[2])
        for row in collect_sorted_rows(provider_communities(spark, folder))
    }
    referrals = with_previous_provider(read_encounters(spark, folder)).filter(
        "previous_provider != providerid"
    )
    edges = collect_sorted_rows(
        referrals, "datasource", "previous_provider", "providerid"
    )
    community_pairs = [
        (community_by_provider[hospital, src], community_by_provider[hospital, dst])
        for hospital, src, dst in edges
    ]

    intra_community_fraction = sum(src == dst for src, dst in community_pairs) / len(
        community_pairs
    )
    expected_fraction = sum(
        (degree / 2 / len(community_pairs)) ** 2
        for degree in Counter(
            community for pair in community_pairs for community in pair
        ).values()
    )
    assert intra_community_fraction - expected_fraction > 0.5


def test_community_detection_uses_shuffles_when_graph_is_too_large_to_broadcast(
    cramped_spark, tmp_path
):
    provider_sequences = [*combinations("ABC", 2), *combinations("XYZ", 2), ("C", "X")]
    encounters = [
        encounter(
            f"E{i}-{step}",
            patientid=str(i),
            providerid=provider_id,
            encounterdate=epoch_ms("2024-01-01", step),
        )
        for i, sequence in enumerate(provider_sequences)
        for step, provider_id in enumerate(sequence)
    ]
    actual = provider_communities(
        cramped_spark, write_raw_tables(tmp_path, encounters=encounters)
    )
    assert collect_sorted_rows(actual, "providerid", "community_id") == list(
        zip("ABCXYZ", "AAAXXX", strict=True)
    )
