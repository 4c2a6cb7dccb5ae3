import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyward.llm import reports
from tallyward.llm.corpus import read_table
from tallyward.llm.hamming import find_hamming_edges
from tallyward.llm.simhash import drop_near_duplicates, cluster_near_duplicates, simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            component_by_node[left] |= component_by_node[right]
            component_by_node.update(
                dict.fromkeys(component_by_node[right], component_by_node[left])
            )
    return {frozenset(members) for members in component_by_node.values()}


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_clusters(rows):
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    cluster_ids = {}
    for component in find_connected_components(
        distinct_fingerprints, brute_force_near_pairs(distinct_fingerprints, 3)
    ):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in component and doc_id is not None
        ]
        cluster_ids.update(dict.fromkeys(component, min(doc_ids, default=None)))
    return [
        (doc_id, fingerprint, cluster_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_near_duplicates():
    words = generate_text(1, 400).split()
    return [
        (i, " ".join([*words[: 7 * i], "edit", *words[7 * i + 1 :]]), "en", "a")
        for i in range(50)
    ]


def test_simhash_leaves_tied_bits_unset():
    assert simhash(b"a b c d") % 2**64 == xxh64_intdigest(
        "a b c", 42
    ) & xxh64_intdigest("b c d", 42)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(3, 1024), (3, 2), (4, 8), (1, 1024), (0, 1024)]
)
def test_hamming_edges_give_same_components_as_brute_force(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63, *range(16)}
    for centre in [rng.getrandbits(64) for _ in range(40)]:
        start_bit = rng.randrange(0, 64, 8)
        bits = range(start_bit, rng.randrange(start_bit + 8, 65, 8))
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
            for _ in range(15)
        }
    signed = [fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints]

    edges = find_hamming_edges(
        table(spark, zip(signed), "fingerprint long"), distance, bucket_limit
    ).collect()

    assert find_connected_components(signed, edges) == find_connected_components(
        signed, brute_force_near_pairs(signed, distance)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    fingerprints = range(2048)
    edges = find_hamming_edges(
        table(spark, zip(fingerprints), "fingerprint long"), 3, bucket_limit=256
    ).collect()
    assert len(find_connected_components(fingerprints, edges)) == 1
    assert len(edges) < len(brute_force_near_pairs(fingerprints, 3)) / 10


def test_clusters_match_brute_force_with_edge_cases_and_skew(skewed_spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *make_near_duplicates(),
        *((100 + i, generate_text(2), "en", "a") for i in range(40)),
    ]
    docs = add_conflicting_columns(
        table(skewed_spark, rows), "fingerprint", "key", "component_id", "first"
    )
    actual = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in cluster_near_duplicates(docs).collect()
    ]
    assert to_multiset(actual) == to_multiset(reference_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *make_near_duplicates(),
        (None, generate_text(1007), "en", "z"),
        (1007, generate_text(1007), "en", "z"),
    ]
    docs = add_conflicting_columns(
        table(spark, rows), "key", "copies", "rank", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs)
    cluster_ids = {cluster_id for _, _, cluster_id in reference_clusters(rows)}
    assert deduplicated_df.columns == docs.columns
    # 1008 is the minimum doc_id of two different clusters.
    assert to_multiset(deduplicated_df, "doc_id", "key") == to_multiset(
        (doc_id, "mine") for doc_id in [*cluster_ids, 1008]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, sample_tables):
    corpus_dir = str(sample_tables / "sf0.001")
    expected = reference_clusters(read_table(spark, corpus_dir, "documents").collect())
    assert to_multiset(reports.near_duplicates(spark, corpus_dir)) == to_multiset(
        (a, f"{b:016x}", c) for a, b, c in expected
    )


def test_clusters_corpus_too_large_to_broadcast(cramped_spark):
    rows = make_near_duplicates()
    clusters = cluster_near_duplicates(table(cramped_spark, rows)).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in clusters
    ) == to_multiset(reference_clusters(rows))
