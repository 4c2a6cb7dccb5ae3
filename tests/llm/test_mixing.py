import math
from collections import Counter, defaultdict

import pytest

from tallyward.llm import reports
from tallyward.llm.corpus import read_table
from tallyward.llm.mixing import plan_mix
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)

ROWS = [
    (i, generate_text(i, 5 + i % 60), "en", "hot" if i % 2 else f"s{i % 6}")
    for i in range(300)
]


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(rows):
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += count_words(text)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + position % 3 for position, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                3 * sizes[source], words_per_weight * weights.pop(source)
            )
    return sizes, targets


def assert_meets_targets(usage, rows):
    sizes, targets = reference_targets(rows)
    sampled_words = Counter()
    for row in usage:
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert to_multiset((row["doc_id"], row["size"]) for row in usage) == to_multiset(
        (row[0], count_words(row[1])) for row in rows
    )


def test_edge_cases_meet_capped_and_redistributed_targets(skewed_spark):
    small_source_rows = [
        (500 + i, generate_text(i, 40 * i * i), "en", f"É{i}") for i in range(1, 12)
    ]
    rows = [*ROWS, *EDGE_CASE_DOCUMENTS, *small_source_rows, (600, None, "en", "blank")]
    docs_df = add_conflicting_columns(
        table(skewed_spark, rows), "size", "origin", "key", "row", "target", "taken"
    )
    assert_meets_targets(
        plan_mix(docs_df, (1, 2, 3), block_words=50).usage().collect(), rows
    )


def test_report_meets_targets_without_python_udfs(spark, sample_tables, capsys):
    corpus_dir = str(sample_tables / "sf0.001")
    usage_df = reports.source_mix(spark, corpus_dir)
    assert_meets_targets(
        usage_df.collect(), read_table(spark, corpus_dir, "documents").collect()
    )
    usage_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_schedule_has_full_blocks_and_preserves_source_ratios_in_every_prefix(spark):
    weights = {"hot": 1, "s0": 2, "s2": 1.5}
    segments = (
        plan_mix(table(spark, ROWS), weights, block_words=20).schedule().collect()
    )
    blocks = defaultdict(list)
    for segment in segments:
        blocks[segment["slot"], segment["source"]] += range(
            segment["offset"], segment["offset"] + segment["n_words"]
        )
    word_keys = [
        (s["doc_id"], s["epoch"], s["first_word"] + i)
        for s in segments
        for i in range(s["n_words"])
    ]

    assert sorted(slot for slot, _ in blocks) == list(range(len(blocks)))
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in blocks.values()
    )
    assert sum(len(offsets) != 20 for offsets in blocks.values()) <= len(weights)
    assert len(set(word_keys)) == len(word_keys) and all(
        index < count_words(ROWS[doc_id][1]) for doc_id, _, index in word_keys
    )
    block_counts = Counter()
    for slot, source in sorted(blocks):
        block_counts[source] += 1
        assert (
            abs(block_counts[source] - (slot + 1) * weights[source] / 4.5)
            <= math.log2(len(blocks)) / 2
        )

    repartitioned_df = table(spark, ROWS[::-1], partitions=5)
    assert to_multiset(
        plan_mix(repartitioned_df, weights, block_words=20).schedule()
    ) == to_multiset(segments)


def test_downsamples_and_upsamples_whole_documents(spark):
    rows = [
        (i, generate_text(i, 10), "en", "big" if i < 10 else None) for i in range(12)
    ] + [(12, None, "en", "big")]
    docs_df = add_conflicting_columns(table(spark, rows), "key", "copies")
    mixed_df = plan_mix(docs_df, {"big": 1, None: 9}).documents(docs_df)
    doc_counts = to_multiset(mixed_df, "doc_id", "text", "copies")
    assert mixed_df.columns == docs_df.columns
    assert sorted(doc_counts.values()) == [1] * 6 + [3, 3]
    assert (
        doc_counts[10, generate_text(10, 10), "mine"]
        == doc_counts[11, generate_text(11, 10), "mine"]
        == 3
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)], [(1, "one", None, None)]]
)
def test_empty_and_single_word_inputs_meet_targets(spark, rows):
    assert_meets_targets(
        plan_mix(table(spark, rows), (1, 2, 3)).usage().collect(), rows
    )
