"""Test the generic operators against brute-force results on skewed data (one key has a third or more of the rows)."""

import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyward.operators import merge
from tallyward.operators.as_of import as_of_join
from tallyward.operators.baskets import mine_association_rules
from tallyward.operators.dedup import first_per_key
from tallyward.operators.ordered import exact_median, add_window_columns
from tallyward.operators.similar_text import generate_signatures
from tallyward.operators.skew import (
    skew_join,
    ensure_skew_profile,
    profile_skew_by_share,
)
from tallyward.storage.workspace import materialize
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import create_df

_random = Random(3)
SKEWED_ROWS = [
    (_random.choice(["hot", None, f"k{i % 90}"]), i, _random.randrange(40))
    for i in range(600)
]
SKEWED_SCHEMA = "key string, position int, value long"


def test_detects_hot_keys_only_above_threshold(spark, skewed_spark):
    assert (
        len(
            ensure_skew_profile(
                create_df(skewed_spark, SKEWED_SCHEMA, SKEWED_ROWS), ["key"]
            ).pieces
        )
        == 2
    )
    assert (
        ensure_skew_profile(
            create_df(spark, SKEWED_SCHEMA, SKEWED_ROWS), ["key"]
        ).pieces
        == {}
    )


def test_detects_hot_keys_by_row_share(spark):
    assert (
        len(
            profile_skew_by_share(
                create_df(spark, SKEWED_SCHEMA, SKEWED_ROWS), ["key"], len(SKEWED_ROWS)
            ).pieces
        )
        == 2
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_matches_regular_join(skewed_spark, how):
    df = create_df(skewed_spark, SKEWED_SCHEMA, SKEWED_ROWS)
    lookup_df = create_df(
        skewed_spark,
        "key string, name string",
        [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d")],
    )
    assert collect_sorted_rows(
        skew_join(df, lookup_df, ["key"], ["position"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed_spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    skew_profile = ensure_skew_profile(
        create_df(skewed_spark, SKEWED_SCHEMA, SKEWED_ROWS), ["key"]
    )
    lookup_df = (
        create_df(session, "key string, name string", [("hot", "a")])
        .repartition(2)
        .hint("merge")
    )
    joined_df = skew_join(
        create_df(session, SKEWED_SCHEMA, SKEWED_ROWS).repartition(2),
        lookup_df,
        skew_profile,
        ["position"],
    )
    partition_counts = Counter(
        partition_id
        for name, partition_id in joined_df.select(
            "name", spark_partition_id()
        ).collect()
        if name
    )
    assert max(partition_counts.values()) < sum(partition_counts.values()) / 3


def test_first_per_key_reduces_before_shuffle(spark, capsys):
    first_per_key(
        spark.range(100).withColumn("key", col("id") % 3), ["key"], "id"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("session", ["spark", "skewed_spark"])
def test_add_window_columns(request, session):
    values_by_key, expected = defaultdict(list), []
    for key, position, value in SKEWED_ROWS:
        previous = values_by_key[key][-1] if values_by_key[key] else None
        values_by_key[key].append(value)
        expected.append((key, position, value, sum(values_by_key[key]), previous))
    expected = [
        (*row, sum(values_by_key[row[0]]), values_by_key[row[0]][0]) for row in expected
    ]

    df = create_df(request.getfixturevalue(session), SKEWED_SCHEMA, SKEWED_ROWS[::-1])
    value = col("value")
    window_columns = {
        "running": {"sum": value},
        "previous": {"before": value},
        "totals": {"total": value},
    }
    assert_same_rows(
        collect_sorted_rows(
            add_window_columns(
                df, ["key"], ["position"], **window_columns, firsts={"first": value}
            )
        ),
        expected,
    )


@pytest.mark.parametrize("session", ["spark", "skewed_spark"])
def test_exact_median(request, session):
    df = create_df(
        request.getfixturevalue(session),
        SKEWED_SCHEMA,
        [*SKEWED_ROWS, ("hot", 0, None), ("unvalued", 0, None)],
    )
    expected = {
        key: statistics.median(
            value for row_key, _, value in SKEWED_ROWS if row_key == key
        )
        for key, _, _ in SKEWED_ROWS
    }
    assert dict(collect_sorted_rows(exact_median(df, ["key"], "value"))) == expected


def test_as_of_join_returns_latest_state_even_if_null(spark):
    df = create_df(
        spark, "key string, day int", [("a", 0), ("a", 1), ("a", 4), ("a", 5), ("b", 9)]
    )
    states_df = create_df(
        spark,
        "key string, since int, state string",
        [("a", 1, "first"), ("a", 5, None), ("a", 6, "last")],
    )
    joined_rows = collect_sorted_rows(
        as_of_join(df, states_df, ["key"], "day", "since")
    )
    assert [state for _, _, state in joined_rows] == [
        None,
        "first",
        "first",
        None,
        None,
    ]


def test_upsert_overwrites_with_nulls_and_never_matches_null_keys(spark):
    schema = "key string, value int, created int"
    target_df = create_df(
        spark, schema, [("kept", 1, 1), ("changed", 1, 1), (None, 1, 1)]
    )
    batch_df = create_df(
        spark, schema, [("changed", None, 2), ("new", 2, 2), (None, 2, 2)]
    )
    assert_same_rows(
        collect_sorted_rows(
            merge.upsert(target_df, batch_df, ["key"], merge.preserve_column("created"))
        ),
        [
            ("kept", 1, 1),
            ("changed", None, 1),
            ("new", 2, 2),
            (None, 1, 1),
            (None, 2, 2),
        ],
    )


@pytest.mark.parametrize("segments", [3, 7])
def test_signatures_match_all_pairs_within_edit_distance_two(spark, segments):
    rng, texts = Random(segments), {
        "".join(chars) for length in range(4) for chars in product("a😀", repeat=length)
    }
    for original in ["abcde", "abcdefghi", "abcdefghijklmnopq"] * 70:
        chars = list(original)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        texts |= {original, "".join(chars)}
    df = create_df(spark, "text string", [(text,) for text in texts])

    shorter_df, longer_df = (
        generate_signatures(df, "text", [], segments, as_longer)
        for as_longer in (False, True)
    )
    candidate_pairs = set(
        collect_sorted_rows(
            shorter_df.join(longer_df.withColumnRenamed("text", "other"), "signature"),
            "text",
            "other",
        )
    )
    assert {
        (a, b)
        for a in texts
        for b in texts
        if 0 <= len(b) - len(a) <= 2 and edit_distance(a, b) <= 2
    } <= candidate_pairs


def test_association_rules_with_identical_large_baskets(skewed_spark):
    rng = Random(5)
    baskets = [{0, *rng.sample(range(12), rng.randint(0, 4))} for _ in range(80)] + [
        set(range(5, 35))
    ] * 5
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    expected = []
    for itemset, count in support_counts.items():
        for consequent in itemset if len(itemset) > 1 and count >= 5 else ():
            antecedent = [item for item in itemset if item != consequent]
            if (confidence := count / support_counts[tuple(antecedent)]) >= 0.25:
                lift = confidence * len(baskets) / support_counts[(consequent,)]
                expected.append((antecedent, consequent, count, confidence, lift))

    line_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in [*basket, *basket]
    ]
    rules_df = mine_association_rules(
        create_df(skewed_spark, "basket int, code int", line_items),
        ["basket"],
        "code",
        Fraction(1, 17),
    )
    assert_same_rows(collect_sorted_rows(rules_df), expected)


OBSERVATIONS_SCHEMA = "id string, _row_hash string, effective_from int"


def test_scd2_deduplicates_observations_with_single_shuffle(spark, capsys):
    observations_df = create_df(
        spark,
        OBSERVATIONS_SCHEMA,
        [("a", "x", 1), ("a", "x", 2), ("a", "y", 3), (None, "x", 1)] * 2,
    )
    history_df = merge.build_scd2_versions(
        create_df(spark, OBSERVATIONS_SCHEMA, []), materialize(observations_df), ["id"]
    )

    history_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        collect_sorted_rows(history_df),
        [
            ("a", "x", 1, 3, False),
            ("a", "y", 3, None, True),
            (None, "x", 1, None, True),
        ],
    )


def test_scd2_deduplicates_hot_keys_before_sorting(skewed_spark, capsys):
    observations_df = create_df(
        skewed_spark,
        OBSERVATIONS_SCHEMA,
        [(None, "x", 1)] * 90 + [(None, "y", 2), ("b", "x", 1), ("b", "x", 1)],
    )
    history_df = merge.build_scd2_versions(
        create_df(skewed_spark, OBSERVATIONS_SCHEMA, []),
        materialize(observations_df),
        ["id"],
    )

    history_df.explain()
    assert "HashAggregate" in capsys.readouterr().out
    expected = [
        (None, "x", 1, 2, False),
        (None, "y", 2, None, True),
        ("b", "x", 1, None, True),
    ]
    assert_same_rows(collect_sorted_rows(history_df), expected)
