import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyward.llm.fingerprints import fingerprint_similarity, weighted_fingerprints
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)

PAIRS = [
    ("a", "a a"),
    ("a " * 3, "a " * 10),
    ("a " * 900, "a " * 1000),
    ("a b", "a " * 8 + "b"),
    ("a a a b c c", "a b b b b c c d"),
    ("a " * 30 + generate_text(1, 30), generate_text(1, 30)),
    (generate_text(1, 200), generate_text(1, 150) + " " + generate_text(2, 50)),
    ("Same words, same words.", "words WORDS same same"),
    ("nothing shared", "at all"),
]


def generalised_jaccard(left, right):
    left, right = (
        Counter(text.lower().replace(",", "").replace(".", "").split())
        for text in (left, right)
    )
    return (left & right).total() / (left | right).total()


def test_fingerprint_similarity_approximates_generalised_jaccard(spark):
    n_samples = 8192
    rows = [
        (pair_id, side, text)
        for pair_id, texts in enumerate(PAIRS)
        for side, text in enumerate(texts)
    ]
    fingerprints_df = weighted_fingerprints(
        table(spark, rows, "pair int, side int, text string"),
        ["pair", "side"],
        n_samples,
    )
    pairs_df = fingerprints_df.groupBy("pair").agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    for pair_id, estimate in pairs_df.select(
        "pair", fingerprint_similarity(col("one"), col("other"), n_samples)
    ).collect():
        exact = generalised_jaccard(*PAIRS[pair_id])
        assert estimate == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / n_samples) + 1e-3
        ), PAIRS[pair_id]


def test_edge_case_fingerprints_depend_only_on_text(spark, capsys):
    docs_df = add_conflicting_columns(
        table(spark, [*EDGE_CASE_DOCUMENTS, (1, generate_text(1010), None, None)]),
        "band",
        "terms",
        "fingerprint",
    )
    fingerprints_df = weighted_fingerprints(docs_df, ["doc_id", "band"])
    rows = fingerprints_df.collect()
    by_id = {row["doc_id"]: row["fingerprint"] for row in rows}

    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, "mine") for doc_id, _ in to_multiset(docs_df, "doc_id", "text")
    )
    assert {len(fingerprint) for fingerprint in by_id.values()} == {256}
    assert by_id[1001] == by_id[1002] == by_id[1003] != by_id[1004]
    assert by_id[1] == by_id[None]
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_produces_no_fingerprints(spark):
    assert weighted_fingerprints(table(spark, [])).isEmpty()
