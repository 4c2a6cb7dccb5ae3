import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyward.llm.corpus import read_table
from tallyward.llm.logistic import LogisticModel, sigmoid
from tallyward.llm.quality import (
    SCORE_COLUMNS,
    CoTrainingConfig,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
SINGLE_ROUND_CO_TRAINING = CoTrainingConfig(exchanges=1)


def make_spam_text(seed):
    # Synthetic, deliberately corrupted text.
    return " ".join(
        f"{word.upper()}!!!" for word in generate_text(seed, 12).split() * 10
    )


CORPUS = [
    (i, make_spam_text(i) if i % 4 == 0 else generate_text(i, 20 + 3 * i), "en", "a")
    for i in range(200)
]
SEED_LABELS = [(i, int(i % 4 != 0)) for i in range(60)]


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 2, (20_000, 2))
    model = LogisticModel.fit(
        features,
        (rng.random(20_000) < sigmoid(features @ [1, -0.5] - 2)).astype(float),
        0.1,
    )
    assert [*model.weights, model.bias] == pytest.approx([1, -0.5, -2], abs=0.1)


def test_few_labels_give_accurate_and_calibrated_scores_on_held_out_documents(
    spark, sample_tables
):
    docs, labels = (
        read_table(spark, str(sample_tables / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 3 = 0"))
    holdout_df = model.score(docs).join(labels.filter("doc_id % 3 != 0"), "doc_id")
    is_correct = ((col("score") >= 0.5) == (col("quality") == 1)).cast("int")
    accuracy, mean_score, positive_rate = holdout_df.agg(
        avg(is_correct), avg("score"), avg("quality")
    ).first()
    assert accuracy >= 0.97
    assert mean_score == pytest.approx(positive_rate, abs=0.04)
    assert min(model.pseudo_labels_taken.values()) > 200


def test_co_training_propagates_pseudo_labels_between_views(spark):
    def make_garbled_text(seed):
        # Synthetic, deliberately corrupted text.
        return generate_text(seed).translate(str.maketrans("eaio", "3410"))

    # The unlabelled garbled documents share only their source with the labelled negatives, which are uppercase instead.
    rows = [
        (
            (i, generate_text(i), "en", "news")
            if label
            else (i, generate_text(i).upper(), "en", "farm")
        )
        for i, label in SEED_LABELS
    ]
    docs = table(
        spark,
        [
            *rows,
            *((100 + i, make_garbled_text(100 + i), "en", "farm") for i in range(15)),
        ],
    )

    def get_content_score(num_rounds):
        model = fit_quality_model(
            docs,
            table(spark, SEED_LABELS, LABELS_SCHEMA),
            CoTrainingConfig(exchanges=num_rounds),
        )
        return model.score(
            table(spark, [(0, make_garbled_text(999), "en", "news")])
        ).first()["content_score"]

    assert get_content_score(1) < min(0.3, get_content_score(0) - 0.2)


def test_scoring_handles_edge_case_documents_and_labels(skewed_spark):
    labels = table(
        skewed_spark,
        [*SEED_LABELS, (None, 0), (61, None), (62, 0), (62, 1), (1, 1), (9999, 0)],
        LABELS_SCHEMA,
    )
    docs = add_conflicting_columns(
        table(skewed_spark, [*CORPUS, *EDGE_CASE_DOCUMENTS]),
        "views",
        "token",
        "target",
        "quality",
        "score",
    )
    scored_rows = score_quality(docs, labels, SINGLE_ROUND_CO_TRAINING).collect()
    rows_by_id = {row["doc_id"]: row for row in scored_rows}

    assert to_multiset((row["doc_id"],) for row in scored_rows) == to_multiset(
        docs, "doc_id"
    )
    assert [rows_by_id[i]["keep"] for i in range(200)] == [
        i % 4 != 0 for i in range(200)
    ]
    assert all(
        rows_by_id[doc_id][name] == 0
        for doc_id in (1001, 1002, 1003)
        for name in SCORE_COLUMNS
    )
    assert rows_by_id[None]["keep"] and rows_by_id[1006]["keep"]

    filtered_df = drop_low_quality(docs, labels, SINGLE_ROUND_CO_TRAINING)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df, "doc_id", "score") == to_multiset(
        (row["doc_id"], "mine") for row in scored_rows if row["keep"]
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 1), (3, 1)], [(0, 0), (4, 0), (1, 1)]]
)
def test_keeps_all_documents_when_a_class_has_too_few_labels(spark, labels):
    scored_df = score_quality(
        table(spark, CORPUS[:9]).drop("source"), table(spark, labels, LABELS_SCHEMA)
    )
    assert to_multiset(scored_df, "score", "keep") == {(0.5, True): 9}


def test_empty_input_returns_no_scores(spark):
    assert score_quality(
        table(spark, []), table(spark, SEED_LABELS, LABELS_SCHEMA)
    ).isEmpty()
