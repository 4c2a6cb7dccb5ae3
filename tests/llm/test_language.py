import random
import zlib

import pytest
from pyspark.sql.functions import lit

from tallyward.llm import reports
from tallyward.llm.corpus import read_table
from tallyward.llm.language import fit_language_model
from tallyward.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    to_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)

LABELLED_DOCUMENTS = [
    (i, generate_text(i, lang=lang), lang, "a")
    for lang, count in zip(SYLLABLES, (60, 20, 3))
    for i in range(count)
]


def reference_phrase_count(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize("count", [0, 5, 300])
@pytest.mark.parametrize("size", [0, 1, 40, 2000])
def test_phrase_counts_match_greedy_longest_match_parsing(size, count):
    rng = random.Random(size + count)
    reference = bytes(rng.choices(b"aab\xc3", k=size))
    texts = [
        bytes(rng.choices(b"aaaabb\xc3z", k=rng.randrange(200))) for _ in range(count)
    ] + [reference, b""]
    phrase_counts = SuffixAutomaton.of(reference).count_phrases(texts)
    assert phrase_counts.tolist() == [
        reference_phrase_count(text, reference) for text in texts
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_tables):
    corpus_dir = str(sample_tables / "sf0.01")
    predictions = (
        reports.languages(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "documents"), "doc_id")
        .collect()
    )
    held_out_correct = [
        row["lang_pred"] == row["lang"] for row in predictions if row["held_out"]
    ]
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 < row["score"] <= 1 for row in predictions)
    assert sum(held_out_correct) / len(held_out_correct) >= 0.98


def test_edge_case_predictions_depend_only_on_full_text(spark):
    model = fit_language_model(
        table(
            spark,
            [*LABELLED_DOCUMENTS, *EDGE_CASE_DOCUMENTS, (5, "123", "digits", "a")],
        ),
        4096,
    )
    mislabelled_rows = [
        (1, generate_text(901, 300, "de") + generate_text(902, 900, "ru"), "de", "de"),
        (2, generate_text(903, 8, "de").upper(), "ru", "ru"),
        (3, "12 + 34 = 46 😀", "en", "en"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, [*EDGE_CASE_DOCUMENTS, *mislabelled_rows]),
        "score",
        "lang_pred",
        "fields",
    )
    predictions = model.predict(docs_df).drop("text").collect()
    by_id = {
        row["doc_id"]: (row["lang_pred"], row["score"] > 0.5) for row in predictions
    }

    assert (
        list(model.automata) == ["en", "de", "ru"]
        and max(a.size for a in model.automata.values()) == 4096
    )
    assert to_multiset(
        (row["doc_id"], row["fields"]) for row in predictions
    ) == to_multiset(docs_df, "doc_id", "fields")
    assert [by_id[doc_id] for doc_id in (1, 2, 1006, None)] == [
        (lang, True) for lang in ("ru", "de", "en", "en")
    ]
    assert [by_id[doc_id] for doc_id in (3, 1001, 1002, 1003)] == [("und", False)] * 4


def test_tie_break_prefers_language_with_more_training_text(spark):
    docs_df = table(
        spark,
        [(1, "same", "aa", None), (2, "same", "zz", None), (3, "same", "zz", None)],
    )
    assert to_multiset(
        fit_language_model(docs_df).predict(docs_df), "lang_pred", "score"
    ) == {("zz", 0.5): 3}


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = table(spark, LABELLED_DOCUMENTS[:2])
    untrained_model = fit_language_model(docs_df.withColumn("lang", lit(None)))
    assert to_multiset(untrained_model.predict(docs_df), "lang_pred", "score") == {
        ("und", 0.0): 2
    }
    assert fit_language_model(table(spark, [])).predict(table(spark, [])).isEmpty()


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(table(spark, LABELLED_DOCUMENTS), max_languages=2)
