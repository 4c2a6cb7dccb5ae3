import pytest

import corpus_pipeline
from tallyward.llm.token_shards import TokenShards
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.llm.test_quality import make_spam_text

QUESTION = generate_text(900, 30)
CLEAN_DOCUMENTS = [(i, generate_text(i, 300), "en", "ab"[i % 2]) for i in range(60)]
INJECTED_DOCUMENTS = [
    *((100 + i, make_spam_text(i), "en", "ab"[i % 2]) for i in range(20)),
    (200, generate_text(2, 300), "en", "b"),
    (201, generate_text(3, 300).replace(" ", "  ", 3), "en", "b"),
    (202, f"{generate_text(202, 270)} {QUESTION}", "en", "b"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [*((i, 1) for i in range(30)), *((100 + i, 0) for i in range(10))]
    table(spark, [*CLEAN_DOCUMENTS, *INJECTED_DOCUMENTS]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, [(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_drops_injected_documents_and_mixes_clean_documents_into_shards(
    spark, corpus, root
):
    doc_counts = to_multiset(corpus_pipeline.run(spark, corpus, str(root)), "doc_id")
    assert {doc_id for (doc_id,) in doc_counts} <= set(range(60))
    # The two sources are the same size and have mixing weights of 1 and 2.
    assert [
        sum(
            count
            for (doc_id,), count in doc_counts.items()
            if doc_id % 2 == source_index
        )
        for source_index in (0, 1)
    ] == [20, 40]
    assert all(doc_counts[doc_id,] in (1, 2) for doc_id in range(1, 60, 2))
    assert (
        to_multiset(TokenShards(spark, str(root)).documents(), "doc_id") == doc_counts
    )


@pytest.mark.parametrize(
    ("name", "wordless_kept", "repeats_kept"),
    [
        ("quality", 0, 2),
        ("near_duplicates", 1, 1),
        ("decontamination", 3, 2),
        ("mixing", 0, 6),
        ("tokens", 3, 2),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus, name, wordless_kept, repeats_kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = add_conflicting_columns(
        table(spark, EDGE_CASE_DOCUMENTS),
        "score",
        "key",
        "contaminated",
        "size",
        "start",
    )
    result_df = stage(spark, docs_df, corpus)
    doc_counts = to_multiset(result_df, "doc_id")

    assert result_df.columns == (
        ["doc_id", "start", "n_tokens", "ids_crc32"]
        if name == "tokens"
        else docs_df.columns
    )
    assert (
        doc_counts[1001,] + doc_counts[1002,] + doc_counts[1003,],
        doc_counts[1007,],
    ) == (wordless_kept, repeats_kept)
    assert stage(spark, table(spark, []), corpus).isEmpty()
