"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import re
from hashlib import sha256

import pytest

from tallyward.llm import reports
from tallyward.llm.corpus import read_table
from tallyward.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(50, 30, "de")
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[5:20])),
    (9, "Zebra É crossing"),
    (9, "Zebra É crossing"),
    (None, "quokka"),
    (4, None),
    (5, "?!"),
]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (1, f"{generate_text(1, 5000)} {QUESTION.replace(' ', ' -- ')}", "en", "a"),
    (2, " ".join(QUESTION.split()[:12]), "en", "a"),
    (3, " ".join(QUESTION.split()[:13]), "en", "a"),
    (4, "😀, ZEBRA_É\ncrossing! zebra é crossing; zebra É crossings", "en", "a"),
    *[(5, "quokka" + " x" * 19, "en", "a")] * 2,
    (6, "quokka" + " x" * 20, "en", "a"),
]


def reference_tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
        )
    )


def reference_findings(rows, benchmark_items):
    ngram_index = {}
    for item_id, text in benchmark_items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), tuple(sorted(matched_ids)), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("automaton_windows", [1000, 8])
def test_edge_cases_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_windows
):
    docs_df = add_conflicting_columns(
        table(spark, ROWS), "n_words", "spans", "digest", "earlier"
    )
    benchmark_df = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    rule = ContaminationRule(automaton_windows=automaton_windows)
    actual = find_contamination(docs_df, benchmark_df, rule).collect()
    expected = list(reference_findings(ROWS, BENCHMARK_ITEMS))

    assert to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in actual
    ) == to_multiset(expected)
    matched_texts = {
        row["doc_id"]: [row["text"][start:end] for start, end in row["spans"]]
        for row in actual
    }
    assert matched_texts[1] == [
        QUESTION.replace(" ", " -- ").rstrip(".")
    ] and matched_texts[4] == ["ZEBRA_É\ncrossing"]
    assert {row["doc_id"] for row in actual if row["contaminated"]} == {3, 4, 5}

    clean_rows = [
        (*row, *["mine"] * 4)
        for row, findings in zip(ROWS, expected, strict=True)
        if not findings[-1]
    ]
    assert to_multiset(drop_contaminated(docs_df, benchmark_df, rule)) == to_multiset(
        clean_rows
    )


def test_question_and_answer_fields_are_matched_separately(spark):
    benchmark_df = table(
        spark,
        [("q", "Who ran?", "The quokka.")],
        "item_id string, question string, answer string",
    )
    docs_df = table(spark, [(1, "I saw the quokka", None, None)])
    actual = find_contamination(
        docs_df, benchmark_df, fields=["question", "answer"]
    ).first()
    assert (actual["n_hit"], actual["item_ids"]) == (2, ["q"])


def test_empty_inputs_produce_no_matches(spark):
    assert drop_contaminated(
        table(spark, ROWS), table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(ROWS)
    assert find_contamination(
        table(spark, []), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, sample_tables):
    corpus_dir = str(sample_tables / "sf0.01")
    findings = reference_findings(
        *(
            read_table(spark, corpus_dir, name).collect()
            for name in ("documents", "benchmark")
        )
    )
    expected = [
        (*fields, len(ids), sha256(",".join(ids).encode()).hexdigest(), contaminated)
        for *fields, ids, contaminated in findings
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(reports.contamination(spark, corpus_dir)) == to_multiset(
        expected
    )
