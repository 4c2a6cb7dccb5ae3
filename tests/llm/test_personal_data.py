"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import reports
from tallyward.llm.corpus import read_table
from tallyward.llm.personal_data import (
    STRUCTURED_PII_KINDS,
    find_personal_data,
    redact_personal_data,
    spans_in,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[digit] if index % 2 else digit
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..  -+()_0019aZé٣İ😀\n",
    "255",
    "256",
    "1.2.",
    "a.b",
    "+1 ",
    "00000",
    "4111 1111 1111 1111",
    "x@y.z",
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_anchor_expansion_matches_regex_scan(text):
    assert [
        span for span in spans_in(text) if span.kind in STRUCTURED_PII_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "kind", "item"),
    [
        (
            "write to jo.doe [at] example [dot] org today",
            "spelled_email",
            "jo.doe [at] example [dot] org",
        ),
        ("Tel: (030) 555-0100.", "local_phone", "(030) 555-0100"),
        ("ftp://jo:hunter2@localhost/x", "login", "jo:hunter2"),
        (
            "IBAN DE89 3704 0044 0532 0130 00 with thanks",
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("iban: GB82WEST12345698765432.", "iban", "GB82WEST12345698765432"),
        ("😀 Account no.: 12-345678", "account", "12-345678"),
        ("SSN 123-45-6789", "ssn", "123-45-6789"),
        ('api_key = "0a1b2c3d4e5f"', "secret", "0a1b2c3d4e5f"),
        ("lives at 12b Old Mill Road, Ely", "street", "12b Old Mill Road"),
    ],
)
def test_detects_additional_pii_from_context_cues(text, kind, item):
    assert [(span.kind, text[span.start : span.end]) for span in spans_in(text)] == [
        (kind, item)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "IBAN DE00 3704 0044 0532 0130 00",
        "the hotel 1234567 took it into account 2024",
        "a token of thanks, see https://example.org/@jo",
        "3 of the road, 4 broad streets",
        "version 1.2.3.456.7",
        pytest.param("1" * 300_000, id="digits"),
        pytest.param("a@" * 100_000, id="at-signs"),
        pytest.param("9" * 5000 + ".1.1.1", id="long part"),
    ],
)
def test_no_false_positives_on_lookalikes_or_long_repetitive_text(text):
    assert spans_in(text) == []


def test_edge_cases_are_fully_scanned_and_redacted(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(1, f"{long_text} jo@10.0.0.1 or +1 (555) 555-0100.", None, None)] * 2,
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "spans")
    detected_kinds = to_multiset(
        (row["doc_id"], *(span["kind"] for span in row["spans"]))
        for row in find_personal_data(docs_df).collect()
    )
    assert detected_kinds == to_multiset(
        [*(row[:1] for row in EDGE_CASE_DOCUMENTS), *[(1, "email", "ip", "phone")] * 2]
    )
    redacted_rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(1, f"{long_text} [EMAIL] or [PHONE].", None, None)] * 2,
    ]
    assert to_multiset(redact_personal_data(docs_df)) == to_multiset(
        (*row, "mine") for row in redacted_rows
    )
    assert find_personal_data(table(spark, [])).isEmpty()


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs_df = spark.sql("SELECT string(X'FF') || ' jo@example.org' AS text")
    assert find_personal_data(docs_df).select("spans").first()[0] == [("email", 2, 16)]


def test_report_matches_regex_scan_on_sample_data(spark, sample_tables):
    def build_expected_row(row):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return row["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest()

    corpus_dir = str(sample_tables / "sf0.01")
    report_df = reports.personal_data(spark, corpus_dir).drop("spans")
    assert to_multiset(report_df) == to_multiset(
        map(build_expected_row, read_table(spark, corpus_dir, "documents").collect())
    )
