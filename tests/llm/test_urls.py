"""Tests for URL classification. All URLs are synthetic."""

from urllib.parse import urlsplit

import pytest

from tallyward.llm import reports
from tallyward.llm.corpus import read_table
from tallyward.llm.urls import ALLOW, BLOCK, UrlRule, UrlVocabulary, classify_urls
from tests.llm.support import to_multiset, table, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
LONG_PATH = "/a" * 200_000 + "/xxx"
URL_CASES = [
    (
        "https://WWW.Example.com/en/x?y=/z#w",
        "www.example.com",
        "/en/x",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", BLOCK),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
    ("http://notexample.com/en/porn", "notexample.com", "/en/porn", "com/", ALLOW),
    ("http://example.com", "example.com", "", None, ALLOW),
    ("http://example.com?/en/", "example.com", "", None, ALLOW),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
    ("x://É.net/fr/#top", "É.net", "/fr/", "net/fr/", BLOCK),
    ("http://a.org/\n?to=http://b.net/es/", "a.org", "/\n", None, ALLOW),
    ("http://free-bets.example.org/", "free-bets.example.org", "/", None, BLOCK),
    (f"http://a.org{LONG_PATH}", "a.org", LONG_PATH, None, BLOCK),
    ("example.com/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


@pytest.mark.parametrize(
    ("url", "strict", "soft", "is_rejected"),
    [
        ("http://a.test/best-PORN24", ["porn"], [], True),
        ("http://a.test/%70orn", ["porn"], [], True),
        ("http://online_casino.test", ["online casino"], ["casino"], True),
        ("http://cheap-pills.test", [], ["cheap", "pills"], True),
        ("http://casino.test/casino/casino", [], ["casino"], False),
        ("http://a.test/free-hot-soup", [], ["free", "hot"], False),
        ("http://essex.test/alphabets/winter/pornéa", [], [], False),
    ],
)
def test_rejects_on_one_strict_term_or_multiple_high_weight_soft_terms(
    url, strict, soft, is_rejected
):
    strict_matches, soft_matches, _, verdict = UrlVocabulary().judge(url)
    assert (strict_matches, soft_matches, verdict) == (strict, soft, is_rejected)


def test_applies_longest_matching_rule_with_vocabulary_fallback(spark):
    pages = add_conflicting_columns(
        table(spark, [(None, row[0]) for row in URL_CASES], PAGES_SCHEMA),
        "host",
        "rule",
        "verdict",
        "fields",
    )
    classified_df = classify_urls(pages, reports.URL_RULES)
    assert to_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "fields"
    ) == to_multiset((*row, "mine") for row in URL_CASES)


def test_rule_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule(BLOCK, "org", "/ab"),
        UrlRule(ALLOW, "a.org"),
        UrlRule(ALLOW, "net"),
        UrlRule(BLOCK, "net"),
    ]
    classified_df = classify_urls(
        table(spark, [(1, "x://a.org/ab"), (2, "x://a.net/")], PAGES_SCHEMA), rules
    )
    assert to_multiset(classified_df, "rule", "verdict") == to_multiset(
        [("a.org/", ALLOW), ("net/", BLOCK)]
    )


def test_handles_empty_input_rules_and_vocabulary(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), reports.URL_RULES).isEmpty()
    classified_df = classify_urls(
        table(spark, [(1, "x://xxx")], PAGES_SCHEMA), vocabulary=UrlVocabulary((), {})
    )
    assert to_multiset(classified_df, "rule", "verdict") == to_multiset([(None, ALLOW)])


def test_report_matches_brute_force_on_sample_data(spark, sample_tables):
    def build_expected_row(page):
        _, host, path, _, _ = urlsplit(page["url"])
        matching_rules = [
            r
            for r in reports.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        if not matching_rules:
            return (
                page["page_id"],
                host,
                path,
                None,
                BLOCK if UrlVocabulary().judge(page["url"])[-1] else ALLOW,
            )
        rule = max(matching_rules, key=lambda rule: len(rule.host + rule.path))
        return page["page_id"], host, path, rule.host + rule.path, rule.verdict

    corpus_dir = str(sample_tables / "sf0.01")
    report = to_multiset(
        reports.url_verdicts(spark, corpus_dir),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert report == to_multiset(
        map(build_expected_row, read_table(spark, corpus_dir, "pages").collect())
    )
