"""URL filtering: apply explicit host and path rules first, then fall back to a weighted vocabulary."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
)

from tallyward.llm.batches import make_batch_udf
from tallyward.llm.corpus import ascii_lower, text_or_empty, with_struct_fields

ALLOW, BLOCK = "allow", "block"
VERDICT_COLUMNS = (
    "host",
    "path",
    "rule",
    "verdict",
    "strict_terms",
    "soft_terms",
    "soft_weight",
)

# Terms that almost always indicate pornography, malware or piracy sites.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirls",
    "sex cam",
    "keygen",
    "warez",
    "online casino",
)
# Terms that are common on spam sites but also appear elsewhere, weighted by how strongly they indicate spam.
SOFT_TERMS = {
    **dict.fromkeys(
        ("casino", "viagra", "cialis", "escort", "jackpot", "payday", "nude", "sex"),
        0.7,
    ),
    **dict.fromkeys(
        (
            "bet",
            "bets",
            "betting",
            "poker",
            "slots",
            "pills",
            "replica",
            "torrent",
            "crack",
        ),
        0.6,
    ),
    **dict.fromkeys(
        ("ads", "track", "adult", "dating", "loan", "loans", "pharmacy", "webcam"), 0.5
    ),
    **dict.fromkeys(("free", "cheap", "win", "bonus", "buy", "hot", "click"), 0.4),
}

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
_SEPARATORS = re.compile(r"[\W_]+")


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Rejects URLs with a `strict` term, or whose distinct `soft` terms reach `min_soft_terms` and `min_soft_weight`.

    A term matches only when no letter is adjacent to it, so `sex` does not match `essex`. URLs are percent-decoded
    and matched case-insensitively, and any punctuation matches the space in a multi-word term.
    """

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.soft, *self.strict):
            normalized = _normalize_text(term)
            automaton.add_word(normalized, (term, len(normalized), term in self.strict))
        automaton.make_automaton()
        return automaton

    def judge(self, url: str) -> tuple[list[str], list[str], float, bool]:
        """Return a URL's distinct strict and soft terms, the total soft weight, and whether it is rejected."""
        text = f" {_normalize_text(unquote(url))} "
        strict = set()
        soft = set()
        for end_index, (term, length, is_strict) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            if (
                not text[end_index - length].isalpha()
                and not text[end_index + 1].isalpha()
            ):
                (strict if is_strict else soft).add(term)
        weight = round(sum(self.soft[term] for term in soft), 9)
        is_rejected = bool(strict) or (
            len(soft) >= self.min_soft_terms and weight >= self.min_soft_weight
        )
        return sorted(strict), sorted(soft), weight, is_rejected


def _normalize_text(text: str) -> str:
    return _SEPARATORS.sub(" ", text.lower()).strip()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Add `VERDICT_COLUMNS` for each `url`. The `verdict` comes from the longest matching `rule`, else the vocabulary.

    The host runs from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased, and the path continues
    up to `?` or `#`. Both are empty if the url is null or has no `://`. Ties on rule length go to the longer host,
    then to `block`. A null or empty url matches no terms and is allowed. Rows are classified independently, so
    duplicates are preserved and empty input gives empty output. Existing columns named in `VERDICT_COLUMNS` are
    overwritten, and all others pass through.
    """
    broadcast_vocabulary = pages.sparkSession.sparkContext.broadcast(vocabulary)

    def url_terms(urls: list[str]) -> list[tuple]:
        return list(map(broadcast_vocabulary.value.judge, urls))

    url = text_or_empty("url")
    terms_schema = "strict_terms array<string>, soft_terms array<string>, soft_weight double, is_rejected boolean"
    terms = make_batch_udf(pages.sparkSession, url_terms, terms_schema)(url)
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    with_matches = parsed.withColumns(
        {"rule": _longest_matching_rule(rules), "verdict": terms}
    )
    vocabulary_verdict = when(col("verdict.is_rejected"), BLOCK).otherwise(ALLOW)
    flattened = with_struct_fields(
        with_matches, col("verdict"), ("strict_terms", "soft_terms", "soft_weight")
    )
    return flattened.withColumns(
        {
            "rule": col("rule.name"),
            "verdict": coalesce("rule.verdict", vocabulary_verdict),
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")

    def match_rule(rule: UrlRule) -> Column:
        host = ascii_lower(lit(rule.host))
        is_match = concat(lit("."), "host").endswith(concat(lit("."), host)) & col(
            "path"
        ).startswith(rule.path)
        name = concat(host, lit(rule.path))
        return when(
            is_match, struct(name.alias("name"), lit(rule.verdict).alias("verdict"))
        )

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    sorted_rules = sorted(rules, key=precedence, reverse=True)
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<name string, verdict string>"),
    )
