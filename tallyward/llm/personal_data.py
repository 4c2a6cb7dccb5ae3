"""Detect and redact personally identifiable information (PII) by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, digit pairs, URL schemes and keywords such as `IBAN`.
At each anchor a small parser expands to the item's boundaries and validates it, so plain prose costs only that pass.
"""

import re
import string
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import product
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from tallyward.llm.batches import make_batch_udf
from tallyward.llm.corpus import text_or_empty

# Structured kinds are detected by format alone; the others need an adjacent URL scheme or keyword.
STRUCTURED_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *STRUCTURED_PII_KINDS,
    "spelled_email",
    "local_phone",
    "login",
    "iban",
    "account",
    "ssn",
    "secret",
    "street",
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The span a parser consumed. That parser never rescans it, even if the item failed validation."""

    start: int
    end: int
    is_valid: bool


# Takes the lowercased text, the anchor's start and end, and the lowest offset it may read.
_Parser = Callable[[str, int, int, int], _ParseResult | None]
_Validator = Callable[[str], bool]

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_AND_PASSWORD = re.compile(r"[^\s/?#@:]++(?::[^\s/?#@]*+)?(?=@[a-z0-9\[])")
_STREET_PREFIX = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[a-z]?(?: (?!(?:the|a|of|on|in|to) )[^\W\d_]{2,20}){1,2}$"
)
_MAX_STREET_PREFIX_LENGTH = 48
# Text allowed between a keyword and its value, as in `account no.: 123`.
_KEYWORD_SEPARATOR = r"(?: (?:number|no|nr|id))?[\"']?[ .:=#]{1,4}[\"']?"


def _scan_backward(
    text: str, position: int, allowed_chars: frozenset[str], floor: int
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _extract_digits(item: str) -> list[int]:
    return [int(char) for char in item if char in _DIGITS]


def _is_card_number(item: str) -> bool:
    digits = _extract_digits(item)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_ip_address(item: str) -> bool:
    return all(
        len(value := octet.lstrip("0")) <= 3 and int(value or 0) <= 255
        for octet in item.split(".")
    )


def _is_iban(item: str) -> bool:
    compact = item.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: float = float("inf")
) -> _Validator:
    return lambda item: min_digits <= len(_extract_digits(item)) <= max_digits


def _parse_email(
    domain: re.Pattern, text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    email_start = _scan_backward(text, start, _EMAIL_LOCAL_PART_CHARS, floor)
    domain_match = domain.match(text, end) if email_start < start else None
    return domain_match and _ParseResult(email_start, domain_match.end(), True)


def _parse_number(
    form: re.Pattern, check: _Validator, text: str, start: int, _: int, floor: int
) -> _ParseResult | None:
    number_start = (
        _scan_backward(text, start, _DIGITS, floor) if text[start] in _DIGITS else start
    )
    match = form.match(text, number_start)
    return match and _ParseResult(*match.span(), check(match[0]))


def _parse_login(text: str, _: int, end: int, __: int) -> _ParseResult | None:
    match = _USER_AND_PASSWORD.match(text, end)
    return match and _ParseResult(*match.span(), True)


def _parse_street(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    prefix_match = _STREET_PREFIX.search(
        text, max(floor, start - _MAX_STREET_PREFIX_LENGTH), start
    )
    return prefix_match and _ParseResult(
        prefix_match.start(), end, not text[end : end + 1].isalnum()
    )


def _make_keyword_parser(
    value_pattern: str, check: _Validator, between: str = _KEYWORD_SEPARATOR
) -> _Parser:
    """Build a parser for the value that follows a keyword."""
    pattern = re.compile(f"{between}({value_pattern})(?![a-z0-9])")

    def parse(text: str, start: int, end: int, _: int) -> _ParseResult | None:
        match = None if text[start - 1 : start].isalnum() else pattern.match(text, end)
        return match and _ParseResult(*match.span(1), check(match[1]))

    return parse


def _digit_pairs(*separators: str) -> list[str]:
    return ["".join(pair) for pair in product(string.digits, separators, string.digits)]


_RULES: dict[str, tuple[list[str], _Parser]] = {
    "email": (["@"], partial(_parse_email, _DOMAIN)),
    "ip": (_digit_pairs("."), partial(_parse_number, _DOTTED_QUAD, _is_ip_address)),
    "card": (
        _digit_pairs("", " ", "-"),
        partial(_parse_number, _GROUPED_DIGITS, _is_card_number),
    ),
    "phone": (
        [f"+{digit}" for digit in string.digits],
        partial(
            _parse_number, _INTERNATIONAL_NUMBER, _make_digit_count_validator(10, 15)
        ),
    ),
    "spelled_email": (
        ["[at]", " [at]", "(at)", " (at)"],
        partial(_parse_email, _SPELLED_DOMAIN),
    ),
    "local_phone": (
        ["tel", "telephone", "phone", "mobile", "fax", "sms"],
        _make_keyword_parser(
            r"\(?[0-9][ ()./0-9-]{5,20}[0-9]", _make_digit_count_validator(7, 15)
        ),
    ),
    "login": (["://"], _parse_login),
    "iban": (
        ["iban"],
        _make_keyword_parser(
            r"[a-z]{2}[0-9]{2}(?:[a-z0-9]{11,30}| [a-z0-9]{4}(?: [a-z]?[0-9][a-z0-9]{0,3}){2,7})",
            _is_iban,
        ),
    ),
    "account": (
        ["account", "acct", "passport", "policy", "mrn"],
        _make_keyword_parser(
            r"[a-z0-9][a-z0-9-]{4,22}[0-9]", _make_digit_count_validator(6)
        ),
    ),
    "ssn": (
        ["ssn", "social security"],
        _make_keyword_parser(
            r"(?!000|666|9)[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
            _make_digit_count_validator(9),
        ),
    ),
    "secret": (
        [
            "password",
            "passwd",
            "secret",
            "token",
            "apikey",
            "api_key",
            "api-key",
            "access_key",
            "secret_key",
        ],
        _make_keyword_parser(
            r"[a-z0-9_+/-]{8,}+=*",
            _make_digit_count_validator(1),
            between=r"[\"']? ?[:=] ?[\"']?",
        ),
    ),
    "street": (
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
        _parse_street,
    ),
}


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, parser) in _RULES.items():
        for anchor in anchors:
            automaton.add_word(anchor, (kind, len(anchor), parser))
    automaton.make_automaton()
    return automaton


def spans_in(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted by start and then `PII_KINDS` order. Only different kinds can overlap."""
    # Lowercase ASCII letters only, to preserve character offsets.
    lowered = text.encode().lower().decode()
    spans = []
    consumed_until = dict.fromkeys(PII_KINDS, 0)
    for last_index, (kind, length, parse) in _build_anchor_automaton().iter(lowered):
        start = last_index + 1 - length
        floor = consumed_until[kind]
        if start >= floor and (result := parse(lowered, start, last_index + 1, floor)):
            consumed_until[kind] = result.end
            if result.is_valid:
                spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def _iter_redacted_segments(text: str) -> Iterator[str]:
    position = 0
    for span in spans_in(text):
        if span.start >= position:
            yield f"{text[position : span.start]}[{span.kind.upper()}]"
        position = max(position, span.end)
    yield text[position:]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the PII `spans` in each full `text` as (kind, start, end), with code point offsets and an exclusive end.

    For each kind, the leftmost item is matched greedily and discarded entirely if it fails validation: octets up to
    255 for an IP address, 14 to 19 digits and the Luhn checksum for a card, 10 to 15 digits for a phone number.

    A null or empty text has no spans. Rows are processed independently, so duplicates are kept and empty input gives
    empty output. An existing `spans` column is overwritten; all others pass through, including nulls.
    """

    def detect_batch(texts: list[str]) -> list[list[Span]]:
        return list(map(spans_in, texts))

    detect_udf = make_batch_udf(
        docs.sparkSession,
        detect_batch,
        "array<struct<kind string, start long, end long>>",
    )
    return docs.withColumn("spans", detect_udf(text_or_empty()))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace `find_personal_data` spans with tags like `[EMAIL]`. Overlapping spans share one tag; null stays null."""

    def redact_batch(texts: list[str]) -> list[str]:
        return ["".join(_iter_redacted_segments(text)) for text in texts]

    redact_udf = make_batch_udf(docs.sparkSession, redact_batch, "string")
    return docs.withColumn("text", when(isnotnull("text"), redact_udf(text_or_empty())))
