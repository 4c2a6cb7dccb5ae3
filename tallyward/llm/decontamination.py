"""Detection of benchmark questions and answers in training text, using an Aho-Corasick automaton over their n-grams.

Text is normalized to words: A to Z are lowercased, and every non-alphanumeric ASCII character is a delimiter.
Each word is hashed to a single symbol, which makes the automaton six times smaller than a character-level one.
Every candidate match is verified against the actual words, so results are exact.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, lit, sha2

from tallyward.llm.batches import make_batch_udf
from tallyward.llm.corpus import text_or_empty, unused_column_name, with_struct_fields
from tallyward.operators.skew import skew_join
from tallyward.storage.workspace import materialize

CONTAMINATION_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_ALPHABET_SIZE = 64
_HITS_SCHEMA = "array<struct<first long, stop long, item_ids array<string>>>"
_CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start long, end long>>, contaminated boolean"


@dataclass(frozen=True)
class ContaminationRule:
    """N-gram matching settings. An n-gram is `window_words` consecutive words of an item, or a whole shorter item.

    A document is contaminated if matching n-grams cover at least one in `one_word_in` of its words.
    An automaton holds up to `automaton_windows` n-grams and uses about 700 bytes per n-gram on each worker.
    Larger benchmarks are split across several automata, each of which costs another scan of the documents.
    """

    window_words: int = 13
    one_word_in: int = 20
    automaton_windows: int = 250_000


def _words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def _hash_to_symbols(words: Sequence[bytes]) -> str:
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    return (hashes % _ALPHABET_SIZE + ord("0")).astype(np.uint8).tobytes().decode()


class _Matcher:
    """Aho-Corasick matcher built from a mapping of space-joined n-grams to the IDs of the items containing them."""

    def __init__(self, items_by_ngram: dict[bytes, Iterable[str]]):
        self._items_of = {
            ngram: tuple(item_ids) for ngram, item_ids in items_by_ngram.items()
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for ngram in items_by_ngram:
            self._automaton.add_word(_hash_to_symbols(ngram.split()))
        self._automaton.make_automaton()

    def occurrences(self, words: Sequence[bytes]) -> Iterator[dict]:
        for last, length in (
            self._automaton.iter(_hash_to_symbols(words)) if self._items_of else ()
        ):
            if item_ids := self._items_of.get(
                b" ".join(words[last + 1 - length : last + 1])
            ):
                yield {
                    "first": last + 1 - length,
                    "stop": last + 1,
                    "item_ids": item_ids,
                }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    fields: Sequence[str] = ("text",),
) -> DataFrame:
    """Match each full `text` against the benchmark `fields` (e.g. question, answer) and add `CONTAMINATION_COLUMNS`.

    `item_ids` lists the items with an n-gram in the text, sorted as strings. `spans` are the ranges of matched words,
    as end-exclusive code point offsets into the original text.

    Null text is treated as empty in both inputs. Benchmark rows with the same item_id form one item, and a null item_id
    becomes an empty string. An empty benchmark matches nothing. Rows are evaluated independently, so duplicates are
    preserved and empty input gives empty output. Other columns pass through, but `CONTAMINATION_COLUMNS` are overwritten.
    """
    scanned, contamination, temp_cols = _scan(docs, benchmark, rule, fields)
    return with_struct_fields(scanned, contamination, CONTAMINATION_COLUMNS).drop(
        *temp_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    fields: Sequence[str] = ("text",),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag as contaminated, leaving all columns unchanged."""
    scanned, contamination, temp_cols = _scan(docs, benchmark, rule, fields)
    return scanned.filter(~contamination["contaminated"]).drop(*temp_cols)


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    fields: Sequence[str],
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents with temporary columns, the contamination struct column, and the temporary column names."""
    spark = docs.sparkSession
    text = text_or_empty().cast("binary")
    digest_col = unused_column_name(docs, "digest")
    prior_hits_col = unused_column_name(docs, "earlier")
    matchers = _build_matchers(benchmark, rule, fields)
    matcher, partial_hits = next(matchers), []
    for next_matcher in matchers:
        hits = docs.select(
            sha2(text, 256).alias(digest_col),
            explode(_find_hits(spark, matcher, text)).alias("hit"),
        )
        partial_hits.append(materialize(hits))
        matcher = next_matcher
    if partial_hits:
        hits_by_digest = (
            reduce(DataFrame.union, partial_hits)
            .groupBy(digest_col)
            .agg(collect_set("hit").alias(prior_hits_col))
        )
        scanned = skew_join(
            docs.withColumn(digest_col, sha2(text, 256)),
            hits_by_digest,
            [digest_col],
            spread_by=["doc_id"],
        )
    else:
        scanned = docs.withColumn(prior_hits_col, lit(None).cast(_HITS_SCHEMA))
    matcher_broadcast = spark.sparkContext.broadcast(matcher)

    def benchmark_findings(
        texts: list[bytes], prior_hits: list[list[dict] | None]
    ) -> list[tuple]:
        return [
            _compute_contamination(text, matcher_broadcast.value, hits or [], rule)
            for text, hits in zip(texts, prior_hits, strict=True)
        ]

    return (
        scanned,
        make_batch_udf(spark, benchmark_findings, _CONTAMINATION_SCHEMA)(
            text, prior_hits_col
        ),
        [digest_col, prior_hits_col],
    )


def _build_matchers(
    benchmark: DataFrame, rule: ContaminationRule, fields: Sequence[str]
) -> Iterator[_Matcher]:
    """Yield one or more matchers within the rule's size limit. Items are streamed to bound driver memory."""
    items = benchmark.select(
        text_or_empty("item_id"),
        *(text_or_empty(field).cast("binary") for field in fields),
    )
    items_by_ngram = defaultdict(set)
    for item_id, *texts in items.toLocalIterator():
        for words in filter(None, map(_words, texts)):
            for start in range(max(len(words) - rule.window_words, 0) + 1):
                if len(items_by_ngram) >= rule.automaton_windows:
                    yield _Matcher(items_by_ngram)
                    items_by_ngram.clear()
                items_by_ngram[b" ".join(words[start : start + rule.window_words])].add(
                    item_id
                )
    yield _Matcher(items_by_ngram)


def _find_hits(spark: SparkSession, matcher: _Matcher, text: Column) -> Column:
    matcher_broadcast = spark.sparkContext.broadcast(matcher)

    def benchmark_hits(texts: list[bytes]) -> list[list[dict]]:
        return [
            _merge_hits(matcher_broadcast.value.occurrences(_words(text)))
            for text in texts
        ]

    return make_batch_udf(spark, benchmark_hits, _HITS_SCHEMA)(text)


def _merge_hits(hits: Iterable[dict]) -> list[dict]:
    """Merge overlapping or adjacent word ranges."""
    merged = []
    for hit in sorted(hits, key=lambda hit: hit["first"]):
        if not merged or hit["first"] > merged[-1]["stop"]:
            merged.append({**hit, "item_ids": set()})
        merged[-1]["stop"] = max(merged[-1]["stop"], hit["stop"])
        merged[-1]["item_ids"].update(hit["item_ids"])
    return merged


def _compute_contamination(
    text: bytes, matcher: _Matcher, prior_hits: Iterable[dict], rule: ContaminationRule
) -> tuple:
    words = _words(text)
    hits = _merge_hits(chain(prior_hits, matcher.occurrences(words)))
    if not hits:
        return len(words), 0, [], [], False
    word_spans = [word.span() for word in _WORD.finditer(text.decode())]
    spans = [
        (word_spans[hit["first"]][0], word_spans[hit["stop"] - 1][1]) for hit in hits
    ]
    matched_word_count = sum(hit["stop"] - hit["first"] for hit in hits)
    item_ids = sorted(set().union(*(hit["item_ids"] for hit in hits)))
    return (
        len(words),
        matched_word_count,
        item_ids,
        spans,
        rule.one_word_in * matched_word_count >= len(words),
    )
