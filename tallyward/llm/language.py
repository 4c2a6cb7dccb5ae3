"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in each language's reference text. Encoding a phrase takes
log2(reference size) bits, so the phrase count times that cost estimates the cross entropy. The predicted language
is the one that needs the fewest bits.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_set,
    concat,
    desc,
    explode,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from tallyward.llm.batches import make_batch_udf
from tallyward.llm.corpus import text_or_empty, with_struct_fields
from tallyward.llm.suffix_automaton import SuffixAutomaton

UNDETERMINED = "und"
REFERENCE_BYTES = 1 << 16
MAX_LANGUAGES = 256
_PASSAGE_CHARACTERS = 256
# Sample more passages than a reference holds, because duplicates and passages without letters are dropped.
_OVERSAMPLING = 8
# Parsing is vectorized across texts, so larger batches are more efficient.
_SLICE_BYTES = 24 << 20
_LITERAL_BYTES = 256


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, in descending order of labelled text volume."""

    automata: Mapping[str, SuffixAutomaton]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its `score` from 0 to 1, based only on the letters in each full `text`.

        Ties go to the language with more labelled text. A text that is null or has no letters gets `und` with score 0,
        as does every text if the model has no languages. Rows are scored independently, so duplicates are kept and empty
        input gives empty output. Existing `lang_pred` and `score` columns are overwritten; all others pass through.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def cross_parse(texts: list[bytes]) -> list[tuple[str, float]]:
            return broadcast_model.value.judge(texts)

        predict_udf = make_batch_udf(
            docs.sparkSession,
            cross_parse,
            "lang_pred string, score double",
            _SLICE_BYTES,
        )
        return with_struct_fields(
            docs,
            predict_udf(_normalize_text(text_or_empty()).cast("binary")),
            ["lang_pred", "score"],
        )

    def judge(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return each normalized text's best language and its score, a softmax over negated, scaled phrase counts."""
        if not self.automata:
            return [(UNDETERMINED, 0.0)] * len(texts)
        bits_per_phrase = np.log2(
            [automaton.size + _LITERAL_BYTES for automaton in self.automata.values()]
        )
        phrase_counts = np.column_stack(
            [automaton.count_phrases(texts) for automaton in self.automata.values()]
        )
        costs = phrase_counts * (bits_per_phrase / bits_per_phrase.max())
        scores = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        languages = list(self.automata)
        predictions = zip(texts, costs.argmin(axis=1), scores.tolist(), strict=True)
        return [
            (languages[best], score) if text else (UNDETERMINED, 0.0)
            for text, best, score in predictions
        ]


def fit_language_model(
    labelled: DataFrame,
    reference_bytes: int = REFERENCE_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on (text, lang), ignoring rows where either is null or the text has no letters.

    Each language's reference holds at most `reference_bytes` of distinct passages, sampled across its texts by content
    hash. More than `max_languages` distinct labels raise a ValueError, so the model size is bounded for any corpus.
    """
    texts = labelled.select(col("lang").cast("string"), text_or_empty().alias("text"))
    texts = texts.filter(col("lang").isNotNull() & _has_letter(col("text")))
    passage_count = ceil(length("text") / _PASSAGE_CHARACTERS)
    passage_totals = texts.groupBy("lang").agg(F.sum(passage_count).alias("passages"))
    counts_by_lang = dict(
        passage_totals.orderBy(desc("passages"), "lang").take(max_languages + 1)
    )
    if len(counts_by_lang) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not counts_by_lang:
        return LanguageModel({})

    sample_size = _OVERSAMPLING * (1 + reference_bytes / _PASSAGE_CHARACTERS)
    sample_fractions = map_from_arrays(
        lit(list(counts_by_lang)),
        lit([sample_size / count for count in counts_by_lang.values()]),
    )
    indexed = texts.withColumn("content", xxhash64("text")).withColumn(
        "number", explode(sequence(lit(0), (passage_count - 1).cast("int")))
    )
    sampled = indexed.filter(
        xxhash64("content", "number") / 2.0**64 + 0.5 <= sample_fractions[col("lang")]
    )
    passage = col("text").substr(
        col("number") * _PASSAGE_CHARACTERS + 1, lit(_PASSAGE_CHARACTERS)
    )
    passages = sampled.select(
        "lang", trim(_normalize_text(passage)).alias("passage")
    ).filter("passage != ''")
    hash_ordered = sort_array(collect_set(struct(xxhash64("passage"), "passage")))[
        "passage"
    ]
    reference_text = concat(lit(" "), array_join(hash_ordered, " "), lit(" ")).cast(
        "binary"
    )
    references = dict(
        passages.groupBy("lang")
        .agg(reference_text.substr(1, reference_bytes))
        .collect()
    )
    return LanguageModel(
        {
            lang: SuffixAutomaton.of(references[lang])
            for lang in counts_by_lang
            if lang in references
        }
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_text(text: Column) -> Column:
    """Return the lowercased words, separated and padded by single spaces, or an empty string if there are no letters."""
    normalized = regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), r"[^\p{L}\p{M}]++", " "
    )
    return when(_has_letter(text), normalized).otherwise("")
