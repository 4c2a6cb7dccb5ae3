"""Feature extraction for the two separate views that the quality classifiers are trained on.

The content view has character and word features of the text. The metadata view uses only what a
crawler records about a page: its source, language, size, line layout and compressed size.
"""

import math
import string
import zlib
from collections import Counter
from collections.abc import Sequence
from itertools import islice
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from tallyward.llm.batches import make_batch_udf
from tallyward.llm.corpus import text_or_empty

METADATA_COLUMNS = ("source", "lang")

# Character classes, numbered from 1. Lowercase letters and all non-ASCII bytes fall into class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_PLAIN_LETTERS, _UNKNOWN_WORDS = 32, 8
_WORD_BUCKETS = 128
_NUM_REPETITION_FEATURES = 4
_TAG_BUCKETS = 32
_NUM_LAYOUT_FEATURES = 9

_NUM_CONTENT_FEATURES = _NUM_CHAR_CLASSES**2 + _WORD_BUCKETS + _NUM_REPETITION_FEATURES
NUM_FEATURES = _NUM_CONTENT_FEATURES + _TAG_BUCKETS + _NUM_LAYOUT_FEATURES
VIEWS = {
    "content": slice(0, _NUM_CONTENT_FEATURES),
    "metadata": slice(_NUM_CONTENT_FEATURES, NUM_FEATURES),
}


def extract_content_features(text: bytes, words: list[bytes]) -> np.ndarray:
    """Return square-root frequencies of character-class bigrams and hashed words, plus word repetition features.

    Counts are smoothed with a few lowercase letters and unknown words to avoid extreme values for very short texts.
    """
    char_classes = np.frombuffer(
        (b"a" * _PLAIN_LETTERS + b" " + text + b" ").translate(_BYTE_TO_CHAR_CLASS),
        np.uint8,
    )
    bigram_freqs = np.bincount(
        char_classes[:-1] * _NUM_CHAR_CLASSES + char_classes[1:],
        minlength=_NUM_CHAR_CLASSES**2,
    ) / (len(char_classes) - 1)
    counts = Counter(words)
    unit_freq = 1 / (len(words) + _UNKNOWN_WORDS)
    word_freqs = np.fromiter(counts.values(), float, len(counts)) * unit_freq
    buckets = (
        np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) % _WORD_BUCKETS
    )
    repetition = [
        (len(words) - len(counts)) * unit_freq,
        word_freqs.max() - unit_freq,
        math.sqrt(word_freqs @ (word_freqs - unit_freq)),
        sum(map(eq, words, islice(words, 1, None))) * unit_freq,
    ]
    return np.concatenate(
        [
            np.sqrt(bigram_freqs),
            np.sqrt(np.bincount(buckets, word_freqs, _WORD_BUCKETS)),
            repetition,
        ]
    )


def extract_metadata_features(
    text: bytes, word_count: int, tags: Sequence[str | None]
) -> np.ndarray:
    """Return the page's hashed metadata values, plus its size and layout features."""
    buckets = [
        zlib.crc32(repr(tag).encode(), position) % _TAG_BUCKETS
        for position, tag in enumerate(tags)
    ]
    line_lengths = [len(line) for line in text.split(b"\n")]
    log_size = math.log(len(text))
    compression_ratio = min(1.0, len(zlib.compress(text, 1)) / len(text))
    layout = [
        log_size,
        math.log(len(line_lengths)),
        math.log(max(line_lengths)),
        line_lengths.count(0) / len(line_lengths),
        math.log(len(text) / word_count),
        min(len(text) / word_count, 30),
        compression_ratio,
        math.log(compression_ratio),
        compression_ratio * log_size,
    ]
    return np.concatenate(
        [np.bincount(np.array(buckets, int), minlength=_TAG_BUCKETS), layout]
    )


def describe(texts: list[bytes], tags: list[list[str | None]]) -> list[bytes | None]:
    """Return both feature views of each text as packed float16 values, or None for a text without words."""

    def pack_views(text: bytes, doc_tags: list[str | None]) -> bytes | None:
        if not (words := text.split()):
            return None
        features = np.concatenate(
            [
                extract_content_features(text, words),
                extract_metadata_features(text, len(words), doc_tags),
            ]
        )
        return features.astype(np.float16).tobytes()

    return list(map(pack_views, texts, tags))


def unpack_views(views: Sequence[bytes]) -> np.ndarray:
    """Deserialize packed views into a matrix with one row of `NUM_FEATURES` features per document."""
    return np.frombuffer(b"".join(views), np.float16).reshape(-1, NUM_FEATURES)


def build_packed_views(
    docs: DataFrame, metadata_cols: Sequence[str] = METADATA_COLUMNS
) -> Column:
    """Build a column of packed feature views. Metadata columns missing from `docs` are treated as null."""
    tags = array(
        *(
            (col(name) if name in docs.columns else lit(None)).cast("string")
            for name in metadata_cols
        )
    )
    features_udf = make_batch_udf(docs.sparkSession, describe, "binary")
    return features_udf(text_or_empty().cast("binary"), tags.cast("array<string>"))
