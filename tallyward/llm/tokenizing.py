"""Batch tokenization with a `tokenizers` vocabulary, encoding each distinct word only once."""

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tallyward.shipping import ship_library

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_REMEMBERED_BYTES = 20 << 20
# Latin, Greek and Cyrillic characters that are classified as letters in every Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ȟΑ-ΡΣ-ώЀ-ҁ]+$"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to the byte-level BPE in `$TOKENIZER_DIR`."""
    ship_library(spark)
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """Produces the same ids as tokenizing each text whole. Special token strings are encoded as ordinary text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _encodes_words_independently(self._tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Null text is treated as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self._is_wordwise:
            words, text_offsets = _split_into_words(texts)
            dict_encoded = words.dictionary_encode()
            ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            ids = pa.array(
                [self._ids_of(text) for text in texts.to_pylist()], self._ids.type
            )
            text_offsets = np.arange(len(texts) + 1)
        pa.default_memory_pool().release_unused()
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words using a bounded cache. It never evicts, as frequent words appear early."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        if ids.nbytes + self._words.nbytes + uncached_words.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Alphabetic words need no pre-tokenization and go straight to the tokenizer's model."""
        alpha_mask, to_byte_level = (
            pc.match_substring_regex(words, _PLAIN_WORD),
            normalizers.ByteLevel().normalize_str,
        )
        alpha_mask, texts = (
            column.to_numpy(zero_copy_only=False) for column in (alpha_mask, words)
        )
        alpha_tokens = map(
            self._tokenizer.model.tokenize,
            to_byte_level("\n".join(texts[alpha_mask])).split(to_byte_level("\n")),
        )
        ids, offsets = array("i"), array("i", [0])
        for text, is_alpha in zip(texts.tolist(), alpha_mask.tolist(), strict=True):
            ids.fromlist(
                [token.id for token in next(alpha_tokens)]
                if is_alpha
                else self._ids_of(text)
            )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer is a plain byte-level BPE, where no token crosses the space before a word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_into_words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words without copying, and return them with the index of each text's first word.

    Splits only where the pre-tokenizer regex also would: after a run of ASCII letters, and before the last
    whitespace character preceding a word. That character stays attached to the word only if it is a space.
    """
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets - offsets[0]] = True
    is_space = data == 0x20
    is_control_space = data - 0x09 <= 0x0D - 0x09
    is_letter = (data | 0x20) - ord("a") < 26
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_non_whitespace = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    precedes_word = (
        (is_space | is_control_space)[:-1] & is_non_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= precedes_word
    is_boundary[1:-1] |= (precedes_word & is_control_space[:-1]) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    boundaries = np.flatnonzero(is_boundary) + offsets[0]
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ), np.searchsorted(boundaries, offsets)
