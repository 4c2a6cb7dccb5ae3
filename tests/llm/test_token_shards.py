import os
import struct
import zlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyward.llm import reports, tokenizing
from tallyward.llm.corpus import read_table
from tallyward.llm.token_shards import ShardLayout, write_token_shards
from tallyward.llm.tokenizing import DEFAULT_VOCABULARY, Encoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)

EOT_TOKEN_ID = 50256
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((i * 7 % 600, generate_text(i, i % 90), "en", "a") for i in range(600)),
]
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\x00'.é1a😀",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@cache
def encoders(vocabulary=DEFAULT_VOCABULARY):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(
        encoding="utf-8"
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    return (
        Encoder(tokenizer_json),
        lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
    )


def reference_token_ids(text):
    return encoders()[1](text)


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    docs = add_conflicting_columns(
        table(spark, ROWS), "ids", "shard", "offset", "start"
    )
    layout = ShardLayout(shards=3, row_group_bytes=16 << 10, page_bytes=2 << 10)
    return write_token_shards(
        docs,
        str(tmp_path_factory.mktemp("tokens") / "corpus"),
        EOT_TOKEN_ID,
        layout=layout,
    )


@pytest.mark.parametrize("vocabulary", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    encoder, reference_encode = encoders(vocabulary)
    ids, offsets = encoder.encode(pa.array(["skipped ", *texts], pa.string())[1:])
    assert [
        ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
    ] == list(map(reference_encode, texts))


def test_encodes_new_words_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 0)
    for text in (generate_text(1), generate_text(2), generate_text(1)):
        assert encoders()[0].encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(text)


def test_edge_case_documents_round_trip_in_id_order(shards):
    stored_rows = shards.documents().orderBy("start").collect()
    assert [row["doc_id"] for row in stored_rows] == sorted(
        (row[0] for row in ROWS), key=lambda i: (i is None, i)
    )
    assert to_multiset(
        (row["doc_id"], *row["ids"]) for row in stored_rows
    ) == to_multiset((r[0], *reference_token_ids(r[1]), EOT_TOKEN_ID) for r in ROWS)
    assert [row["start"] for row in stored_rows] == [
        0,
        *(row["start"] + len(row["ids"]) for row in stored_rows[:-1]),
    ]


def test_reads_arbitrary_token_spans(shards):
    all_tokens = [
        token
        for row in shards.documents().orderBy("start").collect()
        for token in row["ids"]
    ]
    for start, stop in [
        (0, 1),
        (1000, 90_000),
        (len(all_tokens) - 900, len(all_tokens) + 5),
        (10**9, 10**9 + 1),
        (7, 7),
    ]:
        span_rows = shards.span(start, stop).orderBy("start").collect()
        assert [token for row in span_rows for token in row["ids"]] == all_tokens[
            start:stop
        ]


def test_files_have_small_row_groups_page_indexes_and_configured_encodings(shards):
    footers = [
        pq.read_metadata(path)
        for path in sorted(Path(shards.folder).glob("shards/*.parquet"))
    ]
    doc_id_column = footers[0].row_group(0).column(0)
    ids_column = footers[0].row_group(0).column(4)
    chunk_sizes = [
        footers[0].row_group(i).column(4).total_compressed_size
        for i in range(footers[0].num_row_groups)
    ]
    assert len(footers) == 3 and max(chunk_sizes) <= 16 << 10 < sum(chunk_sizes)
    assert (
        "DELTA_BINARY_PACKED" in doc_id_column.encodings
        and doc_id_column.has_column_index
    )
    assert "RLE_DICTIONARY" in ids_column.encodings and ids_column.has_offset_index


def test_metadata_read_uses_column_pruning_and_predicate_pushdown(shards, capsys):
    shards.documents().filter("doc_id = 7").select("start", "n_tokens").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan


def test_token_ids_support_delta_encoding(spark, root):
    token_shards = write_token_shards(
        table(spark, ROWS[-1:]),
        str(root),
        EOT_TOKEN_ID,
        layout=ShardLayout(dictionary=False),
    )
    (file,) = root.glob("shards/*.parquet")
    assert (
        "DELTA_BINARY_PACKED" in pq.read_metadata(file).row_group(0).column(4).encodings
    )
    assert token_shards.documents().first()["ids"] == [
        *reference_token_ids(ROWS[-1][1]),
        EOT_TOKEN_ID,
    ]


def test_empty_input_produces_empty_shards(spark, root):
    token_shards = write_token_shards(table(spark, []), str(root), EOT_TOKEN_ID)
    assert (
        token_shards.manifest().isEmpty()
        and reports.compute_token_checksums(token_shards).isEmpty()
    )


def test_report_matches_reference_tokenizer_on_sample_data(spark, sample_tables):
    corpus_dir = str(sample_tables / "sf0.001")
    expected = []
    start = 0
    for row in read_table(spark, corpus_dir, "documents").orderBy("doc_id").collect():
        ids = [*reference_token_ids(row["text"]), 2]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert to_multiset(reports.token_files(spark, corpus_dir)) == to_multiset(expected)
