"""Reports that run each operator on a whole corpus with production settings, with one row per document or page.

A corpus is a folder of Parquet tables: `documents`, `labels`, `benchmark` and `pages`. Long results are reported as
digests, so that two runs can be compared row by row.
"""

import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.llm import chat
from tallyward.llm.batches import iter_slices
from tallyward.llm.corpus import read_table
from tallyward.llm.decontamination import find_contamination
from tallyward.llm.language import fit_language_model
from tallyward.llm.mixing import plan_mix
from tallyward.llm.personal_data import STRUCTURED_PII_KINDS, find_personal_data
from tallyward.llm.quality import score_quality
from tallyward.llm.simhash import as_hex, cluster_near_duplicates
from tallyward.llm.token_shards import TokenShards, write_token_shards
from tallyward.llm.urls import ALLOW, BLOCK, VERDICT_COLUMNS, UrlRule, classify_urls
from tallyward.shipping import ship_library
from tallyward.storage.workspace import new_temp_path

SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT = 2
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_DIGEST_BATCH_SIZE = 4096


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return clusters.withColumn("fingerprint", as_hex(col("fingerprint")))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's per-view and overall quality scores, and whether to keep it."""
    return score_quality(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "labels"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    return plan_mix(read_table(spark, corpus_dir, "documents"), SOURCE_WEIGHTS).usage()


def token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write token shards to a temporary folder, then read them back to get each document's offset and checksum."""
    docs = read_table(spark, corpus_dir, "documents")
    return compute_token_checksums(
        write_token_shards(docs, new_temp_path(spark, "tokens"), END_OF_DOCUMENT)
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the structured PII kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRUCTURED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*STRUCTURED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matched items."""
    matches = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return matches.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's allow or block verdict, with the matched rule and terms."""
    verdicts = classify_urls(read_table(spark, corpus_dir, "pages"), URL_RULES).select(
        "page_id", *VERDICT_COLUMNS
    )
    return verdicts.withColumns(
        {column: array_join(column, ",") for column in ("strict_terms", "soft_terms")}
    )


def compute_token_checksums(shards: TokenShards) -> DataFrame:
    """Return each stored document's `start`, `n_tokens`, and the CRC-32 of its token ids as little-endian int32."""
    ship_library(shards.spark)
    return shards.documents().mapInArrow(
        _checksum_batches, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:stop])
            for start, stop in pairwise(batch["ids"].offsets.to_pylist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def compute_chat_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and hash each conversation's turns and the text in its loss spans.

    The digests depend on order, so windows are sorted and streamed through them rather than held in memory.
    """
    ship_library(windows.sparkSession)
    projected = windows.select(
        col("conv_id").cast("long"),
        "first_turn",
        "repeated_turns",
        "text",
        "loss_spans",
    )
    sorted_windows = projected.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(
        _digest_batches, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    windows = (
        row
        for batch in batches
        for (chunk,) in iter_slices([batch.to_struct_array()])
        for row in chunk.to_pylist()
    )
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(windows, itemgetter("conv_id"))
    )
    for chunk in batched(digests, _DIGEST_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(list(chunk), _CHAT_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in chat.parse_turns(window["text"])[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = chat.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
