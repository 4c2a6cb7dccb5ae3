"""Token ids in Parquet shards that a trainer can read selectively.

    shards/part-*.parquet   one row per document: doc_id, shard, offset (within the shard), n_tokens, ids
    manifest/               one row per shard: its global start offset, size statistics and doc_id range

The ids are a dictionary-encoded list column, and the other columns are delta-encoded. Row groups and pages have a
configured size and are sorted by doc_id and offset, so readers can use Parquet's page index to skip unneeded pages.
Selecting only the other columns reads no pages of ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyward.llm.batches import iter_slices
from tallyward.llm.corpus import text_or_empty
from tallyward.llm.tokenizing import encoder_for, broadcast_tokenizer

_SHARD_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
# Larger slices contain more repeated words, which only need to be encoded once.
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Shard write options. `shards` defaults to the session's shuffle settings; `dictionary=False` delta-encodes ids."""

    shards: int | None = None
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    dictionary: bool = True
    compression: str = "zstd"

    def parquet_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.dictionary,
            # Readers never filter on token ids, so their min/max statistics aren't needed.
            "parquet.column.statistics.enabled#ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary widely, so page sizes must be checked far more often than by default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenShards:
    """Reader for a folder written by `write_token_shards`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def rows(self) -> DataFrame:
        """Read the shard rows as stored."""
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, global `start` offset, `n_tokens` and `ids`.

        Supports predicate pushdown on doc_id and column pruning.
        """
        return self._placed(self.rows())

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the `documents` that overlap the token range [`start`, `stop`), trimmed to that range."""
        overlapping = self.manifest().filter(
            f"shard_start < {stop} AND shard_start + shard_tokens > {start}"
        )
        boundary_shards = overlapping.agg(F.min(struct("*")), F.max(struct("*")))
        first, last = boundary_shards.first()
        if first is None or stop <= start:
            return self.documents().limit(0)
        offset_lower_bound = start - first["shard_start"] - first["longest"]
        candidates = self.rows().filter(
            f"shard BETWEEN {first['shard']} AND {last['shard']}"
            f" AND (shard > {first['shard']} OR offset > {offset_lower_bound})"
            f" AND (shard < {last['shard']} OR offset < {stop - last['shard_start']})"
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return (
            self._placed(candidates)
            .filter(length > 0)
            .withColumns({"start": slice_start, "n_tokens": length, "ids": ids})
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        # The manifest is small enough to broadcast: one row per task that wrote a shard.
        joined = df.join(
            broadcast(self.manifest().select("shard", "shard_start")), "shard"
        )
        return joined.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    layout: ShardLayout = ShardLayout(),
) -> TokenShards:
    """Tokenize each (doc_id, text) row in full, append `eos_token_id`, and write to a new `folder` in doc_id order.

    Null text is treated as empty and yields only the EOS token. Every row is written: null doc_ids sort last, and
    ties on doc_id are broken by text hash. Empty input produces an empty manifest, and
    other columns are ignored. The manifest is written last, so a folder without one is incomplete.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    partitioned = (
        texts.repartitionByRange(layout.shards, *sort_keys)
        if layout.shards
        else texts.repartitionByRange(*sort_keys)
    )
    encode = _ShardEncoder(broadcast_tokenizer(spark, tokenizer_path), eos_token_id)
    encoded = (
        partitioned.sortWithinPartitions(*sort_keys)
        .withColumn("text", text_or_empty())
        .mapInArrow(encode, _SHARD_SCHEMA)
    )
    encoded.write.options(**layout.parquet_options()).parquet(f"{folder}/shards")

    shards = TokenShards(spark, folder)
    _build_manifest(shards.rows()).write.parquet(f"{folder}/manifest")
    return shards


@dataclass(frozen=True)
class _ShardEncoder:
    tokenizer: Broadcast
    end_id: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(self.tokenizer.value)
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for doc_ids, texts in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch.columns, _SLICE_BYTES)
        ):
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": np.full(len(texts), shard_id, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                }
            )
            tokens_written += len(ids)


def _build_manifest(df: DataFrame) -> DataFrame:
    shard_stats = df.groupBy("shard").agg(
        count("*").alias("documents"),
        F.sum("n_tokens").alias("shard_tokens"),
        F.max("n_tokens").alias("longest"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    cumulative_tokens = F.sum("shard_tokens").over(Window.orderBy("shard"))
    return shard_stats.withColumn(
        "shard_start", cumulative_tokens - col("shard_tokens")
    )
