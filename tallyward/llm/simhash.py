"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import batched, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, isnull, lit, struct
from xxhash import xxh64_intdigest

from tallyward.llm.batches import make_batch_udf
from tallyward.llm.corpus import document_key, select_documents, text_or_empty
from tallyward.llm.hamming import BUCKET_LIMIT, find_hamming_edges
from tallyward.operators.components import connected_components
from tallyward.operators.skew import (
    broadcast_if_small,
    skew_join,
    profile_skew_by_share,
)
from tallyward.storage.workspace import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text: the bits set in over half of its shingle hashes, as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words is a single shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    bit_counts = np.zeros(64, np.int64)
    for batch in batched(shingles, _SHINGLE_BATCH_SIZE):
        hashes = np.array(
            [xxh64_intdigest(shingle, _HASH_SEED) for shingle in batch], ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and cluster `component_id` for each (doc_id, text) row.

    Fingerprints within Hamming distance `max_distance` are linked. Each connected component is a cluster,
    identified by its minimum doc_id. Null text is treated as empty, so all texts without words form one cluster.
    Rows with a null doc_id are clustered normally but don't supply a cluster id. Duplicate rows are preserved,
    empty input gives empty output, and other columns are ignored. `bucket_limit` affects only performance.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, bucket_limit
    )
    row_count = fingerprints.count()
    skew_profile = profile_skew_by_share(fingerprints, ["fingerprint"], row_count)
    clustered = skew_join(
        fingerprints,
        broadcast_if_small(clusters, row_count),
        skew_profile,
        spread_by=["key"],
        how="inner",
    )
    return clustered.select(
        "key.doc_id", "fingerprint", col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Deduplicate to exactly one row per cluster (see `cluster_near_duplicates`), preserving all columns.

    The row with the minimum doc_id is kept. A null doc_id is kept only if the cluster has no non-null one.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance, bucket_limit)
    representatives = clusters.filter("first.fingerprint = fingerprint").select(
        "first.key", lit(1).alias("copies")
    )
    return select_documents(docs, representatives)


def as_hex(fingerprint: Column) -> Column:
    return format_string("%016x", fingerprint)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's (key, fingerprint), and each distinct fingerprint's cluster representative as `first`.

    Texts are read once and never shuffled. Identical fingerprints are deduplicated before the Hamming search.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def simhashes(texts: list[bytes]) -> list[int]:
        return [simhash(text, shingle_words) for text in texts]

    fingerprint = make_batch_udf(docs.sparkSession, simhashes, "long")(
        text_or_empty().cast("binary")
    )
    fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key", "fingerprint")
    distinct, distinct_count = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )

    components = connected_components(
        find_hamming_edges(distinct, max_distance, bucket_limit)
    )
    labels = broadcast_if_small(
        components.toDF("fingerprint", "component"), distinct_count
    )
    linked, linked_count = materialize_with_count(distinct.join(labels, "fingerprint"))
    representatives = linked.groupBy("component").agg(F.min("own").alias("first"))
    skew_profile = profile_skew_by_share(linked, ["component"], linked_count)
    joined = skew_join(
        linked.drop("own"),
        broadcast_if_small(representatives, linked_count),
        skew_profile,
        spread_by=["fingerprint"],
    )
    clusters = distinct.join(
        broadcast_if_small(joined, distinct_count), "fingerprint", "left"
    )
    return fingerprints, clusters.select(
        "fingerprint", coalesce("first", "own").alias("first")
    )
