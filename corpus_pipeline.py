"""Corpus pipeline from raw documents to token shards: filter by quality, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyward.llm.corpus import read_table
from tallyward.llm.decontamination import drop_contaminated
from tallyward.llm.mixing import plan_mix
from tallyward.llm.quality import drop_low_quality
from tallyward.llm.reports import (
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    compute_token_checksums,
)
from tallyward.llm.simhash import drop_near_duplicates
from tallyward.llm.token_shards import write_token_shards
from tallyward.storage.workspace import materialize, new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier co-trained on `docs`. Null and blank texts are dropped; duplicates are kept."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest doc_id (nulls last) in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, meets its weight. Texts without words are dropped."""
    return plan_mix(docs, SOURCE_WEIGHTS).documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids for all rows, including duplicates, and return each row's position and checksum from the shards.

    A null text yields only the end-of-document id. Without `output`, the shards last only until the application exits.
    """
    return compute_token_checksums(
        write_token_shards(
            docs, output or new_temp_path(spark, "tokens"), END_OF_DOCUMENT
        )
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results, and write the shards to `output`.

    Every stage reads full texts and accepts empty input. All but the last pass extra columns through unchanged.
    """
    *selection_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output)
