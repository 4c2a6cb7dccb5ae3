"""Corpus helpers shared by the operators: table paths, word boundaries and document keys."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_count,
    to_json,
    translate,
    when,
    xxhash64,
)

_WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to the replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(_WORD)).cast("long")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df, "fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def document_key() -> Column:
    """Build a join key that identifies a document even if its ID is null or shared with a different text."""
    # Match the nullable fields of stored keys. A type mismatch would add a cast to the join and an extra shuffle.
    return F.struct(
        when(isnotnull("doc_id"), col("doc_id")).alias("doc_id"),
        when(isnotnull("text"), xxhash64("text")).alias("text_hash"),
    )


def select_documents(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the documents whose `document_key` is in `selection` (key, copies), each repeated `copies` times.

    Documents are first deduplicated by key. The text is shuffled only once.
    """
    key_col, copies_col, rank_col = (
        unused_column_name(docs, name) for name in ("key", "copies", "rank")
    )
    tiebreaker = to_json(
        F.struct(*(col(f"`{name}`") for name in docs.drop("text").columns))
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .withColumn(rank_col, row_number)
        .filter(f"{rank_col} = 1")
    )
    # Use a sort-merge join: the documents are already sorted by key, so broadcasting the keys would only cost memory.
    selected_keys = selection.select(
        col("key").alias(key_col), col("copies").cast("int").alias(copies_col)
    )
    joined = deduplicated.join(selected_keys.hint("merge"), key_col)
    return joined.withColumn(
        rank_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(key_col, copies_col, rank_col)
