"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    expr,
    row_number,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tallyward.storage.files import Files

# Inputs whose files total fewer bytes than this are shuffled in full, which is faster than prefiltering for duplicates.
MIN_PREFILTER_BYTES_SETTING = "spark.tallyward.repeats.minBytes"
_DEFAULT_MIN_PREFILTER_BYTES = 4 << 20
# Maximum number of 64-bit words in the duplicate-key Bloom filter, which also caps its broadcast row count.
_FILTER_WORDS = 1 << 18


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key in the given order. Null keys form one group.

    Spark also applies the limit map-side, so even a heavily skewed key shuffles only one
    row per task. Columns that the caller never uses are pruned before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def resolve_duplicates(
    rows: DataFrame, keys: Sequence[str], resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the equivalent of `resolve(rows)`, prefiltering large inputs to possible duplicates.

    `resolve` must process each key independently and leave rows with a unique key unchanged.

    Only key hashes are shuffled to find duplicates. These populate a bounded-size Bloom filter, and
    only matching rows are shuffled in full. False positives cost time but never change the result.
    The input is scanned up to three times, so it must be deterministic.
    """
    if not _should_prefilter(rows):
        return resolve(rows)

    def get_word_index(hashed: Column) -> Column:
        return hashed.bitwiseAND(_FILTER_WORDS - 1)

    def get_bitmask(hashed: Column) -> Column:
        positions = (
            shiftright(hashed, offset).bitwiseAND(63).cast("int")
            for offset in (32, 38, 44)
        )
        return reduce(
            Column.bitwiseOR,
            (
                call_function("shiftleft", expr("1L"), position)
                for position in positions
            ),
        )

    key_hash = xxhash64(*keys)
    duplicate_hash = col("_hash")
    duplicates = rows.groupBy(key_hash.alias("_hash")).count().filter("count > 1")
    # Non-nullable columns give both joins the same plan for the Bloom filter, so Spark computes it only once.
    bloom_filter = duplicates.groupBy(
        get_word_index(duplicate_hash).alias("_word")
    ).agg(zeroifnull(bit_or(get_bitmask(duplicate_hash))).alias("_bits"))
    join_condition = (get_word_index(key_hash) == col("_word")) & (
        get_bitmask(key_hash).bitwiseOR(col("_bits")) == col("_bits")
    )
    unique_rows, possible_duplicates = (
        rows.join(broadcast(bloom_filter), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(resolve(possible_duplicates))


def _should_prefilter(rows: DataFrame) -> bool:
    spark = rows.sparkSession
    min_bytes = int(
        spark.conf.get(MIN_PREFILTER_BYTES_SETTING, str(_DEFAULT_MIN_PREFILTER_BYTES))
    )
    file_sizes = (
        entry.size
        for path in rows.inputFiles()
        for entry in Files(spark).entries(unquote(path))
    )
    return any(
        total_bytes >= min_bytes for total_bytes in accumulate(file_sizes, initial=0)
    )


def get_earliest_records(rows: DataFrame, id_column: str) -> DataFrame:
    """Return the row with the earliest `load_date` for each record ID and datasource."""
    return first_per_key(rows, [id_column, "datasource"], "load_date")


def get_latest_records(rows: DataFrame, id_column: str) -> DataFrame:
    """Return the row with the latest `load_date` for each record ID and datasource."""
    return first_per_key(rows, [id_column, "datasource"], desc("load_date"))
