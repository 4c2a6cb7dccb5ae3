"""Test that loads and table maintenance shuffle full rows only when necessary. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tallyward import schemas
from tallyward.bronze import csv_tables
from tallyward.operators import dedup
from tallyward.schemas import INT, TEXT, build_schema
from tallyward.silver import loads
from tallyward.sources.raw import RawTables
from tallyward.storage.table import Table
from tallyward.storage.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.rows import A, create_df, transaction, parse_utc
from tests.support.work import get_shuffle_write_bytes

RECORDS, REPEATS = 60_000, 100
# Enough to shuffle a key hash per record, but not a full row with several 32-character hex strings.
MAX_SHUFFLE_BYTES = 30 * RECORDS


@pytest.fixture(scope="module")
def sifting_spark(spark):
    """Return a session that applies the duplicate-key prefilter even to small tables."""
    session = spark.newSession()
    session.conf.set(dedup.MIN_PREFILTER_BYTES_SETTING, "0")
    return session


def make_wide_df(spark, schema):
    """Build a DataFrame of `RECORDS` distinct rows plus one duplicate of each of the first `REPEATS`."""
    string_exprs = {
        field.name: f"md5('{field.name}' || id % {RECORDS})"
        for field in schema
        if field.dataType == TEXT
    }
    columns = (
        expr(string_exprs.get(field.name, "1")).cast(field.dataType).alias(field.name)
        for field in schema
    )
    return spark.range(RECORDS + REPEATS).select(*columns)


def test_bronze_load_shuffles_full_rows_only_for_duplicate_claims(
    spark, warehouse, root
):
    make_wide_df(spark, schemas.CLAIMS).write.csv(f"{root}/claims", header=True)
    baseline_bytes = get_shuffle_write_bytes(spark)
    claims_df = csv_tables.load_claims(warehouse, f"{root}/claims")
    assert get_shuffle_write_bytes(spark) - baseline_bytes < MAX_SHUFFLE_BYTES
    assert claims_df.count() == RECORDS


@pytest.mark.parametrize("words", [1, 64, 1 << 18])
def test_deduplication_is_exact_regardless_of_filter_saturation(
    sifting_spark, monkeypatch, words
):
    monkeypatch.setattr(dedup, "_FILTER_WORDS", words)
    keys = [
        *map(str, range(2000)),
        *map(str, range(0, 2000, 5)),
        *["hot"] * 1000,
        None,
        None,
    ]
    df = create_df(
        sifting_spark,
        "key string, value int",
        [(key, value) for value, key in enumerate(keys)],
    )

    latest_df = dedup.resolve_duplicates(
        df,
        ["key"],
        lambda candidates_df: dedup.first_per_key(
            candidates_df, ["key"], desc("value")
        ),
    )

    assert latest_df.count() == len(set(keys))
    assert dict(collect_sorted_rows(latest_df)) == {
        key: value for value, key in enumerate(keys)
    }
    assert collect_sorted_rows(
        dedup.resolve_duplicates(df, df.columns, DataFrame.distinct)
    ) == collect_sorted_rows(df)


def test_compaction_merges_small_files_without_shuffle(spark, warehouse):
    schema = build_schema(source=TEXT, key=TEXT, value=INT)
    target_bytes = 200_000
    table = warehouse.open(
        Table, "table", schema, partition_by=["source"], sort_by=["value"]
    )
    for num_rows, num_partitions in [(24_000, 1), (600, 6), (24_000, 12)]:
        exprs = (
            "IF(id % 2 = 0, 'a: b', NULL) AS source",
            f"md5('{num_partitions}-' || id) AS key",
            "int(-id) AS value",
        )
        table.append(
            spark.range(num_rows, numPartitions=num_partitions).selectExpr(*exprs)
        )
    rows_before = collect_sorted_rows(table.read())
    baseline_bytes = get_shuffle_write_bytes(spark)

    table.compact(target_bytes)

    assert get_shuffle_write_bytes(spark) == baseline_bytes
    assert collect_sorted_rows(table.read()) == rows_before
    files = set(collect_sorted_rows(table.rows_with_files(), "file_path", "file_size"))
    assert len(files) > 2 and all(
        target_bytes / 4 <= size < 3 * target_bytes for _, size in files
    )
    table.compact(target_bytes)
    assert (
        set(collect_sorted_rows(table.rows_with_files(), "file_path", "file_size"))
        == files
    )
