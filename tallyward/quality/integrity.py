"""Integrity checks on the silver tables. Violations cause duplicated or missing attributes in the marts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col, count, count_if, lead, lit

from tallyward.silver.jobs import ensure_silver_tables
from tallyward.silver.tables import read_silver
from tallyward.storage.warehouse import Warehouse

_SOURCE_COLUMN = "_source_system"
_UNIQUE_KEYS = {
    "departments": ["dept_id", _SOURCE_COLUMN],
    "cpt_codes": ["cpt_codes"],
    "claims": ["claim_id", _SOURCE_COLUMN],
    "encounters": ["encounter_id", _SOURCE_COLUMN],
    "transactions": ["transaction_id", _SOURCE_COLUMN],
}
_HISTORY_KEYS = {"providers": "provider_id", "patients": "patient_id"}


def _summarize_check(
    table: str, check_name: str, keys_df: DataFrame, is_violated: Column
) -> DataFrame:
    labels = lit(table).alias("table_name"), lit(check_name).alias("check_name")
    return keys_df.agg(
        *labels,
        count("*").alias("keys_checked"),
        count_if(is_violated).alias("violations"),
    )


def check_unique(table: str, df: DataFrame, key: list[str]) -> DataFrame:
    return _summarize_check(
        table,
        "ONE_ROW_PER_KEY",
        df.dropna(subset=key).groupBy(*key).count(),
        col("count") > 1,
    )


def check_history(
    table: str, versions_df: DataFrame, global_id_column: str
) -> DataFrame:
    """Check that SCD2 versions are contiguous, only the last is current, and no two source ids share a global key."""
    natural_key = [f"src_{global_id_column}", _SOURCE_COLUMN]
    next_start = lead("effective_from").over(
        Window.partitionBy(*natural_key).orderBy("effective_from")
    )
    is_valid = col("effective_to").eqNullSafe(next_start) & col(
        "is_current"
    ).eqNullSafe(next_start.isNull())
    continuity_df = (
        versions_df.withColumn("fits", is_valid)
        .groupBy(*natural_key)
        .agg(bool_and("fits").alias("is_gapless"))
    )
    current_counts_df = (
        versions_df.filter("is_current")
        .groupBy(global_id_column, _SOURCE_COLUMN)
        .count()
    )
    return _summarize_check(
        table, "GAPLESS_HISTORY", continuity_df, ~col("is_gapless")
    ).union(
        _summarize_check(
            table, "ONE_CURRENT_VERSION", current_counts_df, col("count") > 1
        )
    )


def check_silver(warehouse: Warehouse) -> DataFrame:
    """Return one row per table and check, with counts of checked keys and violations."""
    uniqueness_results = [
        check_unique(table, read_silver(warehouse, table), key)
        for table, key in _UNIQUE_KEYS.items()
    ]
    history_results = [
        check_history(table, read_silver(warehouse, table), key)
        for table, key in _HISTORY_KEYS.items()
    ]
    return reduce(DataFrame.union, uniqueness_results + history_results)


def silver_integrity_checks(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Check the keys and SCD2 histories of the stored silver tables without modifying them."""
    return check_silver(
        ensure_silver_tables(
            spark, folder, warehouse_folder, [*_UNIQUE_KEYS, *_HISTORY_KEYS]
        )
    )
