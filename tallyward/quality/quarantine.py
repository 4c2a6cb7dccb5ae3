"""Quarantine handling and reporting for rows that fail validation."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyward import schemas
from tallyward.functions.checks import matching_condition_names
from tallyward.functions.dates import month_label
from tallyward.operators.dedup import get_earliest_records
from tallyward.parallel import run_concurrently
from tallyward.quality.rules import REQUIRED_COLUMNS, is_quarantined
from tallyward.sources.raw import RawTables
from tallyward.sources.records import cast_claim_columns
from tallyward.storage.warehouse import Warehouse

_TRANSACTION_KEY = ["transactionid", "datasource"]


def split_transactions(extracts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transactions into accepted and quarantined, based on each transaction's earliest-loaded row.

    Quarantined transactions include `failed_columns` and `repaired_on`, the load date of the first valid row.
    """
    is_invalid = is_quarantined("transactions")
    accepted_df = get_earliest_records(extracts_df, "transactionid").filter(~is_invalid)

    first_valid_df = (
        extracts_df.filter(~is_invalid)
        .groupBy(*_TRANSACTION_KEY)
        .agg(F.min("load_date").alias("repaired_on"))
    )
    quarantined_df = (
        get_earliest_records(extracts_df.filter(is_invalid), "transactionid")
        .join(first_valid_df, _TRANSACTION_KEY, "left")
        .filter("repaired_on IS NULL OR repaired_on > load_date")
        .withColumn(
            "failed_columns",
            matching_condition_names(
                {name: isnull(name) for name in REQUIRED_COLUMNS["transactions"]}
            ),
        )
    )
    return accepted_df, quarantined_df


def split_claims(claims_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split claims into valid rows cast to their types, and malformed rows left as strings with a `problems` array."""
    typed_columns = cast_claim_columns()
    checks = {"claimid": ("MISSING_ID", isnull("claimid"))}
    for name, value in typed_columns.items():
        checks[name] = (
            "BAD_DATE" if name in schemas.CLAIM_DATES else "BAD_AMOUNT",
            isnotnull(name) & value.isNull(),
        )

    def build_error(name: str) -> Column:
        error_code, is_invalid = checks[name]
        details = (
            lit(name).alias("column_name"),
            col(name).alias("bad_value"),
            lit(error_code).alias("problem"),
        )
        return when(is_invalid, struct(*details))

    has_error = reduce(lambda acc, check: acc | check[1], checks.values(), lit(False))
    malformed_df = claims_df.filter(has_error).withColumn(
        "problems", array_compact(array(*map(build_error, checks)))
    )
    return claims_df.filter(~has_error).withColumns(typed_columns), malformed_df


def _write_split(
    warehouse: Warehouse, table: str, accepted_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    outputs = {f"quarantine/{table}": quarantined_df, f"accepted/{table}": accepted_df}
    return run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, *output) for output in outputs.items()],
    )[0]


def quarantine_split_transactions(
    spark: SparkSession, raw_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Write accepted and quarantined transactions to separate tables, and return the reasons for each failure."""
    splits = split_transactions(RawTables(spark, raw_folder).extracts("transactions"))
    quarantined_df = _write_split(
        Warehouse.at(spark, warehouse_folder), "transactions", *splits
    )
    return quarantined_df.select(
        "datasource",
        "transactionid",
        "load_date",
        "amount",
        "failed_columns",
        "repaired_on",
    )


def claims_format_validation(
    spark: SparkSession, raw_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Write valid and malformed claims to separate tables, and report each missing id and invalid date or amount."""
    splits = split_claims(RawTables(spark, raw_folder).claims())
    malformed_df = _write_split(
        Warehouse.at(spark, warehouse_folder), "claims", *splits
    )
    errors_df = malformed_df.select("file_name", "claimid", inline("problems"))
    return errors_df.groupBy(*errors_df.columns).agg(count("*").alias("row_count"))


def quarantine_summary(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report the fraction of raw rows missing a required value, per input table, hospital and month."""
    raw = RawTables(spark, raw_folder)
    inputs = {table: raw.extracts(table) for table in schemas.SOURCE_TABLES}
    inputs |= {
        "claims": raw.claims(),
        "cpt_codes": raw.cpt_releases().withColumn("datasource", lit("shared")),
    }
    flagged_dfs = (
        df.select(
            lit(table).alias("table_name"),
            "datasource",
            "load_date",
            is_quarantined(table).alias("fails"),
        )
        for table, df in inputs.items()
    )
    return (
        reduce(DataFrame.union, flagged_dfs)
        .groupBy(
            "table_name", "datasource", month_label("load_date").alias("load_month")
        )
        .agg(count("*").alias("row_count"), count_if("fails").alias("quarantined_rows"))
        .withColumn("quarantine_rate", col("quarantined_rows") / col("row_count"))
    )
