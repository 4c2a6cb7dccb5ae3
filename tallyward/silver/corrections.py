"""Upserts that apply late-arriving corrections, as alternatives to the full department reload and append-only facts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, collect_set, greatest, least, struct

from tallyward.defaults import CUTOVER_DATE
from tallyward.functions.dates import epoch_ms_date, epoch_ms_timestamp, midnight_utc
from tallyward.operators.dedup import get_latest_records
from tallyward.operators.merge import take_latest
from tallyward.schemas import (
    DATE,
    DATE_ARRAY,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    build_schema,
    build_string_schema,
)
from tallyward.sources.raw import RawTables, split_by_date
from tallyward.storage.keyed import MergeOnReadTable, UpsertTable
from tallyward.storage.warehouse import Warehouse

_DEPARTMENTS_SCHEMA = build_schema(
    build_string_schema("dept_id", "dept_name", "_source_system"),
    _silver_updated_at=TIMESTAMP,
)

# Structs compare field by field, so putting the date first makes min and max the earliest and latest versions.
_DELIVERY_SCHEMA = build_schema(
    load_date=DATE,
    amount=DOUBLE,
    paid_amount=DOUBLE,
    paid_date=DATE,
    created_at=TIMESTAMP,
)
_TRANSACTIONS_SCHEMA = build_schema(
    transactionid=TEXT,
    datasource=TEXT,
    first=_DELIVERY_SCHEMA,
    last=_DELIVERY_SCHEMA,
    load_dates=DATE_ARRAY,
)


def upsert_departments(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Upsert each department's latest record from any number of extracts and return the table."""
    table = warehouse.open(
        UpsertTable,
        "silver/all_departments",
        _DEPARTMENTS_SCHEMA,
        keys=["dept_id", "_source_system"],
    )
    latest = get_latest_records(extracts.filter("deptid IS NOT NULL"), "deptid")
    batch = latest.select(
        "deptid", "name", "datasource", midnight_utc("load_date")
    ).toDF(*_DEPARTMENTS_SCHEMA.names)
    table.upsert(batch, take_latest("_silver_updated_at"))
    return table.read()


def _merge_deliveries(stored: Column, incoming: Column) -> Column:
    """Keep the earliest and latest versions and union the load dates. The merge is idempotent and order-independent."""
    return struct(
        least(stored["first"], incoming["first"]).alias("first"),
        greatest(stored["last"], incoming["last"]).alias("last"),
        array_union(stored["load_dates"], incoming["load_dates"]).alias("load_dates"),
    )


def upsert_transactions(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Upsert extracts into the corrected transactions table and return each transaction's changes since its first version."""
    keys = ["transactionid", "datasource"]
    table = warehouse.open(
        MergeOnReadTable,
        "silver/corrected_transactions",
        _TRANSACTIONS_SCHEMA,
        keys=keys,
    )
    version = struct(
        "load_date",
        "amount",
        col("paidamount").alias("paid_amount"),
        epoch_ms_date("paiddate").alias("paid_date"),
        epoch_ms_timestamp("insertdate").alias("created_at"),
    )
    # collect_set is bounded by the number of distinct load dates, however many duplicates a transaction has.
    batch = (
        extracts.select(*keys, "load_date", version.alias("delivery"))
        .groupBy(*keys)
        .agg(F.min("delivery"), F.max("delivery"), collect_set("load_date"))
    )
    table.upsert(batch.toDF(*_TRANSACTIONS_SCHEMA.names), _merge_deliveries)
    return table.read().selectExpr(
        "datasource",
        "transactionid",
        "last.amount",
        "last.paid_amount",
        "last.paid_date",
        "first.created_at",
        "first.load_date AS first_load_date",
        "last.load_date AS last_load_date",
        "CAST(size(load_dates) AS BIGINT) AS version_count",
        "coalesce(last.amount, 0) - coalesce(first.amount, 0) AS amount_change",
        "coalesce(last.paid_amount, 0) - coalesce(first.paid_amount, 0) AS paid_change",
    )


def departments_latest_merge(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Upsert all department extracts, retaining closed departments under their last known name."""
    warehouse = Warehouse.at(spark, warehouse_folder)
    initial_batch, incremental_batch = split_by_date(
        RawTables(spark, raw_folder).extracts("departments"), cutover
    )
    upsert_departments(warehouse, initial_batch)
    return upsert_departments(warehouse, incremental_batch)


def transactions_upsert_corrections(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Upsert each transaction's latest amounts and report the change since its first version."""
    warehouse = Warehouse.at(spark, warehouse_folder)
    initial_batch, incremental_batch = split_by_date(
        RawTables(spark, raw_folder).extracts("transactions"), cutover
    )
    upsert_transactions(warehouse, initial_batch)
    return upsert_transactions(warehouse, incremental_batch)
