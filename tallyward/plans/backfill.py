"""Backfill of historical extracts into the SCD2 and fact tables, with a ledger for resuming interrupted runs."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyward.defaults import CUTOVER_DATE
from tallyward.functions.dates import utc_date
from tallyward.parallel import run_concurrently
from tallyward.schemas import DATE, LONG, TEXT, build_schema
from tallyward.silver import loads
from tallyward.silver.tables import read_silver
from tallyward.sources.raw import RawTables
from tallyward.storage.table import Table
from tallyward.storage.warehouse import Warehouse

_COUNT_COLUMNS = ("rows_read", "rows_inserted", "rows_expired")
_LEDGER_SCHEMA = build_schema(
    table_name=TEXT,
    datasource=TEXT,
    load_date=DATE,
    **dict.fromkeys(_COUNT_COLUMNS, LONG)
)

# Timestamp columns that identify which load inserted a stored row and which load expired it.
_SCD2_TIMESTAMP_COLUMNS = {
    "rows_inserted": "effective_from",
    "rows_expired": "effective_to",
}
_FACT_TIMESTAMP_COLUMNS = {"rows_inserted": "_silver_updated_at"}
_TIMESTAMP_COLUMNS_BY_TABLE = {
    "providers": _SCD2_TIMESTAMP_COLUMNS,
    "patients": _SCD2_TIMESTAMP_COLUMNS,
    "encounters": _FACT_TIMESTAMP_COLUMNS,
    "transactions": _FACT_TIMESTAMP_COLUMNS,
}


def backfill(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Apply the extracts after the last completed load of each table and hospital, and return the ledger.

    All pending extracts of a table are applied in one pass and one commit, with the same result as
    applying them day by day. A load is complete once the ledger records it. If the job stops before
    that, reapplying the load is idempotent, and its counts are derived from the stored rows.
    """
    ledger = warehouse.open(Table, "control/backfill_ledger", _LEDGER_SCHEMA)
    # Safe to collect: one row per table and hospital.
    watermarks = (
        ledger.read()
        .groupBy("table_name", "datasource")
        .agg(F.max("load_date"))
        .collect()
    )

    def backfill_table(table: str) -> DataFrame:
        pending_df = raw.extracts(table)
        for ledger_table, hospital, last_load_date in watermarks:
            if ledger_table == table:
                pending_df = pending_df.filter(
                    (col("datasource") != hospital)
                    | (col("load_date") > last_load_date)
                )
        loads.LOADERS[table](warehouse, loads.stamp_with_load_date(pending_df))
        return _build_load_events(table, pending_df, read_silver(warehouse, table))

    events_df = reduce(
        DataFrame.union,
        run_concurrently(
            raw.spark,
            [partial(backfill_table, table) for table in _TIMESTAMP_COLUMNS_BY_TABLE],
        ),
    )
    count_exprs = (
        count_if(col("event") == name).alias(name) for name in _COUNT_COLUMNS
    )
    ledger.append(
        events_df.groupBy("table_name", "datasource", "load_date")
        .agg(*count_exprs)
        .filter("rows_read > 0")
    )
    return ledger.read()


def _build_load_events(
    table: str, pending_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Return one event for each row that a load read, inserted or expired."""
    events_df = pending_df.select(
        "datasource", "load_date", lit("rows_read").alias("event")
    )
    for event, column in _TIMESTAMP_COLUMNS_BY_TABLE[table].items():
        events_df = events_df.union(
            silver_df.select("_source_system", utc_date(column), lit(event))
        )
    return events_df.withColumn("table_name", lit(table))


def backfill_with_resume(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    pause_at: date = CUTOVER_DATE,
) -> DataFrame:
    """Backfill the extracts before `pause_at`, resume with all extracts, and return the row counts per load."""
    warehouse = Warehouse.at(spark, warehouse_folder)
    backfill(RawTables(spark, raw_folder, before=pause_at), warehouse)
    return backfill(RawTables(spark, raw_folder), warehouse)
