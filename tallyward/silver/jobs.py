"""Jobs that load the silver tables from the raw tables.

Jobs with a `cutover` run an initial load of the extracts before that date, then load the rest incrementally.
Each job returns its table. Without a `warehouse_folder`, the table only lasts for the lifetime of the application.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.defaults import CUTOVER_DATE, resolve_run_time
from tallyward.parallel import run_concurrently
from tallyward.silver import loads, tables
from tallyward.sources.raw import RawTables, split_by_date
from tallyward.storage.table import Step
from tallyward.storage.warehouse import Warehouse, is_warehouse

# Reports list each silver table under the name of the job that loads it.
JOB_NAMES = {
    "departments": "silver_departments_reload",
    "cpt_codes": "silver_cpt_merge",
    "claims": "silver_claims_merge",
    "providers": "silver_providers_scd2",
    "patients": "silver_patients_scd2",
    "encounters": "silver_encounters_append",
    "transactions": "silver_transactions_append",
}


def _read_all_extracts(raw: RawTables, table: str) -> DataFrame:
    match table:
        case "claims":
            return loads.stamp_with_load_date(raw.claims())
        case "cpt_codes":
            return loads.stamp_with_load_date(raw.cpt_releases())
        case "departments":
            return loads.stamp_with_load_date(raw.current(table))
        case _:
            return loads.stamp_with_load_date(raw.extracts(table))


def load_silver(
    raw: RawTables,
    warehouse: Warehouse,
    table_names: Sequence[str] = tuple(loads.LOADERS),
) -> None:
    """Load the given silver tables concurrently, skipping any that have already been written."""

    def load(table: str) -> None:
        if warehouse.table(f"silver/{table}").is_unwritten():
            loads.LOADERS[table](warehouse, _read_all_extracts(raw, table))

    run_concurrently(raw.spark, [partial(load, table) for table in table_names])


def ensure_silver_tables(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None,
    table_names: Sequence[str],
) -> Warehouse:
    """Return the warehouse for the given silver tables, loading them from `folder` unless it is already a warehouse."""
    if is_warehouse(spark, folder):
        return Warehouse.at(spark, warehouse_folder or folder)
    warehouse = Warehouse.at(spark, warehouse_folder)
    load_silver(RawTables(spark, folder), warehouse, table_names)
    return warehouse


def _load_in_two_runs(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None,
    table: str,
    cutover: date,
) -> Warehouse:
    warehouse = Warehouse.at(spark, warehouse_folder)
    for batch in split_by_date(
        _read_all_extracts(RawTables(spark, raw_folder), table), cutover
    ):
        loads.LOADERS[table](warehouse, batch)
    return warehouse


def departments_reload(
    spark: SparkSession, raw_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Rebuild the department dimension from each hospital's latest full extract."""
    warehouse = Warehouse.at(spark, warehouse_folder)
    loads.reload_departments(
        warehouse, _read_all_extracts(RawTables(spark, raw_folder), "departments")
    )
    return tables.open_departments(warehouse).read()


def cpt_merge(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Upsert CPT code releases into the shared code table in release order."""
    return tables.cpt_codes(
        _load_in_two_runs(spark, raw_folder, warehouse_folder, "cpt_codes", cutover)
    ).read()


def claims_merge(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    run_time: datetime | None = None,
    arrived_before: date | None = None,
) -> DataFrame:
    """Upsert each claim's latest state in a single run. Claim files accumulate, so every run rereads all of them."""
    warehouse = Warehouse.at(spark, warehouse_folder)
    run_time = resolve_run_time(warehouse_folder, run_time)
    claims = RawTables(spark, raw_folder, arrived_before).claims()
    loads.merge_claims(
        warehouse, loads.stamp_with_run_time(claims, run_time), Step.of_run(run_time)
    )
    return tables.claims(warehouse).read()


def providers_history(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Load both hospitals' providers into an SCD Type 2 dimension, with a validity interval for each version."""
    return tables.open_providers(
        _load_in_two_runs(spark, raw_folder, warehouse_folder, "providers", cutover)
    ).read()


def patients_history(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Load both hospitals' patients into an SCD Type 2 dimension with a common schema and hashed SSNs."""
    return tables.open_patients(
        _load_in_two_runs(spark, raw_folder, warehouse_folder, "patients", cutover)
    ).read()


def encounters_append(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Append only the first version of each encounter. Later corrections are ignored."""
    return tables.open_encounters(
        _load_in_two_runs(spark, raw_folder, warehouse_folder, "encounters", cutover)
    ).read()


def transactions_append(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Append only the first version of each transaction. Later payments and corrections are ignored."""
    return tables.open_transactions(
        _load_in_two_runs(spark, raw_folder, warehouse_folder, "transactions", cutover)
    ).read()
