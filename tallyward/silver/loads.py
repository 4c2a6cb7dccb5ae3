"""Batch loaders for the silver tables.

A batch contains source rows with their `datasource` and `loaded_at` timestamp. It may span any
number of extracts: the result is the same as applying them sequentially. Each load is a single
commit, and passing a `step` makes it idempotent.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, desc, unix_micros

from tallyward import schemas
from tallyward.functions.dates import timestamp_literal, midnight_utc
from tallyward.operators.dedup import first_per_key, resolve_duplicates
from tallyward.operators.merge import preserve_column
from tallyward.silver import conform, tables
from tallyward.sources.records import get_latest_claim_rows
from tallyward.storage.table import Step
from tallyward.storage.warehouse import Warehouse


def stamp_with_load_date(df: DataFrame) -> DataFrame:
    """Set `loaded_at` to midnight UTC of each row's `load_date`, for backfills."""
    return df.withColumn("loaded_at", midnight_utc("load_date"))


def stamp_with_run_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set `loaded_at` to `run_time` for every row."""
    return df.withColumn("loaded_at", timestamp_literal(run_time))


def reload_departments(
    warehouse: Warehouse, batch: DataFrame, step: Step | None = None
) -> None:
    """Overwrite the departments table with a full extract."""
    tables.open_departments(warehouse).replace(
        conform.conform_departments(batch).distinct(), step
    )


def merge_cpt_codes(
    warehouse: Warehouse, batch: DataFrame, step: Step | None = None
) -> None:
    """Upsert CPT codes. A code with conflicting rows in a release is rejected for that release.

    Rows with a null code never match, so each release inserts its own. Releases already loaded are skipped.
    """
    codes_table = tables.cpt_codes(warehouse)
    rejected_table = tables.open_rejected_cpt_codes(warehouse)
    df = batch.select(*schemas.CPT_CODES.names, "loaded_at").distinct()
    if (
        watermark := codes_table.read()
        .select(unix_micros("_silver_updated_at").alias("at"))
        .orderBy(desc("at"))
        .first()
    ):
        df = df.filter(unix_micros("loaded_at") > watermark.at)
    non_null_df = df.filter("cpt_codes IS NOT NULL")
    release_key = ["cpt_codes", "loaded_at"]
    rejected_table.add_new(
        non_null_df.groupBy(*release_key)
        .agg(count("*").alias("variants"))
        .filter("variants > 1"),
        step,
    )

    accepted_df = non_null_df.join(rejected_table.read(), release_key, "left_anti")
    changes_df = first_per_key(
        accepted_df, ["cpt_codes"], desc("loaded_at")
    ).unionByName(df.filter("cpt_codes IS NULL"))
    codes_table.upsert(conform.cpt_codes(changes_df), step=step)


def merge_claims(
    warehouse: Warehouse, batch: DataFrame, step: Step | None = None
) -> None:
    """Upsert the latest row for each claim in the batch, preserving `created_at` on existing claims."""
    tables.claims(warehouse).upsert(
        conform.claims(get_latest_claim_rows(batch)),
        preserve_column("created_at"),
        step,
    )


def track_providers(
    warehouse: Warehouse, batch: DataFrame, step: Step | None = None
) -> None:
    """Add an SCD2 version for each new or changed provider. Providers missing from the batch stay current."""
    tables.open_providers(warehouse).apply(
        conform.conform_providers(batch),
        step,
        conform.build_version_key("src_provider_id"),
    )


def track_patients(
    warehouse: Warehouse, batch: DataFrame, step: Step | None = None
) -> None:
    """Add an SCD2 version for each new or changed patient."""
    tables.open_patients(warehouse).apply(
        conform.conform_patients(batch),
        step,
        conform.build_version_key("src_patient_id"),
    )


def _deduplicate_keep_first(
    batch: DataFrame, id_column: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    keys = [id_column, "datasource"]
    order_by = ["loaded_at", asc_nulls_last("modifieddate"), *tie_break]
    return resolve_duplicates(
        batch, keys, lambda df: first_per_key(df, keys, *order_by)
    )


def append_encounters(
    warehouse: Warehouse, batch: DataFrame, step: Step | None = None
) -> DataFrame:
    """Append and return new encounters, keeping the earliest loaded row for each."""
    deduplicated_df = _deduplicate_keep_first(batch, "encounterid")
    return tables.open_encounters(warehouse).add_new(
        conform.conform_encounters(deduplicated_df), step
    )


def append_transactions(
    warehouse: Warehouse,
    batch: DataFrame,
    step: Step | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Append and return new transactions, keeping the earliest loaded row for each.

    Ties are broken by earliest modification date, then by the `tie_break` columns in ascending order.
    """
    deduplicated_df = _deduplicate_keep_first(batch, "transactionid", tie_break)
    return tables.open_transactions(warehouse).add_new(
        conform.conform_transactions(deduplicated_df), step
    )


LOADERS = {
    "departments": reload_departments,
    "cpt_codes": merge_cpt_codes,
    "claims": merge_claims,
    "providers": track_providers,
    "patients": track_patients,
    "encounters": append_encounters,
    "transactions": append_transactions,
}
