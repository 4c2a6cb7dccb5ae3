"""Purge long-inactive patients from the tables that reference them."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from tallyward.functions.dates import utc_date
from tallyward.gold.jobs import PATIENT_HISTORY
from tallyward.operators.skew import skew_join
from tallyward.parallel import run_concurrently
from tallyward.schemas import DATE, LONG, TEXT, build_schema, build_string_schema
from tallyward.silver.jobs import JOB_NAMES
from tallyward.silver.tables import read_silver
from tallyward.storage.table import Step, Table
from tallyward.storage.warehouse import Warehouse

_PATIENT_KEY_SCHEMA = build_string_schema("patient_id", "_source_system")
_PURGE_SUMMARY_SCHEMA = build_schema(
    table_name=TEXT,
    _source_system=TEXT,
    patients_removed=LONG,
    rows_removed=LONG,
    rows_kept=LONG,
)
_PURGE_SERIES = "purges"
# Maps each table that references patients to the job that loads it.
PURGED_TABLES = {
    **{
        f"silver/{table}": JOB_NAMES[table]
        for table in ("patients", "encounters", "transactions", "claims")
    },
    PATIENT_HISTORY.name: PATIENT_HISTORY.job_name,
}


def find_inactive_patients(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return patients whose latest version, encounter, service and claim all predate `cutoff`.

    Patients with no dated activity are not considered inactive.
    """

    def read_activity_dates(table: str, date_col: Column | str) -> DataFrame:
        return (
            read_silver(warehouse, table)
            .select(*_PATIENT_KEY_SCHEMA.names, date_col)
            .toDF(*_PATIENT_KEY_SCHEMA.names, "day")
        )

    activity_dfs = [
        read_activity_dates("patients", utc_date("effective_from")),
        read_activity_dates("encounters", "encounter_date"),
        read_activity_dates("transactions", "service_date"),
        read_activity_dates("claims", greatest("service_date", "claim_date")),
    ]
    last_activity_df = (
        reduce(DataFrame.union, activity_dfs)
        .dropna()
        .groupBy(*_PATIENT_KEY_SCHEMA.names)
        .agg(F.max("day").alias("day"))
    )
    return last_activity_df.filter(col("day") < cutoff).drop("day")


def purge_inactive_patients(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Delete all rows of inactive patients, then log and return the counts per table and hospital.

    The keys from `find_inactive_patients` and the counts are persisted before any table is modified. An
    interrupted purge is first resumed from that plan. Deleted rows remain in the `superseded_files` of the
    `PURGED_TABLES` until those files are removed.
    """
    patients_table = warehouse.open(
        Table, "control/purged_patients", _PATIENT_KEY_SCHEMA
    )
    plan_table = warehouse.open(
        Table, "control/purge_plan", build_schema(_PURGE_SUMMARY_SCHEMA, cutoff=DATE)
    )
    log_table = warehouse.open(
        Table, "control/purge_log", build_schema(_PURGE_SUMMARY_SCHEMA, cutoff=DATE)
    )

    def mark_for_deletion(name: str) -> DataFrame:
        df = warehouse.read(name)
        inactive_df = patients_table.read().withColumn("_is_removed", lit(True))
        return skew_join(
            df, inactive_df, _PATIENT_KEY_SCHEMA.names, spread_by=df.columns
        ).select(*df.columns, "_is_removed")

    def execute_plan() -> None:
        step = Step(_PURGE_SERIES, plan_table.head().number)
        affected_jobs = {
            row.table_name
            for row in plan_table.read().filter("rows_removed > 0").collect()
        }

        def purge_table(name: str) -> None:
            warehouse.table(name).replace(
                mark_for_deletion(name)
                .filter("_is_removed IS NULL")
                .drop("_is_removed"),
                step,
            )

        run_concurrently(
            warehouse.spark,
            [
                partial(purge_table, name)
                for name, job in PURGED_TABLES.items()
                if job in affected_jobs
            ],
        )
        log_table.append(plan_table.read(), step)

    if plan_table.head().number > log_table.head().steps.get(_PURGE_SERIES, 0):
        execute_plan()
        if plan_table.read().filter(col("cutoff") != cutoff).isEmpty():
            return plan_table.read().drop("cutoff")
    patients_table.replace(find_inactive_patients(warehouse, cutoff))
    marked_dfs = run_concurrently(
        warehouse.spark, [partial(mark_for_deletion, name) for name in PURGED_TABLES]
    )
    summary_df = reduce(
        DataFrame.union, map(_summarize_purge, PURGED_TABLES.values(), marked_dfs)
    )
    plan_table.replace(summary_df.withColumn("cutoff", lit(cutoff)))
    execute_plan()
    return plan_table.read().drop("cutoff")


def _summarize_purge(job: str, marked: DataFrame) -> DataFrame:
    return marked.groupBy(lit(job).alias("table_name"), "_source_system").agg(
        count_distinct(when(col("_is_removed"), col("patient_id"))).alias(
            "patients_removed"
        ),
        count("_is_removed").alias("rows_removed"),
        count_if(isnull("_is_removed")).alias("rows_kept"),
    )
