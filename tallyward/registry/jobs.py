"""Registry validation jobs that use recorded responses. The run date defaults to the latest lookup date."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.defaults import REPORT_DATE
from tallyward.parallel import run_concurrently
from tallyward.registry.outputs import RegistryOutputs
from tallyward.registry.responses import get_responses_for_date, get_latest_lookup_dates
from tallyward.sources.raw import RawTables, get_latest_extract
from tallyward.storage.warehouse import Warehouse


def _get_run_dates(raw: RawTables, count: int) -> list[date]:
    return get_latest_lookup_dates(raw.registry_responses(), count) or [REPORT_DATE]


def _open_outputs(warehouse: Warehouse, run_date: date) -> RegistryOutputs:
    return RegistryOutputs(warehouse.spark, warehouse.path("landing"), run_date)


def _get_providers_as_of(raw: RawTables, as_of_date: date | None) -> DataFrame:
    """Return each hospital's latest providers extract, on or before `as_of_date` if given."""
    extracts_df = raw.extracts("providers")
    return get_latest_extract(
        extracts_df.filter(col("load_date") <= as_of_date)
        if as_of_date
        else extracts_df
    )


def registry_snapshot(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write a snapshot of the registry data for every NPI in use."""
    raw = RawTables(spark, raw_folder)
    outputs = _open_outputs(
        Warehouse.at(spark, warehouse_folder), run_date or _get_run_dates(raw, 1)[0]
    )
    return outputs.write_snapshot(
        _get_providers_as_of(raw, run_date),
        get_responses_for_date(raw.registry_responses(), outputs.run_date),
    )


def provider_validation(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Classify each provider as valid, name mismatch or not found, and write the run date's three outputs."""
    raw = RawTables(spark, raw_folder)
    outputs = _open_outputs(
        Warehouse.at(spark, warehouse_folder), run_date or _get_run_dates(raw, 1)[0]
    )
    return outputs.write_all(
        _get_providers_as_of(raw, run_date),
        get_responses_for_date(raw.registry_responses(), outputs.run_date),
    )


def change_detection(
    spark: SparkSession, raw_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Write snapshots for the last two lookup dates, and classify each NPI as new, updated or unchanged."""
    raw = RawTables(spark, raw_folder)
    warehouse = Warehouse.at(spark, warehouse_folder)

    def write_snapshot(run_date: date) -> DataFrame:
        responses_df = get_responses_for_date(raw.registry_responses(), run_date)
        return _open_outputs(warehouse, run_date).write_snapshot(
            _get_providers_as_of(raw, run_date), responses_df
        )

    run_dates = _get_run_dates(raw, 2)
    snapshots = run_concurrently(
        spark, [partial(write_snapshot, run_date) for run_date in run_dates]
    )
    changes_df = _open_outputs(warehouse, run_dates[0]).write_changes(snapshots[0])
    return changes_df.select("npi_id", "npi_found", "npi_last_updated", "change_type")
