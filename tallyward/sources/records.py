"""Deduplication to one row per business key, using the silver load rules but keeping source column names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyward import schemas
from tallyward.functions.dates import epoch_ms_date
from tallyward.functions.text import strict_amount, strict_date
from tallyward.operators.dedup import get_earliest_records, first_per_key
from tallyward.quality.rules import is_quarantined
from tallyward.silver import records as stored
from tallyward.sources.raw import RawTables
from tallyward.storage.warehouse import Warehouse, is_warehouse

CLAIM_KEY = ["claimid", "datasource"]
PATIENT_KEY = ["patientid", "datasource"]
PROVIDER_KEY = ["providerid", "datasource"]

# Claim statuses must match these values exactly, including case.
APPROVED, PAID = "Approved", "Paid"
DENIED_STATUSES = ("Denied", "Rejected")


def get_first_loaded_records(extracts_df: DataFrame, table_name: str) -> DataFrame:
    """Return the earliest loaded row for each record, with an `_is_quarantined` flag."""
    # Validate before deduplicating, so only one flag is shuffled instead of every required column.
    flagged_df = extracts_df.withColumn("_is_quarantined", is_quarantined(table_name))
    return get_earliest_records(flagged_df, schemas.get_id_column(table_name))


def _get_accepted_records(extracts_df: DataFrame, table_name: str) -> DataFrame:
    return get_first_loaded_records(extracts_df, table_name).filter(
        "NOT _is_quarantined"
    )


def get_accepted_transactions(extracts_df: DataFrame) -> DataFrame:
    """Return each transaction's earliest loaded row, unless it is quarantined, with `service_date` added."""
    return _get_accepted_records(extracts_df, "transactions").withColumn(
        "service_date", epoch_ms_date("servicedate")
    )


def get_accepted_encounters(extracts_df: DataFrame) -> DataFrame:
    """Return each encounter's earliest loaded row, unless it is quarantined, with `encounter_date` added."""
    return _get_accepted_records(extracts_df, "encounters").withColumn(
        "encounter_date", epoch_ms_date("encounterdate")
    )


def get_latest_claim_rows(claims_df: DataFrame) -> DataFrame:
    """Return the raw row with the latest valid modification date per hospital and claim id.

    Ties are broken by the remaining columns in descending string order, so the result is independent of arrival order.
    Rows with a null id are treated as one claim per hospital.
    """
    order_by = (desc(column) for column in ["_modified", *schemas.CLAIMS.names[1:]])
    with_modified_df = claims_df.withColumn("_modified", strict_date("modifieddate"))
    return first_per_key(with_modified_df, CLAIM_KEY, *order_by).drop("_modified")


def cast_claim_columns() -> dict[str, Column]:
    """Return cast expressions for the claim date and amount columns. Malformed values become null."""
    date_casts = {column: strict_date(column) for column in schemas.CLAIM_DATES}
    return date_casts | {
        column: strict_amount(column) for column in schemas.CLAIM_AMOUNTS
    }


def get_latest_claims(claims_df: DataFrame) -> DataFrame:
    """Return the latest row for each claim with a non-null id, with dates and amounts cast."""
    return get_latest_claim_rows(
        claims_df.filter(col("claimid").isNotNull())
    ).withColumns(cast_claim_columns())


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read accepted transactions from silver if `folder` is a warehouse, otherwise derive them from the raw tables."""
    if is_warehouse(spark, folder):
        return stored.read_valid_transactions(Warehouse.at(spark, folder))
    return get_accepted_transactions(RawTables(spark, folder).extracts("transactions"))


def read_encounters(spark: SparkSession, folder: str) -> DataFrame:
    if is_warehouse(spark, folder):
        return stored.read_valid_encounters(Warehouse.at(spark, folder))
    return get_accepted_encounters(RawTables(spark, folder).extracts("encounters"))


def read_claims(spark: SparkSession, folder: str) -> DataFrame:
    if is_warehouse(spark, folder):
        return stored.claims(Warehouse.at(spark, folder))
    return get_latest_claims(RawTables(spark, folder).claims())
