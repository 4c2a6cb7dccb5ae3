"""Bronze tables for the CSV sources: raw string values with exact duplicate rows removed."""

from pyspark.sql import DataFrame

from tallyward import schemas
from tallyward.operators.dedup import resolve_duplicates
from tallyward.sources.csv_files import read_claim_files, read_csv
from tallyward.storage.warehouse import Warehouse

CLAIMS_TABLE = "bronze/claims"
CPT_CODES_TABLE = "bronze/cpt_codes"


def load_claims(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the claims table from all files in `folder`, tagging each row with its source file's hospital."""
    raw_claims = read_claim_files(warehouse.spark, folder, warehouse).drop("file_name")
    deduplicated = resolve_duplicates(
        raw_claims, raw_claims.columns, DataFrame.distinct
    )
    return warehouse.replace(
        CLAIMS_TABLE, deduplicated.withColumnRenamed("datasource", "_source_system")
    )


def load_cpt_codes(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the CPT codes table from all files in `folder`. Descriptions may span multiple lines."""
    raw_codes = read_csv(
        warehouse.spark, folder, schemas.CPT_CODES, multiline=True
    ).drop("file_name")
    return warehouse.replace(CPT_CODES_TABLE, raw_codes.distinct())
