"""Schemas, keys and write strategies for the seven silver tables.

Each factory function opens its table in a warehouse, creating an empty one if it does not exist.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyward.schemas import (
    BOOLEAN,
    CPT_CODES,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
    build_string_schema,
)
from tallyward.storage.keyed import (
    AppendOnlyTable,
    FactTable,
    HistoryTable,
    UpsertTable,
)
from tallyward.storage.table import Table
from tallyward.storage.warehouse import Warehouse

_SCD2_METADATA_SCHEMA = build_schema(
    _source_system=TEXT,
    _row_hash=TEXT,
    _is_quarantined=BOOLEAN,
    is_current=BOOLEAN,
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
)

DEPARTMENTS = build_schema(
    build_string_schema("dept_id", "src_dept_id", "dept_name", "_source_system"),
    _silver_updated_at=TIMESTAMP,
    _is_quarantined=BOOLEAN,
)
PROCEDURE_CODES = build_schema(
    CPT_CODES, _silver_updated_at=TIMESTAMP, _is_quarantined=BOOLEAN
)
CLAIMS = build_schema(
    build_string_schema(
        "claim_id",
        "src_claim_id",
        "transaction_id",
        "patient_id",
        "encounter_id",
        "provider_id",
        "dept_id",
    ),
    service_date=DATE,
    claim_date=DATE,
    payor_id=TEXT,
    claim_amount=DOUBLE,
    paid_amount=DOUBLE,
    claim_status=TEXT,
    payor_type=TEXT,
    deductible=DOUBLE,
    coinsurance=DOUBLE,
    copay=DOUBLE,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    _source_system=TEXT,
    _silver_updated_at=TIMESTAMP,
    _is_quarantined=BOOLEAN,
)
PROVIDERS = build_schema(
    build_string_schema(
        "provider_sk", "provider_id", "src_provider_id", "dept_id", "npi"
    ),
    build_string_schema("first_name", "last_name", "specialization"),
    _SCD2_METADATA_SCHEMA,
)
PATIENTS = build_schema(
    build_string_schema("patient_sk", "patient_id", "src_patient_id", "ssn_hash"),
    build_schema(date_of_birth=DATE),
    build_string_schema(
        "first_name", "last_name", "middle_name", "phone_number", "address", "gender"
    ),
    build_schema(updated_at=TIMESTAMP),
    _SCD2_METADATA_SCHEMA,
)
ENCOUNTERS = build_schema(
    build_string_schema(
        "encounter_id",
        "src_encounter_id",
        "patient_id",
        "dept_id",
        "provider_id",
        "encounter_type",
    ),
    encounter_date=DATE,
    procedure_code=TEXT,
    created_at=TIMESTAMP,
    _is_quarantined=BOOLEAN,
    _source_system=TEXT,
    _silver_updated_at=TIMESTAMP,
)
TRANSACTIONS = build_schema(
    build_string_schema(
        "transaction_id",
        "src_transaction_id",
        "dept_id",
        "provider_id",
        "claim_id",
        "patient_id",
    ),
    build_string_schema(
        "encounter_id",
        "medicare_id",
        "medicaid_id",
        "payor_id",
        "icd_code",
        "procedure_code",
    ),
    build_string_schema("visit_type", "line_of_business", "amount_type"),
    amount=DOUBLE,
    paid_amount=DOUBLE,
    service_date=DATE,
    visit_date=DATE,
    paid_date=DATE,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    _source_system=TEXT,
    _is_quarantined=BOOLEAN,
    _silver_updated_at=TIMESTAMP,
)


def open_departments(warehouse: Warehouse) -> Table:
    return warehouse.open(Table, "silver/departments", DEPARTMENTS)


def cpt_codes(warehouse: Warehouse) -> UpsertTable:
    return warehouse.open(
        UpsertTable, "silver/cpt_codes", PROCEDURE_CODES, keys=["cpt_codes"]
    )


def open_rejected_cpt_codes(warehouse: Warehouse) -> AppendOnlyTable:
    """Open the table of codes with conflicting rows in a release. `variants` counts the distinct rows."""
    schema = build_schema(cpt_codes=TEXT, loaded_at=TIMESTAMP, variants=LONG)
    return warehouse.open(
        AppendOnlyTable,
        "silver/rejected_cpt_codes",
        schema,
        keys=["cpt_codes", "loaded_at"],
    )


def claims(warehouse: Warehouse) -> UpsertTable:
    return warehouse.open(
        UpsertTable, "silver/claims", CLAIMS, keys=["src_claim_id", "_source_system"]
    )


def open_providers(warehouse: Warehouse) -> HistoryTable:
    return warehouse.open(
        HistoryTable,
        "silver/providers",
        PROVIDERS,
        keys=["src_provider_id", "_source_system"],
    )


def open_patients(warehouse: Warehouse) -> HistoryTable:
    return warehouse.open(
        HistoryTable,
        "silver/patients",
        PATIENTS,
        keys=["src_patient_id", "_source_system"],
    )


def _facts(
    warehouse: Warehouse,
    name: str,
    schema: StructType,
    id_column: str,
    date_column: str,
) -> FactTable:
    """Open a fact table that supports pruning by hospital and date. Monthly partitions would fragment daily batches."""
    keys = [id_column, "_source_system"]
    return warehouse.open(
        FactTable,
        name,
        schema,
        keys=keys,
        partition_by=["_source_system"],
        sort_by=[date_column],
    )


def open_encounters(warehouse: Warehouse) -> FactTable:
    return _facts(
        warehouse, "silver/encounters", ENCOUNTERS, "src_encounter_id", "encounter_date"
    )


def open_transactions(warehouse: Warehouse) -> FactTable:
    return _facts(
        warehouse,
        "silver/transactions",
        TRANSACTIONS,
        "src_transaction_id",
        "service_date",
    )


def read_silver(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a silver table without creating it. Raise `FileNotFoundError` if it has never been written."""
    table = warehouse.table(f"silver/{table_name}")
    if table.is_unwritten():
        raise FileNotFoundError(f"no load has written the table at {table.path}")
    return table.read()
