"""Builders for small raw tables. All names, numbers and addresses in the tests are synthetic."""

import csv
import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward import schemas
from tallyward.schemas import DATE, TEXT, build_schema
from tallyward.storage.workspace import create_control_df

A, B = "hospital_a", "hospital_b"

_EXTRACT_METADATA_SCHEMA = build_schema(datasource=TEXT, load_date=DATE)
RAW_SCHEMAS = {
    "departments": build_schema(schemas.DEPARTMENTS, _EXTRACT_METADATA_SCHEMA),
    "providers": build_schema(schemas.PROVIDERS, _EXTRACT_METADATA_SCHEMA),
    "patients_a": build_schema(schemas.PATIENTS, load_date=DATE),
    "patients_b": build_schema(schemas.HOSPITAL_B_PATIENTS, load_date=DATE),
    "encounters": build_schema(schemas.ENCOUNTERS, _EXTRACT_METADATA_SCHEMA),
    "billing_transactions": build_schema(
        schemas.TRANSACTIONS, _EXTRACT_METADATA_SCHEMA
    ),
    "claims": build_schema(schemas.CLAIMS, file_name=TEXT, load_date=DATE),
    "cpt_catalog": build_schema(schemas.CPT_CODES, load_date=DATE),
    "load_config": schemas.LOAD_CONFIG,
    "npi_responses": schemas.REGISTRY_RESPONSES,
    "audit_log": schemas.AUDIT_LOG,
    "landing_lines": schemas.LANDING_LINES,
}
_HOSPITAL_B_COLUMN_MAP = dict(
    zip(schemas.PATIENTS.names, schemas.HOSPITAL_B_PATIENTS.names, strict=True)
)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def epoch_ms(text: str, offset_days: int = 0) -> int:
    return (
        parse_utc(text) + timedelta(days=offset_days) - parse_utc("1970-01-01")
    ) // timedelta(milliseconds=1)


def _make_row(defaults: dict, loaded: str, changes: dict) -> dict:
    assert (
        changes.keys() <= defaults.keys()
    ), f"unknown columns {changes.keys() - defaults.keys()}"
    return {**defaults, **changes, "load_date": parse_date(loaded)}


def department(
    deptid: str | None = "D1", loaded: str = "2025-01-01", **changes
) -> dict:
    return _make_row(
        {"deptid": deptid, "name": "Surgery", "datasource": A}, loaded, changes
    )


def provider(providerid: str = "H1-P1", loaded: str = "2025-01-01", **changes) -> dict:
    person = {
        "providerid": providerid,
        "firstname": "Ana",
        "lastname": "Roe",
        "datasource": A,
    }
    return _make_row(
        person | {"specialization": "Surgery", "deptid": "D1", "npi": 9000000007},
        loaded,
        changes,
    )


def patient(patientid: str = "HOSP1001", loaded: str = "2025-01-02", **changes) -> dict:
    """Build a patient row using hospital A's column names, even for hospital B's table."""
    person = {
        "patientid": patientid,
        "firstname": "Ben",
        "lastname": "Doe",
        "middlename": None,
        "gender": "Male",
    }
    details = {
        "ssn": "900-11-2222",
        "phonenumber": "555-010-0001",
        "dob": epoch_ms("1980-05-17"),
        "address": "1 Test Row",
    }
    return _make_row(
        person | details | {"modifieddate": epoch_ms(loaded, -1)}, loaded, changes
    )


def encounter(encounterid: str = "E1", loaded: str = "2025-01-02", **changes) -> dict:
    ids = {
        "encounterid": encounterid,
        "patientid": "HOSP1001",
        "providerid": "P1",
        "departmentid": "D1",
    }
    dates = dict.fromkeys(
        ["encounterdate", "inserteddate", "modifieddate"], epoch_ms(loaded, -1)
    )
    return _make_row(
        ids
        | dates
        | {"encountertype": "Outpatient", "procedurecode": 10001, "datasource": A},
        loaded,
        changes,
    )


def transaction(
    transactionid: str = "T1", loaded: str = "2025-01-02", **changes
) -> dict:
    ids = {
        "transactionid": transactionid,
        "encounterid": "E1",
        "patientid": "HOSP1001",
        "providerid": "P1",
    }
    ids |= {
        "deptid": "D1",
        "claimid": "C1",
        "payorid": "PAY1",
        "medicaidid": "NONE",
        "medicareid": "NONE",
    }
    dates = dict.fromkeys(
        ["visitdate", "servicedate", "paiddate", "insertdate", "modifieddate"],
        epoch_ms(loaded, -1),
    )
    categories = {
        "visittype": "Urgent",
        "amounttype": "Facility",
        "icdcode": "A00.0",
        "lineofbusiness": "Commercial",
    }
    billing = {"amount": 100.0, "paidamount": 80.0, "procedurecode": 10001}
    return _make_row(
        ids | dates | categories | billing | {"datasource": A}, loaded, changes
    )


def claim(claimid: str | None = "C1", loaded: str = "2025-01-06", **changes) -> dict:
    ids = {
        "claimid": claimid,
        "transactionid": "T1",
        "patientid": "HOSP1001",
        "encounterid": "E1",
    }
    ids |= {
        "providerid": "P1",
        "deptid": "D1",
        "payorid": "PAY1",
        "file_name": f"hospital1_claims_{loaded}.csv",
    }
    values = dict.fromkeys(schemas.CLAIM_DATES, "2025-01-03") | dict.fromkeys(
        schemas.CLAIM_AMOUNTS, "100.00"
    )
    return _make_row(
        ids | values | {"claimstatus": "Approved", "payortype": "Private"},
        loaded,
        changes,
    )


def cpt_code(
    cpt_codes: str | None = "10001", loaded: str = "2025-01-01", **changes
) -> dict:
    attributes = {
        "procedure_code_category": "Surgery",
        "procedure_code_descriptions": "Stitches",
        "code_status": "Active",
    }
    return _make_row({"cpt_codes": cpt_codes} | attributes, loaded, changes)


def load(
    tablename: str | None,
    loadtype: str | None = "full",
    watermark: str | None = None,
    **changes,
) -> dict:
    table_config = {"datasource": A, "tablename": tablename, "is_active": "1"}
    return table_config | {"loadtype": loadtype, "watermark": watermark} | changes


def audit_entry(
    tablename: str, load_timestamp: str, data_source: str = A, record_count: int = 1
) -> dict:
    entry = {
        "data_source": data_source,
        "tablename": tablename,
        "record_count": record_count,
    }
    return entry | {
        "load_type": "incremental",
        "load_timestamp": parse_utc(load_timestamp),
        "status": "SUCCESS",
    }


def registry_body(enumeration_type: str | None = "NPI-1", **overrides) -> str:
    basic_fields = {
        "first_name": "ANA",
        "last_name": "ROE",
        "last_updated": "2020-01-01",
    } | overrides
    result = {
        "enumeration_type": enumeration_type,
        "basic": basic_fields,
        "taxonomies": [{"desc": "Surgeon"}, {"desc": "Other"}],
    }
    return json.dumps({"result_count": 1, "results": [result]})


def registry_response(
    npi: int = 9000000007, asked: str = "2025-07-01", **changes
) -> dict:
    response = {"http_status": 200, "response_body": registry_body()} | changes
    return {
        "npi": npi,
        "lookup_date": parse_date(asked),
        "fetched_at": parse_utc(f"{asked}T23:30:05.250"),
    } | response


def to_landing_line(row: dict) -> str:
    return json.dumps(
        {
            name: value
            for name, value in row.items()
            if name not in _EXTRACT_METADATA_SCHEMA.names
        }
    )


def append_raw_tables(raw_dir: Path, **tables: Iterable[dict]) -> str:
    """Append the given rows to each named raw table as a new Parquet file."""
    for name, rows in tables.items():
        if name == "patients_b":
            rows = [
                {
                    _HOSPITAL_B_COLUMN_MAP.get(column, column): value
                    for column, value in row.items()
                }
                for row in rows
            ]
        (raw_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[name]))
        pq.write_table(table, raw_dir / f"{name}.parquet" / f"{uuid4().hex}.parquet")
    return str(raw_dir)


def write_raw_tables(raw_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to `raw_dir`, using no rows for unspecified tables."""
    return append_raw_tables(raw_dir, **(dict.fromkeys(RAW_SCHEMAS, ()) | tables))


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_csv(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, schema.names, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return create_control_df(spark, rows, StructType.fromDDL(schema_ddl))
