"""Conform source data to the warehouse schema: cast types and add global keys, hashes and quarantine flags.

Each transformation takes a batch of source rows with `datasource` and `loaded_at` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros

from tallyward import schemas
from tallyward.functions.dates import epoch_ms_date, epoch_ms_timestamp, midnight_utc
from tallyward.functions.keys import (
    claim_patient_key,
    global_key,
    patient_key,
    provider_key,
)
from tallyward.functions.text import hash_row, strict_amount, strict_date
from tallyward.quality.rules import is_quarantined


def _select_conformed_columns(
    batch: DataFrame, table: str, **columns: Column | str
) -> DataFrame:
    aliased_columns = (
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    )
    return batch.select(
        *aliased_columns, is_quarantined(table).alias("_is_quarantined")
    )


def _surrogate_key(
    id_column: str,
    source_column: str = "datasource",
    timestamp_column: str = "loaded_at",
) -> Column:
    """Hash a version's source, timestamp and ID into a deterministic key that is stable across retries and reruns."""
    return hash_row(
        source_column, unix_micros(timestamp_column).cast("string"), id_column
    )


def build_version_key(id_column: str) -> Column:
    """Build the surrogate key of a provider or patient version from its conformed columns."""
    return _surrogate_key(id_column, "_source_system", "effective_from")


def conform_departments(batch: DataFrame) -> DataFrame:
    return _select_conformed_columns(
        batch,
        "departments",
        dept_id=global_key("deptid"),
        src_dept_id="deptid",
        dept_name="name",
        _source_system="datasource",
        _silver_updated_at="loaded_at",
    )


def cpt_codes(batch: DataFrame) -> DataFrame:
    passthrough_columns = {name: name for name in schemas.CPT_CODES.names}
    return _select_conformed_columns(
        batch, "cpt_codes", **passthrough_columns, _silver_updated_at="loaded_at"
    )


def claims(batch: DataFrame) -> DataFrame:
    return _select_conformed_columns(
        batch,
        "claims",
        claim_id=global_key("claimid"),
        src_claim_id="claimid",
        transaction_id=global_key("transactionid"),
        patient_id=claim_patient_key("patientid"),
        encounter_id=global_key("encounterid"),
        provider_id=global_key("providerid"),
        dept_id=global_key("deptid"),
        service_date=strict_date("servicedate"),
        claim_date=strict_date("claimdate"),
        payor_id="payorid",
        claim_amount=strict_amount("claimamount"),
        paid_amount=strict_amount("paidamount"),
        claim_status="claimstatus",
        payor_type="payortype",
        deductible=strict_amount("deductible"),
        coinsurance=strict_amount("coinsurance"),
        copay=strict_amount("copay"),
        created_at=midnight_utc(strict_date("insertdate")),
        updated_at=midnight_utc(strict_date("modifieddate")),
        _source_system="datasource",
        _silver_updated_at="loaded_at",
    )


def conform_providers(batch: DataFrame) -> DataFrame:
    dept_id = global_key("deptid")
    npi = col("npi").cast("string")
    return _select_conformed_columns(
        batch,
        "providers",
        provider_sk=_surrogate_key("providerid"),
        provider_id=provider_key("providerid"),
        src_provider_id="providerid",
        dept_id=dept_id,
        npi=npi,
        first_name="firstname",
        last_name="lastname",
        specialization="specialization",
        _source_system="datasource",
        _row_hash=hash_row(dept_id, npi, "firstname", "lastname", "specialization"),
        effective_from="loaded_at",
    )


def conform_patients(batch: DataFrame) -> DataFrame:
    """Conform patient records, hashing the SSN so the plaintext value is never shuffled or stored."""
    date_of_birth = epoch_ms_date("dob")
    tracked_columns = [
        "firstname",
        "lastname",
        "middlename",
        "phonenumber",
        "address",
        "gender",
    ]
    return _select_conformed_columns(
        batch,
        "patients",
        patient_sk=_surrogate_key("patientid"),
        patient_id=patient_key("patientid"),
        src_patient_id="patientid",
        ssn_hash=hash_row("ssn"),
        date_of_birth=date_of_birth,
        first_name="firstname",
        last_name="lastname",
        middle_name="middlename",
        phone_number="phonenumber",
        address="address",
        gender="gender",
        updated_at=epoch_ms_timestamp("modifieddate"),
        _source_system="datasource",
        _row_hash=hash_row("ssn", date_of_birth.cast("string"), *tracked_columns),
        effective_from="loaded_at",
    )


def conform_encounters(batch: DataFrame) -> DataFrame:
    return _select_conformed_columns(
        batch,
        "encounters",
        encounter_id=global_key("encounterid"),
        src_encounter_id="encounterid",
        patient_id=patient_key("patientid"),
        dept_id=global_key("departmentid"),
        provider_id=global_key("providerid"),
        encounter_type="encountertype",
        encounter_date=epoch_ms_date("encounterdate"),
        procedure_code=col("procedurecode").cast("string"),
        created_at=epoch_ms_timestamp("inserteddate"),
        _source_system="datasource",
        _silver_updated_at="loaded_at",
    )


def conform_transactions(batch: DataFrame) -> DataFrame:
    return _select_conformed_columns(
        batch,
        "transactions",
        transaction_id=global_key("transactionid"),
        src_transaction_id="transactionid",
        dept_id=global_key("deptid"),
        provider_id=global_key("providerid"),
        claim_id=global_key("claimid"),
        patient_id=patient_key("patientid"),
        encounter_id=global_key("encounterid"),
        medicare_id="medicareid",
        medicaid_id="medicaidid",
        payor_id="payorid",
        icd_code="icdcode",
        procedure_code=col("procedurecode").cast("string"),
        visit_type="visittype",
        line_of_business="lineofbusiness",
        amount_type="amounttype",
        amount="amount",
        paid_amount="paidamount",
        service_date=epoch_ms_date("servicedate"),
        visit_date=epoch_ms_date("visitdate"),
        paid_date=epoch_ms_date("paiddate"),
        created_at=epoch_ms_timestamp("insertdate"),
        updated_at=epoch_ms_timestamp("modifieddate"),
        _source_system="datasource",
        _silver_updated_at="loaded_at",
    )
