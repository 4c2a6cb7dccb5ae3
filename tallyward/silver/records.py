"""Readers for non-quarantined silver rows, mapped back to the source column names and ids that reports use.

Patient ids that share a global key, such as 'HOSP17' and 'HA-7', are treated as one patient, as in the marts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyward.functions.dates import midnight_ms, utc_date
from tallyward.functions.keys import source_id, source_patient_id
from tallyward.silver.tables import read_silver
from tallyward.storage.warehouse import Warehouse


def _read_valid_rows(
    warehouse: Warehouse, table_name: str, **columns: Column | str
) -> DataFrame:
    valid_df = (
        read_silver(warehouse, table_name)
        .filter("NOT _is_quarantined")
        .withColumnRenamed("_source_system", "datasource")
    )
    projection = (
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    )
    return valid_df.select(
        *projection, "datasource", utc_date("_silver_updated_at").alias("load_date")
    )


def read_valid_transactions(warehouse: Warehouse) -> DataFrame:
    return _read_valid_rows(
        warehouse,
        "transactions",
        transactionid="src_transaction_id",
        encounterid=source_id("encounter_id"),
        patientid=source_patient_id("patient_id"),
        providerid=source_id("provider_id"),
        deptid=source_id("dept_id"),
        claimid=source_id("claim_id"),
        payorid="payor_id",
        service_date="service_date",
        servicedate=midnight_ms("service_date"),
        visittype="visit_type",
        amount="amount",
        amounttype="amount_type",
        paidamount="paid_amount",
        procedurecode=col("procedure_code").cast("int"),
        icdcode="icd_code",
        lineofbusiness="line_of_business",
    )


def read_valid_encounters(warehouse: Warehouse) -> DataFrame:
    return _read_valid_rows(
        warehouse,
        "encounters",
        encounterid="src_encounter_id",
        patientid=source_patient_id("patient_id"),
        providerid=source_id("provider_id"),
        departmentid=source_id("dept_id"),
        encounter_date="encounter_date",
        encountertype="encounter_type",
        procedurecode=col("procedure_code").cast("int"),
    )


def claims(warehouse: Warehouse) -> DataFrame:
    return _read_valid_rows(
        warehouse,
        "claims",
        claimid="src_claim_id",
        payorid="payor_id",
        payortype="payor_type",
        servicedate="service_date",
        claimdate="claim_date",
        modifieddate=utc_date("updated_at"),
        claimamount="claim_amount",
        paidamount="paid_amount",
        claimstatus="claim_status",
    )
