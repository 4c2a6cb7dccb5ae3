"""PII masking of patient data for recipients who must not be able to identify patients."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when, year

from tallyward.functions.dates import epoch_ms_date
from tallyward.functions.text import digits_of, hash_row
from tallyward.sources.raw import RawTables
from tallyward.storage.warehouse import Warehouse

# For demo runs only: anyone who knows the salt can brute-force the hashed identifiers.
DEMO_SALT = "demo-salt"

_logger = logging.getLogger(__name__)


def mask_patients(patients: DataFrame, salt: str) -> DataFrame:
    """Replace the patient ID and SSN with salted hashes, and drop names, contact details and the full birth date.

    SSNs are normalized to digits before hashing, so recipients can still link records across the two hospitals.
    """
    ssn = digits_of("ssn")
    return patients.select(
        hash_row(lit(salt), "datasource", "patientid").alias("patient_token"),
        "datasource",
        when(ssn != "", hash_row(lit(salt), ssn)).alias("ssn_token"),
        year(epoch_ms_date("dob")).alias("birth_year"),
        "gender",
    )


def patients_masked_export(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Export one row per patient, with direct identifiers removed or replaced by salted one-way hashes."""
    if salt == DEMO_SALT:
        _logger.warning(
            "The export uses the demo salt, which is public. Give a secret one before sharing it."
        )
    patients = RawTables(spark, raw_folder).current("patients")
    return Warehouse.at(spark, warehouse_folder).export(
        "exports/masked_patients", mask_patients(patients, salt)
    )
