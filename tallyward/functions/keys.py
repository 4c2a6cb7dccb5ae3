"""Warehouse-wide keys. Source ids collide across the two hospitals, so each id gets a hospital prefix.

The expressions read the hospital from the `datasource` column and return null for a null id.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, length, lit, replace, substr, when

from tallyward.hospitals import CLAIM_FILE_MARKER, HOSPITAL_A, HOSPITAL_B, Hospital


def _per_hospital(get_value: Callable[[Hospital], str]) -> Column:
    return when(col("datasource") == HOSPITAL_A.name, get_value(HOSPITAL_A)).otherwise(
        get_value(HOSPITAL_B)
    )


def global_key(column: str) -> Column:
    """Prefix a source id with its hospital code, e.g. 'ENC7' from hospital A becomes 'HA-ENC7'."""
    return concat(_per_hospital(lambda hospital: hospital.key_prefix), column)


def patient_key(column: str) -> Column:
    """Convert a source patient id to a global key, e.g. 'HOSP1007' from hospital A becomes 'HA-007'."""
    return replace(
        column,
        _per_hospital(lambda hospital: hospital.patient_prefix),
        _per_hospital(lambda hospital: hospital.key_prefix),
    )


def source_id(column: str) -> Column:
    """Recover the source id from a global key. Inverse of `global_key`."""
    return substr(
        column, length(_per_hospital(lambda hospital: hospital.key_prefix)) + 1
    )


def source_patient_id(column: str) -> Column:
    """Recover the source patient id from a global key. Inverse of `patient_key`."""
    return replace(
        column,
        _per_hospital(lambda hospital: hospital.key_prefix),
        _per_hospital(lambda hospital: hospital.patient_prefix),
    )


def claim_patient_key(column: str) -> Column:
    """Like `patient_key`, but infer the hospital from the id prefix, because insurers misattribute patients."""
    key = patient_id = col(column)
    for hospital in (HOSPITAL_A, HOSPITAL_B):
        hospital_key = replace(
            patient_id, lit(hospital.patient_prefix), lit(hospital.key_prefix)
        )
        key = when(
            patient_id.startswith(hospital.patient_prefix), hospital_key
        ).otherwise(key)
    return key


def provider_key(column: str) -> Column:
    """Convert a provider table id to a global key: 'H1-PROV7' becomes 'HA-PROV7', as does 'PROV7' in the facts."""
    return replace(
        column,
        _per_hospital(lambda hospital: hospital.provider_prefix),
        _per_hospital(lambda hospital: hospital.code),
    )


def listed_provider_id(column: str) -> Column:
    """Convert a fact's provider id to the provider table format, e.g. 'PROV7' from hospital A becomes 'H1-PROV7'."""
    return concat(
        _per_hospital(lambda hospital: f"{hospital.provider_prefix}-"), column
    )


def record_id(column: str) -> Column:
    """Qualify an id with its data source, keeping the source id readable, e.g. 'hospital_a:HOSP1007'."""
    return concat("datasource", lit(":"), column)


def hospital_of_claim_file(file_name: Column) -> Column:
    return when(file_name.contains(CLAIM_FILE_MARKER), HOSPITAL_A.name).otherwise(
        HOSPITAL_B.name
    )
