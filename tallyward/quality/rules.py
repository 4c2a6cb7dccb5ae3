"""Not-null rules that determine whether a row is quarantined. Empty strings and zeros are valid."""

from pyspark.sql import Column

from tallyward import schemas
from tallyward.functions.checks import any_null


def _columns_except(schema, *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in schema.names if name not in excluded)


# Required columns by table, using source column names.
REQUIRED_COLUMNS = {
    "departments": ("deptid", "name"),
    "providers": ("firstname", "lastname", "specialization", "deptid", "npi"),
    "patients": ("firstname", "lastname", "gender", "dob"),
    "encounters": _columns_except(schemas.ENCOUNTERS, "inserteddate", "modifieddate"),
    "transactions": _columns_except(
        schemas.TRANSACTIONS, "paiddate", "paidamount", "insertdate", "modifieddate"
    ),
    "claims": ("claimid",),
    "cpt_codes": tuple(schemas.CPT_CODES.names),
}


def is_quarantined(table: str) -> Column:
    return any_null(REQUIRED_COLUMNS[table])
