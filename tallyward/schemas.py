"""Explicit schemas for all external inputs. Readers never use schema inference."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyward.hospitals import HOSPITAL_A, HOSPITAL_B, HOSPITALS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TEXT_ARRAY = ArrayType(TEXT)
DATE_ARRAY = ArrayType(DATE)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_string_schema(*names: str) -> StructType:
    return build_schema(**dict.fromkeys(names, TEXT))


# Hospital source tables. The first column of each is its natural key within the hospital.
DEPARTMENTS = build_string_schema("deptid", "name")
PROVIDERS = build_schema(
    build_string_schema(
        "providerid", "firstname", "lastname", "specialization", "deptid"
    ),
    npi=LONG,
)
_PATIENT_DETAILS = build_schema(
    ssn=TEXT, phonenumber=TEXT, gender=TEXT, dob=LONG, address=TEXT, modifieddate=LONG
)
PATIENTS = build_schema(
    build_string_schema("patientid", "firstname", "lastname", "middlename"),
    _PATIENT_DETAILS,
)
HOSPITAL_B_PATIENTS = build_schema(
    build_string_schema("id", "f_name", "l_name", "m_name"), _PATIENT_DETAILS
)
ENCOUNTERS = build_schema(
    encounterid=TEXT,
    patientid=TEXT,
    encounterdate=LONG,
    encountertype=TEXT,
    providerid=TEXT,
    departmentid=TEXT,
    procedurecode=INT,
    inserteddate=LONG,
    modifieddate=LONG,
)
TRANSACTIONS = build_schema(
    transactionid=TEXT,
    encounterid=TEXT,
    patientid=TEXT,
    providerid=TEXT,
    deptid=TEXT,
    visitdate=LONG,
    servicedate=LONG,
    paiddate=LONG,
    visittype=TEXT,
    amount=DOUBLE,
    amounttype=TEXT,
    paidamount=DOUBLE,
    claimid=TEXT,
    payorid=TEXT,
    procedurecode=INT,
    icdcode=TEXT,
    lineofbusiness=TEXT,
    medicaidid=TEXT,
    medicareid=TEXT,
    insertdate=LONG,
    modifieddate=LONG,
)

# Source columns stored as epoch milliseconds (since 1970-01-01 UTC).
EPOCH_MS_COLUMNS = frozenset(
    {
        "dob",
        "encounterdate",
        "insertdate",
        "inserteddate",
        "modifieddate",
        "paiddate",
        "servicedate",
        "visitdate",
    }
)

# The warehouse's canonical schema for each source table, which matches hospital A's.
SOURCE_TABLES = {
    "departments": DEPARTMENTS,
    "providers": PROVIDERS,
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "transactions": TRANSACTIONS,
}
# Small tables are extracted in full; the others are extracted incrementally.
FULL_LOAD_TABLES = frozenset({"departments", "providers"})

# Hospital-specific source schemas, keyed by (hospital, table name).
SchemaMapping = Mapping[tuple[str, str], StructType]
SOURCE_SCHEMAS = {
    (hospital, table): schema
    for hospital in HOSPITALS
    for table, schema in SOURCE_TABLES.items()
}
SOURCE_SCHEMAS[HOSPITAL_B.name, "patients"] = HOSPITAL_B_PATIENTS
PATIENT_TABLES = {HOSPITAL_A.name: "patients_a", HOSPITAL_B.name: "patients_b"}

# CSV columns are read as strings to preserve leading zeros and malformed values.
CLAIMS = build_string_schema(
    "claimid",
    "transactionid",
    "patientid",
    "encounterid",
    "providerid",
    "deptid",
    "servicedate",
    "claimdate",
    "payorid",
    "claimamount",
    "paidamount",
    "claimstatus",
    "payortype",
    "deductible",
    "coinsurance",
    "copay",
    "insertdate",
    "modifieddate",
)
CLAIM_DATES = ("servicedate", "claimdate", "insertdate", "modifieddate")
CLAIM_AMOUNTS = ("claimamount", "paidamount", "deductible", "coinsurance", "copay")
CPT_CODES = build_string_schema(
    "procedure_code_category", "cpt_codes", "procedure_code_descriptions", "code_status"
)
LOAD_CONFIG = build_string_schema(
    "database_name",
    "datasource",
    "tablename",
    "loadtype",
    "watermark",
    "is_active",
    "targetpath",
)

AUDIT_LOG = build_schema(
    data_source=TEXT,
    tablename=TEXT,
    load_type=TEXT,
    record_count=LONG,
    load_timestamp=TIMESTAMP,
    status=TEXT,
)
REGISTRY_RESPONSES = build_schema(
    npi=LONG,
    lookup_date=DATE,
    fetched_at=TIMESTAMP,
    http_status=INT,
    response_body=TEXT,
)
LANDING_LINES = build_string_schema("file_path", "line_text")


def get_id_column(table: str) -> str:
    """Return the name of the column that identifies a source table's records within a hospital."""
    return SOURCE_TABLES[table].names[0]


def get_watermark_columns(schema: StructType) -> set[str]:
    """Return the names of the columns that can serve as a watermark."""
    return {
        field.name
        for field in schema
        if is_epoch_ms(field) or field.dataType in (DATE, TIMESTAMP)
    }


def is_epoch_ms(field: StructField) -> bool:
    return field.name in EPOCH_MS_COLUMNS and field.dataType == LONG
