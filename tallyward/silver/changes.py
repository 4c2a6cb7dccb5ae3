"""Change detection and point-in-time queries over provider and patient extracts.

Rows are deduplicated first, starting map-side, so each record has at most one row per day in any window.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tallyward.functions.checks import differing_fields, empty_string_array
from tallyward.functions.dates import epoch_ms_date
from tallyward.functions.text import sha256
from tallyward.sources.raw import RawTables
from tallyward.storage.workspace import materialize

_PROVIDER_TRACKED_COLUMNS = ("deptid", "firstname", "lastname", "npi", "specialization")
_PATIENT_KEY = ("patient_id", "datasource")


def build_provider_change_feed(extracts: DataFrame) -> DataFrame:
    """Return the providers added, changed or removed between each hospital's consecutive full extracts."""
    source_window = Window.partitionBy("datasource").orderBy("load_date")
    extract_dates = (
        extracts.select("datasource", "load_date")
        .distinct()
        .withColumns(
            {
                "extract_before": lag("load_date").over(source_window),
                "extract_after": lead("load_date").over(source_window),
            }
        )
    )
    provider_window = Window.partitionBy("providerid", "datasource").orderBy(
        "load_date"
    )
    provider_history = (
        extracts.select(
            "datasource",
            "providerid",
            "load_date",
            struct(*_PROVIDER_TRACKED_COLUMNS).alias("now"),
        )
        .distinct()
        .withColumns(
            {
                "before": lag("now").over(provider_window),
                "listed_before": lag("load_date").over(provider_window),
                "listed_after": lead("load_date").over(provider_window),
            }
        )
        # Materialize the extract dates so Spark knows the table is small enough to broadcast, avoiding a shuffle.
        .join(materialize(extract_dates), ["datasource", "load_date"])
    )

    def build_event(
        condition, change_type, date_column, previous_date_column, changed_columns
    ):
        date_fields = (
            col(date_column).alias("load_date"),
            col(previous_date_column).alias("previous_load_date"),
        )
        change_fields = (
            lit(change_type).alias("change_type"),
            changed_columns.alias("changed_columns"),
        )
        return when(condition, struct(*date_fields, *change_fields))

    is_added = expr("listed_before IS DISTINCT FROM extract_before")
    is_removed = expr("listed_after IS DISTINCT FROM extract_after")
    is_changed = expr("listed_before = extract_before AND before IS DISTINCT FROM now")
    differing_columns = differing_fields(
        col("before"), col("now"), _PROVIDER_TRACKED_COLUMNS
    )
    events = array(
        build_event(
            is_added, "ADDED", "load_date", "extract_before", empty_string_array()
        ),
        build_event(
            is_changed, "CHANGED", "load_date", "extract_before", differing_columns
        ),
        build_event(
            is_removed, "REMOVED", "extract_after", "load_date", empty_string_array()
        ),
    )
    changed_records = provider_history.filter(is_added | is_changed | is_removed)
    return changed_records.select(
        "datasource", "providerid", inline(array_compact(events))
    )


def get_patients_as_of(extracts: DataFrame, day: date) -> DataFrame:
    """Return each patient's latest record as of `day`, with the load date of its next change."""
    details = struct(
        col("firstname").alias("first_name"),
        col("lastname").alias("last_name"),
        epoch_ms_date("dob").alias("date_of_birth"),
        col("phonenumber").alias("phone_number"),
        "address",
        "gender",
    )
    patient_history = extracts.select(
        "datasource",
        col("patientid").alias("patient_id"),
        "load_date",
        details.alias("details"),
    )
    eligible_load_date = when(col("load_date") <= day, col("load_date"))
    is_later_change = (col("load_date") > day) & ~col("details").eqNullSafe(
        col("known")
    )
    patient_window = Window.partitionBy(*_PATIENT_KEY)
    return (
        patient_history.distinct()
        .withColumn("known", max_by("details", eligible_load_date).over(patient_window))
        .filter("known IS NOT NULL")
        .groupBy(*_PATIENT_KEY, "known")
        .agg(F.min(when(is_later_change, col("load_date"))).alias("next_change_date"))
        .select("datasource", "patient_id", "known.*", "next_change_date")
    )


def build_patient_audit_trail(extracts: DataFrame) -> DataFrame:
    """Return one row per attribute that changed since the patient's previous record. SSNs are hashed."""
    attributes = {
        "first_name": col("firstname"),
        "last_name": col("lastname"),
        "middle_name": col("middlename"),
        "ssn": sha256("ssn"),
        "phone_number": col("phonenumber"),
        "gender": col("gender"),
        "date_of_birth": epoch_ms_date("dob").cast("string"),
        "address": col("address"),
    }
    current_values = struct(
        *(value.alias(name) for name, value in attributes.items())
    ).alias("now")
    patient_history = extracts.select(
        "datasource", col("patientid").alias("patient_id"), "load_date", current_values
    ).distinct()
    stack_args = ", ".join(
        f"'{name}', before.{name}, now.{name}" for name in attributes
    )
    return (
        patient_history.withColumn(
            "before",
            lag("now").over(Window.partitionBy(*_PATIENT_KEY).orderBy("load_date")),
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "datasource",
            "patient_id",
            "load_date",
            f"stack({len(attributes)}, {stack_args}) AS (attribute_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def providers_snapshot_diff(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Derive a change feed, including deletions, from the full provider extracts."""
    return build_provider_change_feed(
        RawTables(spark, raw_folder).extracts("providers")
    )


def patients_as_of_date(
    spark: SparkSession, raw_folder: str, day: date = date(2024, 12, 31)
) -> DataFrame:
    """Reconstruct the patient dimension as of a given date."""
    return get_patients_as_of(RawTables(spark, raw_folder).extracts("patients"), day)


def patient_attribute_changes(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List patient attribute changes with their load date, old value and new value."""
    return build_patient_audit_trail(RawTables(spark, raw_folder).extracts("patients"))
