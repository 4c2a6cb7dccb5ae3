"""Predict 30-day readmission risk for admitted patients."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    log1p,
    unix_date,
    when,
    zeroifnull,
)

from tallyward.analytics.care import READMISSION_DAYS, is_admission
from tallyward.functions.dates import epoch_ms_date
from tallyward.models import classifier
from tallyward.operators.skew import skew_join, profile_key_skew
from tallyward.sources.raw import RawTables
from tallyward.sources.records import PATIENT_KEY, read_encounters
from tallyward.storage.warehouse import Warehouse
from tallyward.storage.workspace import materialize, materialize_with_count

MODEL_PATH = "models/readmission_risk"

_FEATURES = [
    "log_visits",
    "log_admissions",
    "is_readmission",
    "decades_of_age",
    "lacks_age",
]
_DAYS_PER_YEAR = 365
# Sentinel value the hospitals use for an unknown date of birth.
_DEFAULT_BIRTH_DATE = date(1900, 1, 1)


def build_admission_features(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each admission with its `label` and features from the patient's age and prior year of encounters."""
    projected = encounters.select(
        "encounterid",
        *PATIENT_KEY,
        "encounter_date",
        is_admission().alias("is_admission")
    )
    visits, visit_count = materialize_with_count(projected)
    patient_day_key = [*PATIENT_KEY, "encounter_date"]
    # Aggregate to one row per patient and day so the date range bounds each window partition, even for hot keys.
    daily_counts = visits.groupBy(*patient_day_key).agg(
        count("*").alias("visits"), count_if("is_admission").alias("stays")
    )
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy(
        unix_date("encounter_date")
    )

    def rolling_sum(column: str, start_offset: int, end_offset: int) -> Column:
        return zeroifnull(
            F.sum(column).over(patient_window.rangeBetween(start_offset, end_offset))
        )

    history = daily_counts.withColumns(
        {
            "label": (rolling_sum("stays", 1, READMISSION_DAYS) > 0).cast("int"),
            "log_visits": log1p(rolling_sum("visits", -_DAYS_PER_YEAR, -1)),
            "log_admissions": log1p(rolling_sum("stays", -_DAYS_PER_YEAR, -1)),
            "is_readmission": (rolling_sum("stays", -READMISSION_DAYS, -1) > 0).cast(
                "int"
            ),
        }
    ).filter("stays > 0")
    birth_dates = patients.select(*PATIENT_KEY, epoch_ms_date("dob").alias("born"))

    admissions = visits.filter("is_admission")
    skew_profiles = profile_key_skew(
        admissions, patient_day_key, PATIENT_KEY, row_count=visit_count
    )
    for lookup, skew_profile in zip((history, birth_dates), skew_profiles, strict=True):
        admissions = skew_join(
            admissions, lookup, skew_profile, spread_by=["encounterid"]
        )
    age_years = datediff("encounter_date", "born") / _DAYS_PER_YEAR
    valid_age = when((col("born") > _DEFAULT_BIRTH_DATE) & (age_years >= 0), age_years)
    features = admissions.withColumns(
        {"decades_of_age": valid_age / 10, "lacks_age": valid_age.isNull().cast("int")}
    )
    return features.select(
        "datasource", "encounterid", "encounter_date", "label", *_FEATURES
    )


def score_admissions(
    warehouse: Warehouse, encounters: DataFrame, patients: DataFrame
) -> DataFrame:
    """Predict the `risk` of each admission in `encounters` using the model saved in the warehouse."""
    scored = classifier.predict(
        classifier.load(warehouse, MODEL_PATH),
        build_admission_features(encounters, patients),
        "risk",
    )
    return scored.select("datasource", "encounterid", "risk")


def readmission_risk_model(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    train_before: date = date(2025, 6, 1),
    score_from: date = date(2025, 7, 1),
    score_through: date = date(2025, 11, 30),
) -> DataFrame:
    """Predict at admission whether the patient will be readmitted within 30 days.

    The one-month gap between training and scoring keeps training labels from leaking outcomes of the scoring period.
    """
    patients = RawTables(spark, raw_folder).current("patients")
    examples = materialize(
        build_admission_features(read_encounters(spark, raw_folder), patients)
    )
    training = examples.filter(col("encounter_date") < train_before)
    held_out = examples.filter(
        col("encounter_date").between(score_from, score_through)
    ).drop("encounter_date")
    warehouse = Warehouse.at(spark, warehouse_folder)
    return classifier.train_and_score(
        warehouse, MODEL_PATH, training, held_out, _FEATURES, "risk"
    )
