"""Readmission and retention reports. Windows run over a patient's distinct days or months, which bounds their size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lead, lower, trim, trunc, when

from tallyward.functions.dates import month_label, month_number
from tallyward.sources.records import PATIENT_KEY, read_encounters

READMISSION_DAYS = 30


def is_admission() -> Column:
    return lower(trim("encountertype")) == "inpatient"


def compute_readmission_rates(encounters: DataFrame) -> DataFrame:
    """Compute the share of admissions followed by a readmission 1 to 30 days later, per department and month."""
    patient_day_key = [*PATIENT_KEY, "encounter_date"]
    admissions = (
        encounters.filter(is_admission())
        .groupBy(*patient_day_key, "departmentid")
        .agg(count("*").alias("stays"))
    )
    next_admission_date = lead("encounter_date").over(
        Window.partitionBy(*PATIENT_KEY).orderBy("encounter_date")
    )
    gaps = (
        admissions.select(*patient_day_key)
        .distinct()
        .withColumn("gap", datediff(next_admission_date, "encounter_date"))
    )
    return (
        admissions.join(gaps, patient_day_key)
        .groupBy(
            "datasource",
            "departmentid",
            month_label("encounter_date").alias("report_month"),
        )
        .agg(
            F.sum("stays").alias("admission_count"),
            F.sum(
                when(col("gap") <= READMISSION_DAYS, col("stays")).otherwise(0)
            ).alias("readmitted_count"),
        )
        .withColumn(
            "readmission_rate", col("readmitted_count") / col("admission_count")
        )
    )


def compute_cohort_retention(encounters: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by the month of their first encounter."""
    active_months = encounters.select(
        *PATIENT_KEY, trunc("encounter_date", "month").alias("month")
    ).distinct()
    months_later = (month_number("month") - month_number("first_month")).alias(
        "months_later"
    )
    active_counts = (
        active_months.withColumn(
            "first_month", F.min("month").over(Window.partitionBy(*PATIENT_KEY))
        )
        .groupBy(
            "datasource", month_label("first_month").alias("cohort_month"), months_later
        )
        .agg(count("*").alias("active_patients"))
    )
    # Every patient is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_patients").over(
        Window.partitionBy("datasource", "cohort_month")
    )
    return active_counts.withColumn("cohort_size", cohort_size).selectExpr(
        "datasource",
        "cohort_month",
        "months_later",
        "cohort_size",
        "active_patients",
        "active_patients / cohort_size AS retention",
    )


def readmission_rate(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report each department's monthly 30-day readmission rate."""
    return compute_readmission_rates(read_encounters(spark, raw_folder))


def patient_cohort_retention(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report the share of each monthly patient cohort that returns in each later month."""
    return compute_cohort_retention(read_encounters(spark, raw_folder))
