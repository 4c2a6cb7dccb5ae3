"""Transformations that compute the five marts from the silver tables.

Quarantined rows and expired SCD2 versions are excluded. Transactions with an unmatched provider,
department or claim are retained. The summary marts aggregate the facts by id before joining names,
so even a provider or department with a third of all charges is reduced to a few rows, avoiding join skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    first,
    struct,
    try_divide,
)

from tallyward.functions.dates import month_label
from tallyward.operators.dedup import first_per_key
from tallyward.operators.skew import (
    KeySkewProfile,
    join_salted,
    skew_join,
    profile_key_skew,
    add_salt,
)
from tallyward.sources.records import APPROVED

_SOURCE_COLUMN = "_source_system"
_PROVIDER_KEY = ["provider_id", _SOURCE_COLUMN]
_DEPARTMENT_KEY = ["dept_id", _SOURCE_COLUMN]
_PATIENT_KEY = ["patient_id", _SOURCE_COLUMN]
_ENCOUNTER_KEY = ["encounter_id", _SOURCE_COLUMN]
_CLAIM_KEY = ["claim_id", _SOURCE_COLUMN]
_CLAIM_METRICS = ["total_claims", "successful_claims", "claim_success_rate"]
_MAX_BROADCAST_BYTES = 32 << 20


def _exclude_quarantined(df: DataFrame) -> DataFrame:
    return df.filter("NOT _is_quarantined")


def _valid_with_report_month(transactions: DataFrame) -> DataFrame:
    return _exclude_quarantined(transactions).withColumn(
        "report_month", month_label("service_date")
    )


def _get_current_records(
    history: DataFrame, key_columns: Sequence[str], source_id_column: str
) -> DataFrame:
    """Return one current version per global key, even if two source ids share it, to prevent join fan-out."""
    return first_per_key(
        _exclude_quarantined(history).filter("is_current"),
        key_columns,
        source_id_column,
    )


def _provider_names(providers: DataFrame) -> DataFrame:
    return _get_current_records(providers, _PROVIDER_KEY, "src_provider_id").selectExpr(
        *_PROVIDER_KEY,
        "first_name AS provider_first_name",
        "last_name AS provider_last_name",
        "concat(first_name, ' ', last_name) AS provider_full_name",
        "specialization",
    )


def _department_names(departments: DataFrame) -> DataFrame:
    return (
        _exclude_quarantined(departments)
        .groupBy(*_DEPARTMENT_KEY)
        .agg(F.min("dept_name").alias("dept_name"))
    )


def _aggregate_with_claim_metrics(
    facts: DataFrame, claims: DataFrame, group_by: list[str], *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per group, plus the matched claim count, approved claim count and success rate.

    The facts are scanned once. The join co-locates each claim's rows, so they are partially aggregated before
    the next shuffle.
    """
    outcomes = _exclude_quarantined(claims).select(
        *_CLAIM_KEY, col("claim_status").eqNullSafe(APPROVED).alias("succeeded")
    )
    with_outcomes = skew_join(facts, outcomes, _CLAIM_KEY, spread_by=["transaction_id"])
    metrics = with_outcomes.groupBy(*group_by).agg(
        *aggregates,
        # Distinct counts that differ only in their filters share one shuffled row per claim.
        expr(
            "count(DISTINCT claim_id) FILTER (WHERE succeeded IS NOT NULL) AS total_claims"
        ),
        expr("count(DISTINCT claim_id) FILTER (WHERE succeeded) AS successful_claims"),
    )
    return metrics.withColumn(
        "claim_success_rate", try_divide("successful_claims", "total_claims") * 100
    )


def _with_visit_details(
    facts: DataFrame,
    claims: DataFrame,
    encounters: DataFrame,
    skew_profiles: Sequence[KeySkewProfile],
) -> DataFrame:
    """Return the facts enriched with claim and encounter details, salted and partitioned for the patient join.

    Only id columns are shuffled for the claims join, and only one row per visit for the encounters join.
    The details are then unioned with the facts and propagated to them with a window function, so the
    full-width fact rows are shuffled only once, by patient.
    """
    claim_skew, encounter_skew, patient_skew = skew_profiles
    visit_key = [*patient_skew.join_columns, "claim_id", "encounter_id"]
    transaction_key = ["transaction_id"]
    claim_columns = ["claim_status", "claim_date", "claim_amount"]
    encounter_columns = ["encounter_date", "encounter_type"]

    fact_ids = facts.select(*_PATIENT_KEY, "claim_id", "encounter_id", *transaction_key)
    with_claims = skew_join(
        fact_ids,
        _exclude_quarantined(claims).select(*_CLAIM_KEY, *claim_columns),
        claim_skew,
        spread_by=transaction_key,
    )
    visits = add_salt(
        with_claims, patient_skew, spread_by=transaction_key
    ).dropDuplicates(visit_key)
    with_encounters = skew_join(
        visits,
        _exclude_quarantined(encounters).select(*_ENCOUNTER_KEY, *encounter_columns),
        encounter_skew,
        spread_by=transaction_key,
    )
    details = with_encounters.select(
        *fact_ids.columns, struct(*claim_columns, *encounter_columns).alias("_details")
    )

    unioned = add_salt(
        facts.unionByName(details, allowMissingColumns=True),
        patient_skew,
        spread_by=transaction_key,
    )
    visit_details = first("_details", ignorenulls=True).over(
        Window.partitionBy(*visit_key)
    )
    enriched = unioned.repartition(*patient_skew.join_columns).withColumn(
        "_shared", visit_details
    )
    return enriched.filter("_details IS NULL").select(
        *unioned.drop("_details").columns, "_shared.*"
    )


def _with_procedures(
    facts: DataFrame, cpt_codes: DataFrame, procedure_skew: KeySkewProfile
) -> DataFrame:
    """Add procedure details. Broadcast the CPT lookup if it is small, as expected; otherwise use a skew join."""
    procedures = _exclude_quarantined(cpt_codes).selectExpr(
        "cpt_codes AS procedure_code",
        "procedure_code_category",
        "procedure_code_descriptions AS procedure_description",
    )
    (size_bytes,) = procedures.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).first()
    if size_bytes <= _MAX_BROADCAST_BYTES:
        return facts.join(broadcast(procedures), "procedure_code", "left")
    return skew_join(facts, procedures, procedure_skew, spread_by=["transaction_id"])


def provider_department_charge(
    transactions: DataFrame, providers: DataFrame, departments: DataFrame
) -> DataFrame:
    """Sum charges per provider and department, using the provider's current attributes."""
    charges = (
        _exclude_quarantined(transactions)
        .groupBy(*_PROVIDER_KEY, "dept_id")
        .agg(F.sum("amount").alias("total_charge_amount"))
    )
    return (
        charges.join(_provider_names(providers), _PROVIDER_KEY, "left")
        .join(_department_names(departments), _DEPARTMENT_KEY, "left")
        .select(
            "provider_id",
            "provider_first_name",
            "provider_last_name",
            "provider_full_name",
            "specialization",
            "dept_id",
            "dept_name",
            _SOURCE_COLUMN,
            "total_charge_amount",
        )
    )


def patient_history(
    transactions: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    cpt_codes: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """Return one denormalized row per transaction, with its patient, visit, procedure and claim details."""
    facts = _exclude_quarantined(transactions).withColumnRenamed(
        "amount", "transaction_amount"
    )
    current_patients = _get_current_records(
        patients, _PATIENT_KEY, "src_patient_id"
    ).selectExpr(
        *_PATIENT_KEY,
        "ssn_hash",
        "date_of_birth",
        "phone_number",
        "gender",
        "address",
        "first_name AS patient_first_name",
        "last_name AS patient_last_name",
        "concat(first_name, ' ', last_name) AS patient_full_name",
    )
    *skew_profiles, procedure_skew = profile_key_skew(
        facts, _CLAIM_KEY, _ENCOUNTER_KEY, _PATIENT_KEY, ["procedure_code"]
    )
    facts = join_salted(
        _with_visit_details(facts, claims, encounters, skew_profiles),
        current_patients,
        skew_profiles[-1],
    )
    return _with_procedures(facts, cpt_codes, procedure_skew).select(
        "patient_id",
        "ssn_hash",
        "date_of_birth",
        "patient_first_name",
        "patient_last_name",
        "patient_full_name",
        "phone_number",
        "gender",
        "address",
        "encounter_id",
        "encounter_date",
        "encounter_type",
        "transaction_id",
        "service_date",
        "visit_type",
        "visit_date",
        "icd_code",
        "line_of_business",
        "procedure_code",
        "procedure_code_category",
        "procedure_description",
        "claim_id",
        "claim_status",
        "claim_date",
        "amount_type",
        "transaction_amount",
        "paid_amount",
        "claim_amount",
        _SOURCE_COLUMN,
    )


def provider_performance(
    transactions: DataFrame, providers: DataFrame, claims: DataFrame
) -> DataFrame:
    """Aggregate encounters, billed amount and claim metrics per provider and service month."""
    aggregates = count_distinct("encounter_id").alias("total_encounters"), F.sum(
        "amount"
    ).alias("total_billed_amount")
    return (
        _aggregate_with_claim_metrics(
            _valid_with_report_month(transactions),
            claims,
            [*_PROVIDER_KEY, "report_month"],
            *aggregates,
        )
        .join(_provider_names(providers), _PROVIDER_KEY, "left")
        .select(
            "provider_id",
            "provider_first_name",
            "provider_last_name",
            "specialization",
            "report_month",
            _SOURCE_COLUMN,
            "total_encounters",
            "total_billed_amount",
            *_CLAIM_METRICS,
        )
    )


def department_analytics(transactions: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate patient volume, encounters and revenue per department and service month."""
    totals = (
        _valid_with_report_month(transactions)
        .groupBy(*_DEPARTMENT_KEY, "report_month")
        .agg(
            count_distinct("patient_id").alias("patient_volume"),
            count_distinct("encounter_id").alias("total_encounters"),
            F.sum("paid_amount").alias("total_revenue"),
        )
    )
    return totals.join(_department_names(departments), _DEPARTMENT_KEY, "left").select(
        "dept_id",
        "dept_name",
        "report_month",
        _SOURCE_COLUMN,
        "patient_volume",
        "total_encounters",
        "total_revenue",
    )


def financial_metrics(transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate revenue, billing, balance due and claim metrics per hospital, line of business and service month."""
    return _aggregate_with_claim_metrics(
        _valid_with_report_month(transactions),
        claims,
        ["report_month", _SOURCE_COLUMN, "line_of_business"],
        F.sum("paid_amount").alias("total_revenue"),
        F.sum("amount").alias("total_billed"),
        (F.sum("amount") - F.sum("paid_amount")).alias("outstanding_balance"),
    )
