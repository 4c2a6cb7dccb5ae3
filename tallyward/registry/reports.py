"""Provider data quality reports: name mismatches, NPI rule violations and billing by validation status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from tallyward.functions.checks import matching_condition_names
from tallyward.functions.dates import month_label
from tallyward.functions.keys import listed_provider_id
from tallyward.functions.text import bare_letters, passes_luhn
from tallyward.operators.skew import skew_join
from tallyward.registry.responses import get_latest_responses
from tallyward.registry.validation import build_snapshot, validate_providers
from tallyward.sources.raw import RawTables
from tallyward.sources.records import get_accepted_transactions

_NPI_DIGITS = 10
# An NPI's Luhn check digit is computed with this card issuer prefix prepended.
_ISSUER_PREFIX = "80840"


def find_name_mismatches(validation: DataFrame) -> DataFrame:
    """Return providers whose names differ from the registry, marking accent and punctuation differences as FORMAT_ONLY."""
    mismatched = validation.filter("validation_status = 'NAME_MISMATCH'").selectExpr(
        "_source_system AS datasource",
        "providerid",
        "internal_npi AS npi",
        "internal_firstname AS firstname",
        "internal_lastname AS lastname",
        "npi_first_name",
        "npi_last_name",
    )
    first_differs = col("first_differs")
    last_differs = col("last_differs")
    mismatch_kind = (
        when(first_differs & last_differs, "BOTH_NAMES")
        .when(first_differs, "FIRST_NAME")
        .when(last_differs, "LAST_NAME")
        .otherwise("FORMAT_ONLY")
    )
    mismatch_flags = {
        "first_differs": bare_letters("firstname") != bare_letters("npi_first_name"),
        "last_differs": bare_letters("lastname") != bare_letters("npi_last_name"),
    }
    return mismatched.withColumns(mismatch_flags).select(
        *mismatched.columns, mismatch_kind.alias("mismatch_kind")
    )


def _normalize_name() -> Column:
    return struct(
        *(
            coalesce(upper(trim(column)), lit(""))
            for column in ("firstname", "lastname")
        )
    )


def find_npi_violations(providers: DataFrame) -> DataFrame:
    """Return one row per provider and violated NPI rule. The same person may use one NPI at both hospitals."""
    npi = col("npi")
    is_shared = F.min(_normalize_name()) != F.max(_normalize_name())
    shared_npis = (
        providers.filter(npi != 0)
        .groupBy("npi")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    has_valid_length = npi.between(10 ** (_NPI_DIGITS - 1), 10**_NPI_DIGITS - 1)
    has_valid_check_digit = passes_luhn(
        concat(lit(_ISSUER_PREFIX), npi.cast("string")),
        len(_ISSUER_PREFIX) + _NPI_DIGITS,
    )
    rules = {
        "MISSING": zeroifnull(npi) == 0,
        "BAD_LENGTH": (npi != 0) & ~has_valid_length,
        "BAD_CHECK_DIGIT": has_valid_length & ~has_valid_check_digit,
        "SHARED": col("is_shared"),
    }
    enriched_providers = skew_join(
        providers, shared_npis, ["npi"], spread_by=["providerid"]
    )
    return enriched_providers.select(
        "datasource",
        "providerid",
        explode(matching_condition_names(rules)).alias("rule_name"),
        "npi",
    )


def summarize_billing_by_validation_status(
    transactions: DataFrame, validation: DataFrame
) -> DataFrame:
    """Aggregate monthly billing by provider validation status. Charges are pre-aggregated before the join."""
    monthly_billing = transactions.groupBy(
        "datasource", "providerid", month_label("service_date").alias("report_month")
    ).agg(count("*").alias("transactions"), F.sum("amount").alias("billed"))
    statuses = validation.selectExpr(
        "_source_system AS datasource", "providerid", "validation_status"
    )
    return (
        monthly_billing.withColumn("providerid", listed_provider_id("providerid"))
        .join(statuses, ["datasource", "providerid"], "left")
        .fillna({"validation_status": "UNKNOWN_PROVIDER"})
        .groupBy("datasource", "report_month", "validation_status")
        .agg(
            count("*").alias("provider_count"),
            F.sum("transactions").alias("transaction_count"),
            F.sum("billed").alias("total_billed"),
        )
    )


def _get_latest_validation(raw: RawTables) -> DataFrame:
    providers = raw.current("providers")
    return validate_providers(
        providers,
        build_snapshot(providers, get_latest_responses(raw.registry_responses())),
    )


def provider_mismatch_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List providers whose names do not match the registry, flagging formatting-only differences."""
    return find_name_mismatches(_get_latest_validation(RawTables(spark, raw_folder)))


def provider_npi_quality_rules(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report NPIs that are missing, have an invalid length or check digit, or are shared by different people."""
    return find_npi_violations(RawTables(spark, raw_folder).current("providers"))


def unverified_provider_billing(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report monthly billed amounts by the provider's registry validation status."""
    raw = RawTables(spark, raw_folder)
    return summarize_billing_by_validation_status(
        get_accepted_transactions(raw.extracts("transactions")),
        _get_latest_validation(raw),
    )
