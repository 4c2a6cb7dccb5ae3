"""Referential integrity and reconciliation checks for transactions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from tallyward.functions.keys import listed_provider_id
from tallyward.hospitals import HOSPITALS
from tallyward.operators.dedup import get_earliest_records
from tallyward.sources.raw import RawTables
from tallyward.sources.records import (
    CLAIM_KEY,
    get_accepted_transactions,
    get_latest_claims,
)


def count_orphans(
    references_df: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null and orphaned values per hospital and foreign key column.

    `parent_keys` maps each column to its known (datasource, id) pairs. Foreign and parent keys are
    counted by value in one aggregation, which avoids a join that hot keys could skew.
    """
    foreign_keys_df = references_df.unpivot(
        "datasource", list(parent_keys), "column_name", "value"
    ).withColumn("uses", lit(1))
    parent_key_dfs = (
        ids_df.toDF("datasource", "value").withColumns(
            {"column_name": lit(column), "uses": lit(0)}
        )
        for column, ids_df in parent_keys.items()
    )
    value_counts_df = (
        reduce(DataFrame.unionByName, parent_key_dfs, foreign_keys_df)
        .groupBy("datasource", "column_name", "value")
        .agg(
            F.sum("uses").alias("uses"),
            ((F.min("uses") > 0) & isnotnull("value")).alias("is_orphan"),
        )
    )
    summary_df = value_counts_df.groupBy("datasource", "column_name").agg(
        F.sum("uses").alias("transaction_count"),
        F.sum(expr("IF(value IS NULL, uses, 0)")).alias("null_count"),
        F.sum(expr("IF(is_orphan, uses, 0)")).alias("orphan_count"),
        count_if("is_orphan").alias("orphan_ids"),
    )
    return summary_df.filter("transaction_count > 0")


def reconcile_claims(transactions_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Compare each claim's amount with its billed charges, including unmatched records from either side."""
    billed_df = transactions_df.groupBy(*CLAIM_KEY).agg(
        count("*").alias("lines"), F.round(F.sum("amount"), 2).alias("billed_amount")
    )
    claimed_df = claims_df.selectExpr(
        *CLAIM_KEY, "claimamount AS claim_amount", "true AS is_claimed"
    )
    difference = F.round(col("claim_amount") - col("billed_amount"), 2)
    outcome = (
        when(isnull("is_claimed"), "NO_CLAIM")
        .when(isnull("lines"), "NO_TRANSACTIONS")
        .when(isnull("claim_amount"), "NO_AMOUNT")
        .when(difference == 0, "MATCHED")
        .otherwise("AMOUNT_DIFFERS")
    )
    return billed_df.join(claimed_df, CLAIM_KEY, "full").select(
        "datasource",
        "claimid",
        zeroifnull("lines").alias("transaction_count"),
        "billed_amount",
        "claim_amount",
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def summarize_invalid_code_billing(
    transactions_df: DataFrame, releases_df: DataFrame
) -> DataFrame:
    """Summarize charges billed under invalid procedure codes, per hospital and code.

    A code is invalid if it is retired or unlisted in the CPT release in effect on the service date.
    """
    # Safe to collect: at most one value per calendar day.
    release_days = lit(
        releases_df.agg(collect_set(unix_date("load_date"))).first()[0]
    ).cast("array<int>")
    effective_release = array_max(
        F.filter(release_days, lambda day: day <= unix_date("service_date"))
    )
    join_columns = [
        col("procedurecode").cast("string").alias("cpt_codes"),
        effective_release.alias("release"),
    ]
    billed_df = (
        transactions_df.select(
            "datasource", "procedurecode", "amount", "service_date", *join_columns
        )
        .groupBy("datasource", "procedurecode", "cpt_codes", "release")
        .agg(
            count("*").alias("charges"),
            F.sum("amount").alias("billed"),
            F.min("service_date").alias("first_day"),
            F.max("service_date").alias("last_day"),
        )
    )
    code_status_df = releases_df.groupBy(
        "cpt_codes", unix_date("load_date").alias("release")
    ).agg(bool_or(col("code_status").eqNullSafe("Retired")).alias("is_retired"))
    return (
        billed_df.join(code_status_df, ["cpt_codes", "release"], "left")
        .filter("is_retired IS NOT FALSE")
        .groupBy(
            "datasource",
            "procedurecode",
            expr("IF(is_retired, 'RETIRED', 'NOT_LISTED') AS problem"),
        )
        .agg(
            F.sum("charges").alias("transaction_count"),
            F.sum("billed").alias("total_billed"),
            F.min("first_day").alias("first_service_date"),
            F.max("last_day").alias("last_service_date"),
        )
    )


def orphan_reference_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count transaction foreign keys with no matching patient, provider, department, encounter, claim or code."""
    raw = RawTables(spark, raw_folder)
    normalized_keys = {
        "providerid": listed_provider_id("providerid"),
        "procedurecode": col("procedurecode").cast("string"),
    }
    references_df = get_earliest_records(
        raw.extracts("transactions"), "transactionid"
    ).withColumns(normalized_keys)
    parent_keys = {
        "patientid": raw.extracts("patients").select("datasource", "patientid"),
        "providerid": raw.extracts("providers").select("datasource", "providerid"),
        "deptid": raw.extracts("departments").select("datasource", "deptid"),
        "encounterid": raw.extracts("encounters").select("datasource", "encounterid"),
        "claimid": raw.claims().select("datasource", "claimid"),
        "procedurecode": raw.cpt_releases().select(
            explode(lit(list(HOSPITALS))), "cpt_codes"
        ),
    }
    return count_orphans(references_df, parent_keys)


def claim_transaction_reconciliation(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Reconcile each claim's amount with the charge lines billed under it, in both directions."""
    raw = RawTables(spark, raw_folder)
    return reconcile_claims(
        get_accepted_transactions(raw.extracts("transactions")),
        get_latest_claims(raw.claims()),
    )


def retired_code_billing(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Find charges billed under procedure codes that were retired or unlisted on the service date."""
    raw = RawTables(spark, raw_folder)
    return summarize_invalid_code_billing(
        get_accepted_transactions(raw.extracts("transactions")), raw.cpt_releases()
    )
