"""Claim analytics: status transitions, payor scorecards, denial recovery and audit sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lag,
    lit,
    median,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyward.functions.text import strict_date
from tallyward.sources.raw import RawTables
from tallyward.sources.records import (
    APPROVED,
    CLAIM_KEY,
    DENIED_STATUSES,
    PAID,
    get_latest_claims,
    read_claims,
)
from tallyward.storage.workspace import materialize

# Sampling splits each stratum's hash range into 2^16 buckets.
_BUCKET_BITS = 16


def compute_status_transitions(claim_history: DataFrame) -> DataFrame:
    """Compute the frequency and duration in days of each claim status transition.

    Rows are deduplicated first, so the window processes one row per claim, day and status.
    """
    status_history = claim_history.select(
        *CLAIM_KEY, strict_date("modifieddate"), "claimstatus"
    ).toDF(*CLAIM_KEY, "day", "status")
    claim_window = Window.partitionBy(*CLAIM_KEY).orderBy("day", "status")
    status_changes = (
        status_history.dropna()
        .distinct()
        .withColumn("from_status", lag("status").over(claim_window))
        .filter("from_status IS DISTINCT FROM status")
    )
    return (
        status_changes.withColumn(
            "days", datediff("day", lag("day").over(claim_window))
        )
        .filter("from_status IS NOT NULL")
        .groupBy("datasource", "from_status", col("status").alias("to_status"))
        .agg(
            count("*").alias("transition_count"),
            count_distinct("claimid").alias("claim_count"),
            avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )


def build_payor_scorecard(claims: DataFrame) -> DataFrame:
    """Summarize each payor's claim outcomes, paid-to-claimed ratio and median days to approval."""
    is_approved = col("claimstatus") == APPROVED
    has_valid_amounts = isnotnull("paidamount") & (col("claimamount") > 0)
    total_paid, total_claimed = (
        F.sum(when(has_valid_amounts, col(name)))
        for name in ("paidamount", "claimamount")
    )
    # Spark's exact median keeps one counter per distinct value, which is cheap for low-cardinality day counts.
    days_to_approval = when(is_approved, datediff("modifieddate", "claimdate"))
    return claims.groupBy("datasource", "payorid").agg(
        count("*").alias("claim_count"),
        count_if(is_approved).alias("approved_count"),
        count_if(col("claimstatus").isin(*DENIED_STATUSES)).alias("denied_count"),
        (count_if(is_approved) / count("*") * 100).alias("success_rate"),
        (total_paid / total_claimed).alias("paid_ratio"),
        median(days_to_approval).alias("median_days_to_approval"),
    )


def compute_denial_recoveries(claim_history: DataFrame) -> DataFrame:
    """Summarize, per payor, the claims that were ever denied and how many of them are now approved or paid."""
    denials_by_claim = claim_history.filter(
        col("claimstatus").isin(*DENIED_STATUSES)
    ).groupBy(*CLAIM_KEY)
    first_denials = denials_by_claim.agg(
        F.min(strict_date("modifieddate")).alias("denied_on")
    )
    is_recovered = col("claimstatus").isin(APPROVED, PAID)
    return (
        get_latest_claims(claim_history)
        .join(first_denials, CLAIM_KEY)
        .groupBy("datasource", "payorid")
        .agg(
            count("*").alias("denied_claims"),
            count_if(is_recovered).alias("recovered_claims"),
            (count_if(is_recovered) / count("*")).alias("recovery_rate"),
            F.sum("claimamount").alias("denied_amount"),
            F.sum(when(is_recovered, col("paidamount"))).alias("recovered_amount"),
            avg(when(is_recovered, datediff("modifieddate", "denied_on"))).alias(
                "avg_days_to_recover"
            ),
        )
    )


def sample_claims_for_audit(
    claims: DataFrame, sample_divisor: int = 50, seed: int = 42
) -> DataFrame:
    """Sample exactly 1 in `sample_divisor` claims per hospital and status, rounded up, with sampling weights.

    The claims with the lowest seeded hash of their key are selected. Row counts per hash bucket identify
    the buckets that contain those claims, which avoids sorting an entire stratum.
    """
    claim_hash = xxhash64(lit(seed), *CLAIM_KEY)
    # Use a struct as the join key so that a stratum with a null status still matches.
    bucket_key = struct(
        "datasource",
        "claimstatus",
        shiftright(claim_hash, 64 - _BUCKET_BITS).alias("number"),
    )
    hashed_claims = materialize(
        claims.select(
            "claimid",
            "claimamount",
            claim_hash.alias("draw"),
            bucket_key.alias("slice"),
        )
    )

    stratum_window = Window.partitionBy("slice.datasource", "slice.claimstatus")
    selected_buckets = (
        hashed_claims.groupBy("slice")
        .count()
        .withColumn(
            "ahead",
            F.sum("count").over(stratum_window.orderBy("slice.number")) - col("count"),
        )
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("quota", ceil(col("stratum_size") / sample_divisor))
        .filter("ahead < quota")
    )
    rank_in_stratum = col("ahead") + row_number().over(
        Window.partitionBy("slice").orderBy("draw", "claimid")
    )
    return (
        hashed_claims.join(selected_buckets, "slice")
        .withColumn("place", rank_in_stratum)
        .filter("place <= quota")
        .selectExpr(
            "slice.datasource",
            "claimid",
            "slice.claimstatus AS claim_status",
            "claimamount AS claim_amount",
            "stratum_size",
            "stratum_size / quota AS weight",
        )
    )


def claim_status_transitions(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report how often and how fast claims move from one status to the next."""
    return compute_status_transitions(RawTables(spark, raw_folder).claims())


def payor_scorecard(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compare payors by claim success rate, paid ratio and days to approval."""
    return build_payor_scorecard(read_claims(spark, raw_folder))


def claim_denial_recovery(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report the denial recovery rate, recovered amount and time to recovery for each payor."""
    return compute_denial_recoveries(RawTables(spark, raw_folder).claims())


def claims_audit_sample(
    spark: SparkSession, raw_folder: str, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of claims for audit, stratified by hospital and status."""
    return sample_claims_for_audit(read_claims(spark, raw_folder), seed=seed)
