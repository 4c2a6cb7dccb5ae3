"""Charge analytics: provider totals, duplicate charges, pricing outliers and procedure bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallyward.functions.keys import listed_provider_id
from tallyward.operators.as_of import as_of_join
from tallyward.operators.baskets import mine_association_rules
from tallyward.operators.ordered import exact_median
from tallyward.operators.skew import skew_join, profile_key_skew
from tallyward.sources.raw import RawTables
from tallyward.sources.records import PROVIDER_KEY, read_transactions
from tallyward.storage.workspace import materialize


def charges_by_role(transactions: DataFrame, provider_extracts: DataFrame) -> DataFrame:
    """Total charges by provider, specialization and department, using the latest extract as of the service date."""
    daily_totals = transactions.groupBy(*PROVIDER_KEY, "service_date").agg(
        count("*").alias("charges"), F.sum("amount").alias("billed")
    )
    role_history = provider_extracts.selectExpr(
        "datasource",
        "providerid AS listed_id",
        "load_date",
        "specialization",
        "deptid AS provider_deptid",
    ).distinct()
    keyed_totals = daily_totals.withColumn(
        "listed_id", listed_provider_id("providerid")
    )
    return (
        as_of_join(
            keyed_totals,
            role_history,
            ["listed_id", "datasource"],
            "service_date",
            since="load_date",
        )
        .groupBy("datasource", "providerid", "specialization", "provider_deptid")
        .agg(
            F.sum("charges").alias("transaction_count"),
            F.sum("billed").alias("total_charge_amount"),
        )
    )


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Find groups of transactions with the same patient, service date, procedure and positive amount."""
    charge_key = ["datasource", "patientid", "service_date", "procedurecode", "amount"]
    first_transaction_id = F.min(struct("load_date", "transactionid"))["transactionid"]
    return (
        transactions.filter("amount > 0")
        .groupBy(*charge_key)
        .agg(
            count("*").alias("charge_count"),
            first_transaction_id.alias("first_transactionid"),
        )
        .filter("charge_count > 1")
        .withColumn("excess_amount", col("amount") * (col("charge_count") - 1))
    )


def compute_provider_markups(
    transactions: DataFrame, min_charges: int = 20, max_markup: float = 1.5
) -> DataFrame:
    """Compare each provider's charges with the median charge for the same procedures.

    An outlier has at least `min_charges` charges and a median markup above `max_markup`.
    """
    charges = materialize(
        transactions.filter("amount > 0").select(
            *PROVIDER_KEY, "procedurecode", "amount"
        )
    )
    procedure_skew, provider_skew = profile_key_skew(
        charges, ["procedurecode"], PROVIDER_KEY
    )
    median_prices = materialize(
        exact_median(charges, procedure_skew, "amount").withColumnRenamed(
            "median", "usual_price"
        )
    )
    priced_charges = skew_join(
        charges,
        median_prices,
        procedure_skew,
        spread_by=["providerid", "amount"],
        how="inner",
    )
    provider_totals = priced_charges.groupBy(*PROVIDER_KEY).agg(
        count("*").alias("charge_count"),
        F.sum("amount").alias("total_billed"),
        F.sum("usual_price").alias("expected_billed"),
    )
    median_markups = exact_median(
        priced_charges.withColumn("markup", col("amount") / col("usual_price")),
        provider_skew,
        "markup",
    )
    return provider_totals.join(median_markups, PROVIDER_KEY).select(
        "datasource",
        "providerid",
        "charge_count",
        "total_billed",
        "expected_billed",
        col("median").alias("median_markup"),
        ((col("charge_count") >= min_charges) & (col("median") > max_markup)).alias(
            "is_outlier"
        ),
    )


def provider_charge_point_in_time(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report each provider's total charges by specialization and department as of the service date."""
    return charges_by_role(
        read_transactions(spark, raw_folder),
        RawTables(spark, raw_folder).extracts("providers"),
    )


def duplicate_charge_detection(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Find charges billed more than once under different transaction ids."""
    return find_duplicate_charges(read_transactions(spark, raw_folder))


def provider_charge_outliers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Flag providers who charge well above the median for the same procedures."""
    return compute_provider_markups(read_transactions(spark, raw_folder))


def procedure_bundle_rules(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Mine association rules for procedures billed in the same encounter, to help detect missing charges."""
    transactions = read_transactions(spark, raw_folder)
    return mine_association_rules(
        transactions, basket=["encounterid", "datasource"], item="procedurecode"
    )
