"""Accounts receivable reports: aging by payor, monthly roll-forward and patient statements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    lit,
    rint,
    sequence,
    trunc,
    when,
)

from tallyward.defaults import REPORT_DATE
from tallyward.functions.dates import epoch_ms_date, month_label, month_number
from tallyward.operators.dedup import get_latest_records
from tallyward.operators.ordered import add_window_columns
from tallyward.operators.skew import Key, ensure_skew_profile
from tallyward.sources.raw import RawTables
from tallyward.sources.records import PATIENT_KEY, get_accepted_transactions

_UNPAID_AMOUNT_EXPR = "amount - coalesce(paidamount, 0)"
_BALANCE_TOLERANCE = 0.005
_DAYS_PER_QUARTER = 91


def compute_aging(extracts: DataFrame, day: date) -> DataFrame:
    """Bucket open balances by age as of `day`, including payments and corrections. Overpayments are not netted."""
    latest_records = get_latest_records(
        extracts.filter(col("load_date") <= day), "transactionid"
    )
    balance = expr(_UNPAID_AMOUNT_EXPR)
    age = col("age")
    age_bucket = (
        when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        latest_records.withColumn(
            "age", datediff(lit(day), epoch_ms_date("servicedate"))
        )
        .filter((age >= 0) & (balance > _BALANCE_TOLERANCE))
        .groupBy("datasource", "payorid", age_bucket.alias("age_bucket"))
        .agg(
            count("*").alias("open_transactions"),
            F.sum(balance).alias("outstanding_balance"),
            F.max(age).alias("max_age_days"),
        )
    )


def compute_roll_forward(extracts: DataFrame, day: date) -> DataFrame:
    """Compute each payor's monthly balance, posting charges to the service month and payments to the payment month.

    Returns one row per month, from the payor's first posting through the later of `day` and its last posting.
    Undated payments are posted to the service month. `days_outstanding` is the closing balance
    divided by the average daily billing over the trailing three months.
    """
    latest_records = get_latest_records(extracts, "transactionid").dropna(
        subset=["amount", "servicedate"]
    )
    service_month = trunc(epoch_ms_date("servicedate"), "month")
    payment_month = coalesce(trunc(epoch_ms_date("paiddate"), "month"), service_month)
    postings = latest_records.withColumns(
        {"served": service_month, "settled": payment_month}
    ).selectExpr(
        "datasource",
        "payorid",
        "stack(2, served, amount, 0D, settled, 0D, paidamount) AS (month, billed, paid)",
    )
    monthly_totals = (
        postings.filter("paid IS NOT NULL")
        .groupBy("datasource", "payorid", "month")
        .agg(*(F.round(F.sum(name), 2).alias(name) for name in ("billed", "paid")))
    )
    payor_window = Window.partitionBy("datasource", "payorid").orderBy(
        month_number("month")
    )
    # Fill gaps by expanding each month with postings to cover the empty months before the next one.
    fill_end = coalesce(
        add_months(lead("month").over(payor_window), -1), greatest("month", lit(day))
    )
    filled_totals = (
        monthly_totals.withColumn(
            "quiet", month_number(fill_end) - month_number("month")
        )
        .withColumn("offset", explode(sequence(lit(0), "quiet")))
        .selectExpr(
            "datasource",
            "payorid",
            "add_months(month, offset) AS month",
            "IF(offset = 0, billed, 0) AS billed",
            "IF(offset = 0, paid, 0) AS paid",
        )
    )
    net_change = col("billed") - col("paid")
    closing_balance = F.round(F.sum(net_change).over(payor_window), 2)
    billed_in_quarter = F.round(
        F.sum("billed").over(payor_window.rangeBetween(-2, 0)), 2
    )
    return filled_totals.select(
        "datasource",
        "payorid",
        month_label("month").alias("report_month"),
        F.round(closing_balance - net_change, 2).alias("opening_balance"),
        "billed",
        "paid",
        closing_balance.alias("closing_balance"),
        when(
            billed_in_quarter > 0,
            closing_balance / billed_in_quarter * _DAYS_PER_QUARTER,
        ).alias("days_outstanding"),
    )


def build_statement_lines(
    transactions: DataFrame, patient_key: Key = PATIENT_KEY
) -> DataFrame:
    """Number each patient's transactions by service date, and add the open amount and running balance."""
    lines = transactions.selectExpr(
        "datasource",
        "transactionid",
        "patientid",
        "service_date",
        f"round({_UNPAID_AMOUNT_EXPR}, 2) AS open_amount",
    )
    # Sum whole cents to avoid accumulating floating-point error over a long statement.
    running_sum_cols = {"line_number": lit(1), "cents": rint(col("open_amount") * 100)}
    lag_cols = {"previous_date": col("service_date")}
    return add_window_columns(
        lines,
        patient_key,
        ["service_date", "transactionid"],
        running=running_sum_cols,
        previous=lag_cols,
    ).select(
        "datasource",
        "transactionid",
        "patientid",
        "service_date",
        "line_number",
        "open_amount",
        (col("cents") / 100).alias("running_balance"),
        datediff("service_date", "previous_date").alias("days_since_previous"),
    )


def receivables_aging(
    spark: SparkSession, raw_folder: str, day: date = REPORT_DATE
) -> DataFrame:
    """Report the outstanding balance as of `day` by payor and age bucket."""
    return compute_aging(RawTables(spark, raw_folder).extracts("transactions"), day)


def receivables_roll_forward(
    spark: SparkSession, raw_folder: str, day: date = REPORT_DATE
) -> DataFrame:
    """Report each payor's monthly receivables roll-forward and days outstanding."""
    return compute_roll_forward(
        RawTables(spark, raw_folder).extracts("transactions"), day
    )


def patient_running_balance(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return a statement line for every transaction, with the patient's running outstanding balance."""
    extracts = RawTables(spark, raw_folder).extracts("transactions")
    return build_statement_lines(
        get_accepted_transactions(extracts), ensure_skew_profile(extracts, PATIENT_KEY)
    )
