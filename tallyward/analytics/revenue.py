"""Billing and revenue over time. Each report aggregates the transactions before applying window functions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lead,
    posexplode,
    row_number,
    sequence,
    trunc,
    try_divide,
    year,
    zeroifnull,
)

from tallyward.functions.dates import month_label, month_number
from tallyward.operators.dedup import first_per_key
from tallyward.sources.raw import RawTables
from tallyward.sources.records import read_transactions


def build_revenue_cube(transactions: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct counts over hospital, line of business and month."""
    dimensions = ["lineofbusiness", "report_month"]
    measures = ["transaction_count", "total_billed", "total_revenue"]
    encounter_totals = (
        transactions.withColumn("report_month", month_label("service_date"))
        .groupBy("datasource", *dimensions, "patientid", "encounterid")
        .agg(
            count("*").alias(measures[0]),
            F.sum("amount").alias(measures[1]),
            F.sum("paidamount").alias(measures[2]),
        )
    )
    grouping_sets = [
        ["datasource", *subset]
        for subset in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    hospital_totals = encounter_totals.groupingSets(
        grouping_sets, "datasource", *dimensions
    ).agg(
        *(F.sum(name).alias(name) for name in measures),
        count_distinct("patientid").alias("patient_count"),
        count_distinct("encounterid").alias("encounter_count"),
    )
    # No patient or encounter belongs to two hospitals, so distinct counts are also additive across hospitals.
    return hospital_totals.groupingSets(
        [["datasource", *dimensions], dimensions], "datasource", *dimensions
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in [*measures, "patient_count", "encounter_count"]
        )
    )


def compute_restatements(transactions: DataFrame) -> DataFrame:
    """Compute each service month's incremental billing and cumulative completeness by load month."""
    month_cols = trunc("service_date", "month").alias("served"), trunc(
        "load_date", "month"
    ).alias("loaded")
    increments = transactions.groupBy("datasource", *month_cols).agg(
        count("*").alias("transactions_added"), F.sum("amount").alias("billed_added")
    )
    service_month_window = Window.partitionBy("datasource", "served")
    cumulative_window = service_month_window.orderBy("loaded")
    transaction_count = F.sum("transactions_added")
    return increments.select(
        "datasource",
        month_label("served").alias("report_month"),
        month_label("loaded").alias("load_month"),
        (month_number("loaded") - month_number("served")).alias("lag_months"),
        "transactions_added",
        "billed_added",
        F.sum("billed_added").over(cumulative_window).alias("billed_to_date"),
        (
            transaction_count.over(cumulative_window)
            / transaction_count.over(service_month_window)
        ).alias("share_complete"),
    )


def compute_revenue_trend(transactions: DataFrame) -> DataFrame:
    """Compute each department's revenue for every month from its first to its last, with prior-period comparisons."""
    department_key = ["datasource", "deptid"]
    department_window = Window.partitionBy(*department_key).orderBy("month")
    monthly_revenue = transactions.groupBy(
        *department_key, month_number("service_date").alias("month")
    ).agg(F.round(zeroifnull(F.sum("paidamount")), 2).alias("paid"))
    # Fill gaps by expanding each month with services to cover the empty months before the next one.
    filled_revenue = (
        monthly_revenue.withColumn(
            "through", coalesce(lead("month").over(department_window) - 1, "month")
        )
        .select(
            *department_key,
            "paid",
            posexplode(sequence("month", "through")).alias("offset", "month"),
        )
        .selectExpr(
            *department_key,
            "month",
            "IF(offset = 0, paid, 0) AS revenue",
            "int(month DIV 12) AS year",
        )
    )
    previous_revenue = lag("revenue").over(department_window)
    ytd_window = Window.partitionBy(*department_key, "year").orderBy("month")
    return filled_revenue.select(
        *department_key,
        month_label(expr("make_date(year, month % 12 + 1, 1)")).alias("report_month"),
        "revenue",
        previous_revenue.alias("previous_revenue"),
        lag("revenue", 12).over(department_window).alias("last_year_revenue"),
        (try_divide("revenue", previous_revenue) - 1).alias("growth"),
        F.round(F.sum("revenue").over(ytd_window), 2).alias("year_to_date"),
    )


def get_top_procedures(
    transactions: DataFrame, cpt_releases: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` procedures by billed amount per department and year, with their latest descriptions."""
    group_cols = ["datasource", "deptid", "service_year"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("total_billed"), "procedurecode"
    )
    top_procedures = (
        transactions.withColumn("service_year", year("service_date"))
        .groupBy(*group_cols, "procedurecode")
        .agg(
            count("*").alias("transaction_count"),
            F.round(F.sum("amount"), 2).alias("total_billed"),
        )
        .withColumn("billed_rank", row_number().over(rank_window))
        .filter(col("billed_rank") <= top_n)
    )
    descriptions = cpt_releases.selectExpr(
        "cpt_codes", "load_date", "procedure_code_descriptions AS procedure_description"
    )
    latest_descriptions = first_per_key(
        descriptions.dropna(),
        ["cpt_codes"],
        desc("load_date"),
        desc("procedure_description"),
    )
    return top_procedures.join(
        latest_descriptions,
        col("procedurecode").cast("string") == col("cpt_codes"),
        "left",
    ).select(
        *group_cols,
        "billed_rank",
        "procedurecode",
        "transaction_count",
        "total_billed",
        "procedure_description",
    )


def financial_rollup(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report billing and revenue with subtotals over hospital, line of business and month."""
    return build_revenue_cube(read_transactions(spark, raw_folder))


def late_arrival_restatement(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report how late-arriving transactions restate each service month's billed total in later months."""
    return compute_restatements(read_transactions(spark, raw_folder))


def department_revenue_trend(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report monthly revenue per department, with growth, prior-year revenue and the year-to-date total."""
    return compute_revenue_trend(read_transactions(spark, raw_folder))


def top_procedures_by_department(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List each department's five highest-billing procedures per year."""
    return get_top_procedures(
        read_transactions(spark, raw_folder),
        RawTables(spark, raw_folder).cpt_releases(),
    )
