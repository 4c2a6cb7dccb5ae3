"""Approximate metrics from bounded-size sketches. Each task aggregates its own rows, so only sketches are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tallyward.functions.dates import month_label
from tallyward.sources.records import read_transactions
from tallyward.storage.warehouse import Warehouse

# HyperLogLog with 2^14 registers: 16 kB at most, and a standard error of 0.8%.
_REGISTER_BITS = 14
# The quantile rank error is at most 0.1% of a group's row count.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, counts are overestimated by at most 0.035% of the row count and never underestimated.
_ITEM_COUNTERS = 10_000
_MERGE_GROUPS = 256


def build_patient_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of patient ids per hospital, department and month."""
    # Hash the ids first because the sketch ignores empty strings.
    patient_sketch = hll_sketch_agg(xxhash64("patientid"), _REGISTER_BITS)
    return transactions.groupBy(
        "datasource", "deptid", month_label("service_date").alias("month")
    ).agg(count("*").alias("transaction_count"), patient_sketch.alias("patients"))


def estimate_patient_volumes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients by month, year and 'all' time, at department and hospital level."""
    period_sketches = sketches.withColumn(
        "period", expr("explode(array(month, left(month, 4), 'all'))")
    )
    group_cols = ["datasource", "deptid", "period"]
    return period_sketches.groupingSets(
        [group_cols, ["datasource", "period"]], *group_cols
    ).agg(
        F.sum("transaction_count").alias("transaction_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
    )


def estimate_charge_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute the min, max and approximate percentiles of positive charges per hospital and procedure."""
    summary = (
        transactions.filter("amount > 0")
        .groupBy("datasource", "procedurecode")
        .agg(
            count("*").alias("charge_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            percentile_approx(
                "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return summary.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(_QUANTILES)}
    ).drop("quantiles")


def find_frequent_diagnoses(
    transactions: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find diagnosis-procedure pairs in at least `min_support` of a hospital's transactions (no false negatives)."""
    item_expr = "concat(procedurecode, ' ', upper(trim(icdcode)))"
    # Counts are slightly overestimated, so more than 1 / min_support items can reach the threshold.
    num_candidates = round(2 / min_support)
    num_counters = max(num_candidates * 10, _ITEM_COUNTERS)
    # Aggregate in two stages so that no single task has to merge every partition's sketch.
    partial_sketches = transactions.groupBy(
        "datasource", (spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate({item_expr}, {num_counters})").alias("items"),
    )
    top_items = partial_sketches.groupBy("datasource").agg(
        F.sum("rows").alias("hospital_total"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(items, {num_counters}), {num_candidates})"
        ).alias("top"),
    )
    return (
        top_items.select("datasource", "hospital_total", inline("top"))
        .filter(col("count") / col("hospital_total") >= min_support)
        .selectExpr(
            "datasource",
            "substr(item, instr(item, ' ') + 1) AS icd_code",
            "int(substring_index(item, ' ', 1)) AS procedurecode",
            "count AS count_estimate",
            "hospital_total",
        )
    )


def approx_patient_volume_rollup(
    spark: SparkSession, raw_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Store a patient sketch per department and month, and roll the sketches up to estimate patient volumes."""
    sketches = build_patient_sketches(read_transactions(spark, raw_folder))
    return estimate_patient_volumes(
        Warehouse.at(spark, warehouse_folder).replace("gold/patient_sketches", sketches)
    )


def approx_charge_percentiles(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of the charge for each procedure at each hospital."""
    return estimate_charge_percentiles(read_transactions(spark, raw_folder))


def approx_frequent_diagnoses(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Find each hospital's most frequent combinations of diagnosis and procedure."""
    return find_frequent_diagnoses(read_transactions(spark, raw_folder))
