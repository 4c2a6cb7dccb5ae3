"""Predict the paid amount for each charge.

Payors pay either a contracted share of a charge or almost nothing, so the median paid share predicts
individual charges better than the mean. The model is a lookup table of median shares by payor and
charge type. Each is shrunk towards the next coarser group's estimate, more strongly for small samples.
Medians ignore denials and so overestimate totals. The model therefore also stores a calibration factor
that matches predicted to actual totals on the training data, and `expected_value` is scaled by it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallyward.operators.ordered import exact_median
from tallyward.operators.skew import skew_join, profile_key_skew
from tallyward.sources.raw import split_by_date
from tallyward.sources.records import read_transactions
from tallyward.storage.warehouse import Warehouse
from tallyward.storage.workspace import materialize

MODEL = "models/expected_payment"

# Ordered from coarsest to finest granularity.
_GROUPING_SETS = (("lineofbusiness",), ("payorid",), ("payorid", "amounttype"))
_FEATURE_COLUMNS = ("payorid", "amounttype", "lineofbusiness")
# Weight of the coarser group's estimate, as a pseudo-count of payments.
_PRIOR_PAYMENTS = 1


def fit(payments: DataFrame) -> DataFrame:
    """Compute each group's `payments` count and median paid `share`, plus the global `calibration` factor.

    The row with all feature columns null holds the overall statistics.
    """
    paid_share = least(
        greatest(col("paidamount") / col("amount"), lit(0.0)), lit(1.0)
    ).alias("share")
    group_keys = (
        struct(
            *(
                when(lit(feature in grouping_set), col(feature)).alias(feature)
                for feature in _FEATURE_COLUMNS
            )
        )
        for grouping_set in [(), *_GROUPING_SETS]
    )
    shares = payments.select(explode(array(*group_keys)).alias("group"), paid_share)
    counts = shares.groupBy("group").agg(count("*").alias("payments"))
    medians = counts.join(exact_median(shares, ["group"], "share"), "group")
    model = materialize(
        medians.selectExpr(
            "group.*", "payments", "median AS share", "1D AS calibration"
        )
    )
    (calibration,) = (
        predict(model, payments)
        .selectExpr("try_divide(sum(paidamount), sum(expected_paid))")
        .first()
    )
    return (
        model
        if calibration is None
        else model.withColumn("calibration", lit(calibration))
    )


def _filter_grouping_set(model: DataFrame, grouping_set: tuple[str, ...]) -> DataFrame:
    return model.filter(
        " AND ".join(
            f"{feature} IS {'NOT NULL' if feature in grouping_set else 'NULL'}"
            for feature in _FEATURE_COLUMNS
        )
    )


def predict(model: DataFrame, charges: DataFrame) -> DataFrame:
    """Add `expected_paid`, the per-charge estimate, and `expected_value`, which is calibrated for totals.

    A model trained on no payments predicts the full charge amount.
    """
    global_stats = _filter_grouping_set(model, ()).first() or {
        "share": 1.0,
        "calibration": 1.0,
    }
    estimates = charges.withColumn("guess", lit(global_stats["share"]))
    smoothed_share = expr(
        f"coalesce(share + (guess - share) * {_PRIOR_PAYMENTS} / (payments + {_PRIOR_PAYMENTS}), guess)"
    )
    for skew_profile in profile_key_skew(charges, *_GROUPING_SETS):
        group_stats = _filter_grouping_set(model, skew_profile.columns).select(
            *skew_profile.columns, "payments", "share"
        )
        joined = skew_join(
            estimates, group_stats, skew_profile, spread_by=["transactionid"]
        )
        estimates = joined.select(*charges.columns, smoothed_share.alias("guess"))
    expected_paid = col("amount") * col("guess")
    prediction_columns = {
        "expected_paid": expected_paid,
        "expected_value": expected_paid * global_stats["calibration"],
    }
    return estimates.withColumns(prediction_columns).drop("guess")


def evaluate_predictions(scores: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the charges with a known paid amount."""
    return scores.filter("paid_amount IS NOT NULL").selectExpr(
        "count(*) AS held_out_rows",
        "avg(abs(expected_paid - paid_amount)) AS mean_absolute_error",
        "sum(expected_paid) AS total_expected",
        "sum(expected_value) AS total_value",
        "sum(paid_amount) AS total_paid",
    )


def expected_payment_model(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    train_before: date = date(2025, 7, 1),
) -> DataFrame:
    """Train on payments for services before `train_before` and predict the paid amount for each later charge."""
    warehouse = Warehouse.at(spark, warehouse_folder)
    columns = [
        "datasource",
        "transactionid",
        "service_date",
        "amount",
        "paidamount",
        *_FEATURE_COLUMNS,
    ]
    charges = materialize(
        read_transactions(spark, raw_folder).filter("amount > 0").select(*columns)
    )
    training, held_out = split_by_date(charges, train_before, "service_date")
    model = warehouse.replace(
        f"{MODEL}/model", fit(training.filter("paidamount IS NOT NULL"))
    )
    predictions = predict(model, held_out).selectExpr(
        "datasource",
        "transactionid",
        "amount",
        "paidamount AS paid_amount",
        "expected_paid",
        "expected_value",
    )
    scores = warehouse.replace(f"{MODEL}/scores", predictions)
    warehouse.replace(f"{MODEL}/quality", evaluate_predictions(scores))
    return scores.drop("expected_value")
