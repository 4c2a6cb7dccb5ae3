"""Predict the probability that a newly filed claim will be denied."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.models import classifier
from tallyward.sources.raw import split_by_date
from tallyward.sources.records import APPROVED, DENIED_STATUSES, PAID, read_claims
from tallyward.storage.warehouse import Warehouse
from tallyward.storage.workspace import materialize

MODEL_PATH = "models/claim_denial"

# Use only features known at filing time, to avoid data leakage.
_FEATURES = {
    "payor": "payorid",
    "payor_type": "payortype",
    "log_amount": "log1p(greatest(claimamount, 0))",
    "lacks_amount": "claimamount IS NULL",
    "log_months_to_file": "log1p(greatest(datediff(claimdate, servicedate), 0) / 30)",
}


def _select_features(claims: DataFrame, *passthrough_cols: str) -> DataFrame:
    return claims.selectExpr(
        *passthrough_cols,
        *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
    )


def score_claims(warehouse: Warehouse, claims: DataFrame) -> DataFrame:
    """Predict `denial_probability` for typed claims using the model saved in the warehouse."""
    features = _select_features(claims, "datasource", "claimid")
    return classifier.predict(
        classifier.load(warehouse, MODEL_PATH), features, "denial_probability"
    ).drop(*_FEATURES)


def claim_denial_model(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    train_before: date = date(2025, 7, 1),
) -> DataFrame:
    """Train the denial classifier on adjudicated claims filed before `train_before`, and score the later ones."""
    status = col("claimstatus")
    adjudicated = read_claims(spark, raw_folder).filter(
        status.isin(APPROVED, PAID, *DENIED_STATUSES)
    )
    labelled = adjudicated.withColumn(
        "label", status.isin(*DENIED_STATUSES).cast("int")
    )
    examples = materialize(
        _select_features(labelled, "datasource", "claimid", "label", "claimdate")
    )
    training, held_out = (
        split.drop("claimdate")
        for split in split_by_date(examples, train_before, "claimdate")
    )
    warehouse = Warehouse.at(spark, warehouse_folder)
    return classifier.train_and_score(
        warehouse, MODEL_PATH, training, held_out, list(_FEATURES), "denial_probability"
    )
