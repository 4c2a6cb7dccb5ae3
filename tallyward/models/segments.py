"""Segment patients by recency, encounter frequency and total billed amount."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, datediff, greatest, lit, log1p

from tallyward.defaults import REPORT_DATE
from tallyward.sources.records import read_transactions
from tallyward.storage.files import Files
from tallyward.storage.warehouse import Warehouse
from tallyward.storage.workspace import materialize_with_count

MODEL = "models/patient_segments/model"

_FEATURE_COLUMNS = ("encounter_count", "total_billed", "recency_days")


def build_patient_profiles(transactions: DataFrame, day: date) -> DataFrame:
    return transactions.groupBy("datasource", "patientid").agg(
        count_distinct("encounterid").alias("encounter_count"),
        F.round(F.sum("amount"), 2).alias("total_billed"),
        datediff(lit(day), F.max("service_date")).alias("recency_days"),
    )


def _add_log_features(profiles: DataFrame) -> DataFrame:
    """Log-transform the features so a few high-cost outliers don't form their own clusters."""
    log_features = array(
        *(log1p(greatest(feature, lit(0))) for feature in _FEATURE_COLUMNS)
    )
    return profiles.withColumn("logarithms", array_to_vector(log_features))


def fit(profiles: DataFrame, num_segments: int = 5, seed: int = 42) -> PipelineModel:
    """Fit a pipeline that standardizes the log features and clusters them with k-means."""
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return Pipeline(stages=[scaler, kmeans]).fit(_add_log_features(profiles))


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Assign each profile to the `segment` with the nearest centroid."""
    return model.transform(_add_log_features(profiles)).select(
        *profiles.columns, "segment"
    )


def patient_segments(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    day: date = REPORT_DATE,
) -> DataFrame:
    """Cluster patients into five segments and save the fitted pipeline for scoring new patients."""
    profiles, patient_count = materialize_with_count(
        build_patient_profiles(read_transactions(spark, raw_folder), day)
    )
    if patient_count == 0:
        return profiles.withColumn("segment", lit(0))
    model = fit(profiles)
    Files(spark).publish(Warehouse.at(spark, warehouse_folder).path(MODEL), model.save)
    return assign_segments(model, profiles)
