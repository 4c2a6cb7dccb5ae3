"""Logistic regression training and evaluation shared by the binary classifiers."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tallyward.operators.ordered import add_window_columns
from tallyward.storage.files import Files
from tallyward.storage.warehouse import Warehouse

# Feature hashing keeps the model size fixed regardless of cardinality, and handles null and unseen categories.
_NUM_HASH_FEATURES = 2**14
# L2 regularization strength, in equivalent training rows. It keeps rare categories near the average.
_PRIOR_STRENGTH = 4.0


def fit(examples: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a model that predicts `label` from `feature_cols`. String and boolean columns are treated as categorical."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    # One row of null features per label keeps the fit defined when the training data is empty or has only one class.
    placeholders = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("label")
    )
    training = examples.select("label", *feature_cols).unionByName(
        placeholders, allowMissingColumns=True
    )
    regression = LogisticRegression(
        regParam=_PRIOR_STRENGTH / training.count(), standardization=False, tol=1e-4
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(training))])


def predict(model: PipelineModel, df: DataFrame, score_col: str) -> DataFrame:
    """Add the predicted probability of label 1 as `score_col`."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(score_col)
    )


def evaluate_classifier(predictions: DataFrame, score_col: str) -> DataFrame:
    """Return one row with the area under the ROC curve and calibration metrics."""
    histogram = predictions.groupBy(col(score_col).alias("step")).agg(
        count_if(col("label") == 1).cast("double").alias("yes"),
        count_if(col("label") == 0).cast("double").alias("no"),
    )
    ranked = add_window_columns(
        histogram.withColumn("all", lit(0)),
        ["all"],
        ["step"],
        running={"no_so_far": col("no")},
    )
    return ranked.withColumn("outranked", col("no_so_far") - col("no") / 2).selectExpr(
        "bigint(zeroifnull(sum(yes + no))) AS held_out_rows",
        "try_divide(sum(yes * outranked), sum(yes) * sum(no)) AS area_under_roc",
        "sum(yes) / sum(yes + no) AS mean_label",
        "sum(step * (yes + no)) / sum(yes + no) AS mean_score",
    )


def train_and_score(
    warehouse: Warehouse,
    name: str,
    training: DataFrame,
    held_out: DataFrame,
    feature_cols: Sequence[str],
    score_col: str,
) -> DataFrame:
    """Train a model, save it under `name` with its held-out scores and evaluation metrics, and return the scores."""
    Files(warehouse.spark).publish(
        warehouse.path(f"{name}/model"), fit(training, feature_cols).save
    )
    scores = warehouse.replace(
        f"{name}/scores",
        predict(load(warehouse, name), held_out, score_col).drop(*feature_cols),
    )
    warehouse.replace(f"{name}/quality", evaluate_classifier(scores, score_col))
    return scores


def load(warehouse: Warehouse, name: str) -> PipelineModel:
    return PipelineModel.load(warehouse.path(f"{name}/model"))
