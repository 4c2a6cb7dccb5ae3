"""Semi-supervised quality classification from few labels, using co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another its metadata. In each round both score every unlabelled
document, and each passes some confident predictions to the other as pseudo-labels. Both are calibrated on held-out
labels, and a third model combines their calibrated predictions.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, permutations
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)

from tallyward.llm.batches import make_batch_udf
from tallyward.llm.corpus import with_struct_fields
from tallyward.llm.logistic import LogisticModel, sigmoid
from tallyward.llm.quality_views import (
    METADATA_COLUMNS,
    VIEWS,
    unpack_views,
    build_packed_views,
)
from tallyward.operators.skew import skew_join
from tallyward.storage.workspace import materialize, materialize_with_count

SCORE_COLUMNS = (*(f"{view}_score" for view in VIEWS), "score")
THRESHOLD = 0.5
_NUM_FOLDS = 4
_L2_PENALTY = 0.3
_CALIBRATION_PENALTY = 0.01


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. A classifier trains on at most `max_labelled` + `exchanges` x `max_pseudo_labels` examples.

    A prediction is a pseudo-label candidate if its calibrated probability is at least `confidence`, unless the other
    classifier meets that threshold for the opposite class. Pseudo-labels are sampled uniformly from all candidates,
    since the most confident ones tend to be outliers.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    max_pseudo_labels: int = 1_000
    confidence: float = 0.9
    metadata: Sequence[str] = METADATA_COLUMNS


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier for each view, and the model that combines their log-odds."""

    classifiers: Mapping[str, LogisticModel]
    combiner: LogisticModel
    metadata: Sequence[str]
    pseudo_labels_taken: Mapping[str, int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `SCORE_COLUMNS` to any documents, overwriting columns with the same names. Requires no shuffle."""
        return with_struct_fields(
            docs,
            self.scores(docs.sparkSession, build_packed_views(docs, self.metadata)),
            SCORE_COLUMNS,
        )

    def scores(self, spark: SparkSession, views: Column) -> Column:
        """Return the probabilities of good quality as a struct of `SCORE_COLUMNS`. All are 0 for a text without words."""

        def score_batch(packed: list[bytes | None]) -> list[tuple]:
            features = unpack_views([views for views in packed if views])
            logits = np.column_stack(
                [
                    self.classifiers[view].margins(features[:, view_slice])
                    for view, view_slice in VIEWS.items()
                ]
            )
            scores = np.zeros((len(packed), len(SCORE_COLUMNS)))
            scores[np.array(list(map(bool, packed)), bool)] = sigmoid(
                np.c_[logits, self.combiner.margins(logits)]
            )
            return list(map(tuple, scores.tolist()))

        return make_batch_udf(
            spark, score_batch, ", ".join(f"{name} double" for name in SCORE_COLUMNS)
        )(views)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit a model on `docs` (doc_id, text and metadata), using `labels` (doc_id, quality 0 or 1) for a subset of them.

    Null labels, conflicting labels and labels without a matching document are ignored, and duplicates count once. With
    fewer than two examples of either class, training is skipped and every text gets the score 0.5.
    """
    return _co_train(_featurize(docs, labels, config), config)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Train as `fit_quality_model` does, and return each row's `doc_id`, `SCORE_COLUMNS` and `keep` flag.

    Each text is read once, in full. A text that is null or has no words scores 0. Null metadata is treated as a regular
    value, and a null doc_id is unlabelled. Duplicate rows give duplicate results, empty input gives empty output,
    and other columns are ignored.
    """
    featurized = _featurize(docs, labels, config)
    scores = _co_train(featurized, config).scores(docs.sparkSession, col("views"))
    return with_struct_fields(featurized, scores, SCORE_COLUMNS).select(
        "doc_id", *SCORE_COLUMNS, (col("score") >= threshold).alias("keep")
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all their columns. Texts are read twice to avoid shuffling them."""
    scores = fit_quality_model(docs, labels, config).scores(
        docs.sparkSession, build_packed_views(docs, config.metadata)
    )
    return docs.filter(scores["score"] >= threshold)


class _Examples(NamedTuple):
    features: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Row]) -> Self:
        return cls(
            unpack_views([row["views"] for row in rows]),
            np.array([row["target"] for row in rows], float),
        )


def _featurize(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    """Compute each row's feature `views`, `target` label and `token`, a text hash used for deduplication."""
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("int")).alias("target")
    )
    views = build_packed_views(docs, config.metadata)
    featurized = docs.select(
        "doc_id", views.alias("views"), xxhash64("text").alias("token")
    )
    return materialize(
        skew_join(
            featurized,
            mean_labels.filter("target IN (0, 1)"),
            ["doc_id"],
            spread_by=["token"],
        )
    )


def _co_train(featurized: DataFrame, config: CoTrainingConfig) -> QualityModel:
    usable = featurized.filter("views IS NOT NULL")
    labelled = (
        usable.filter("target IS NOT NULL")
        .groupBy("token", "target")
        .agg(F.min("views").alias("views"))
    )
    examples = _Examples.of(_sample_examples(labelled, config.max_labelled))
    pseudo_labels = {view: {} for view in VIEWS}
    model = _fit(examples, pseudo_labels, config)
    if _has_enough_per_class(examples):
        # Pseudo-labels preserve the labelled class balance and are capped per round at the number of labelled examples.
        budget = min(config.max_pseudo_labels, len(examples.targets))
        positive_rate = examples.targets.mean()
        quotas = {
            1: round(budget * positive_rate),
            0: budget - round(budget * positive_rate),
        }
        for round_index in range(config.exchanges):
            unlabelled = usable.filter("target IS NULL").select(
                "token", "views", _uniform_hash(round_index)
            )
            for row in _select_pseudo_labels(
                unlabelled, model, quotas, config.confidence
            ):
                pseudo_labels[row["learner"]][row["token"]] = row
            model = _fit(examples, pseudo_labels, config)
    return model


def _sample_examples(examples: DataFrame, sample_size: int) -> list[Row]:
    materialized, count = materialize_with_count(examples.select("*", _uniform_hash(0)))
    return (
        materialized.filter(col("draw") <= _sampling_threshold(sample_size, count))
        .orderBy("draw", "target")
        .take(sample_size)
    )


def _uniform_hash(seed: int) -> Column:
    """Hash `token` to a uniform value from 0 to 1, so duplicates get the same value."""
    return (xxhash64(lit(seed), "token") / 2.0**64 + 0.5).alias("draw")


def _sampling_threshold(sample_size: int, count: int) -> float:
    """Return a cutoff just above the smallest `sample_size` of `count` uniform values, to limit data transfer."""
    return (1.1 * sample_size + 100) / max(count, 1)


def _select_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    quotas: Mapping[int, int],
    confidence: float,
) -> Iterator[Row]:
    """For each `learner` and `target`, yield the other view's candidates with the lowest `draw`, up to the quota."""

    def is_confident(view: str, target: int) -> Column:
        return F.abs(col(f"{view}_score") - target) <= 1 - confidence

    def build_candidate(teacher: str, learner: str, target: int) -> Column:
        is_candidate = is_confident(teacher, target) & ~is_confident(
            learner, 1 - target
        )
        return struct(
            lit(learner).alias("learner"),
            lit(target).alias("target"),
            is_candidate.alias("is_offered"),
        )

    scored = with_struct_fields(
        unlabelled, model.scores(unlabelled.sparkSession, col("views")), SCORE_COLUMNS
    )
    candidate_structs = array(
        *(
            build_candidate(*view_pair, target)
            for view_pair in permutations(VIEWS)
            for target in quotas
        )
    )
    candidates = scored.select(*unlabelled.columns, inline(candidate_structs)).filter(
        "is_offered"
    )
    sample_filter = lit(False)
    for learner, target, count in (
        candidates.groupBy("learner", "target")
        .agg(approx_count_distinct("token"))
        .collect()
    ):
        in_stratum = (col("learner") == learner) & (col("target") == target)
        sample_filter |= in_stratum & (
            col("draw") <= _sampling_threshold(quotas[target], count)
        )
    sampled = (
        candidates.filter(sample_filter)
        .groupBy("learner", "target", "draw", "token")
        .agg(F.min("views").alias("views"))
    )
    for (_, target), rows in groupby(
        sorted(sampled.collect()), itemgetter("learner", "target")
    ):
        yield from islice(rows, quotas[target])


def _has_enough_per_class(examples: _Examples) -> bool:
    return 2 <= examples.targets.sum() <= len(examples.targets) - 2


def _fit(
    labelled: _Examples, pseudo_labels: Mapping[str, Mapping], config: CoTrainingConfig
) -> QualityModel:
    pseudo_label_counts = {view: len(rows) for view, rows in pseudo_labels.items()}
    if not _has_enough_per_class(labelled):
        untrained = {
            view: LogisticModel(np.zeros(view_slice.stop - view_slice.start), 0.0)
            for view, view_slice in VIEWS.items()
        }
        return QualityModel(
            untrained,
            LogisticModel(np.zeros(len(VIEWS)), 0.0),
            config.metadata,
            pseudo_label_counts,
        )

    # Platt's target smoothing prevents overconfident probabilities when a small labelled set is perfectly separable.
    num_positive = labelled.targets.sum()
    num_negative = (1 - labelled.targets).sum()
    smoothed_targets = np.where(
        labelled.targets == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (num_negative + 2),
    )
    classifiers, calibrated_margins = {}, []
    for view, view_slice in VIEWS.items():
        classifier, oof_margins = _cross_fit(
            labelled, _Examples.of(list(pseudo_labels[view].values())), view_slice
        )
        calibrator = LogisticModel.fit(
            oof_margins[:, None], smoothed_targets, _CALIBRATION_PENALTY
        )
        (slope,) = calibrator.weights
        classifiers[view] = LogisticModel(
            slope * classifier.weights, slope * classifier.bias + calibrator.bias
        )
        calibrated_margins.append(calibrator.margins(oof_margins[:, None]))
    combiner = LogisticModel.fit(
        np.column_stack(calibrated_margins), smoothed_targets, _CALIBRATION_PENALTY
    )
    return QualityModel(classifiers, combiner, config.metadata, pseudo_label_counts)


def _cross_fit(
    labelled: _Examples, pseudo_labelled: _Examples, view_slice: slice
) -> tuple[LogisticModel, np.ndarray]:
    """Fit one classifier per held-out fold of the labels, and return the averaged model and out-of-fold margins."""
    folds = np.empty(len(labelled.targets), int)
    folds[np.argsort(labelled.targets, kind="stable")] = (
        np.arange(len(folds)) % _NUM_FOLDS
    )
    features = labelled.features[:, view_slice]
    oof_margins = np.empty(len(folds))
    fold_models = []
    for fold in range(_NUM_FOLDS):
        train_mask = folds != fold
        train_features = np.vstack(
            [features[train_mask], pseudo_labelled.features[:, view_slice]]
        )
        fold_models.append(
            LogisticModel.fit(
                train_features,
                np.append(labelled.targets[train_mask], pseudo_labelled.targets),
                _L2_PENALTY,
            )
        )
        oof_margins[~train_mask] = fold_models[-1].margins(features[~train_mask])
    averaged_model = LogisticModel(
        np.mean([model.weights for model in fold_models], axis=0),
        float(np.mean([model.bias for model in fold_models])),
    )
    return averaged_model, oof_margins
