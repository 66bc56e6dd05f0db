"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998)."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtally.folders import Steps, written
from reviewtally.llm.corpus import DOC_KEY, get_consistent_labels
from reviewtally.llm.logistic import CALIBRATION_PENALTY, Logistic, sigmoid
from reviewtally.llm.quality_views import VIEWS, describe

_CALIBRATION_FOLDS = 4
# Log odds within this margin of 0 are treated as an abstention.
_UNCERTAINTY_MARGIN = 0.1


class CoTrainingConfig(NamedTuple):
    """Limits on the labelled and pseudo-labelled data used in co-training.

    Both views are fitted on at most `max_labelled` labelled documents. In each of `rounds` rounds, each view then
    pseudo-labels up to `per_round` new documents for the other, taking its most confident predictions across the
    corpus that reach `confidence`. Documents the views disagree on are skipped, so that the weaker view does not
    propagate its errors to the stronger one.
    """

    max_labelled: int = 40_000
    rounds: int = 3
    per_round: int = 1_000
    confidence: float = 0.9


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    tags: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Predict the probability that each document is high quality, given `labels` with `doc_id` and `quality` (0 or 1).

    One classifier uses the text content, and the other uses only the document's `tags`, size and layout. A quarter
    of the labelled sample is held out to calibrate both and fit the ensemble weights. Returns one row per input row
    with `doc_id`, `content_score`, `metadata_score`, the combined `score`, and `keep` (whether `score` >= 0.5).

    Null text is treated as empty, and a null tag is its own category. Long texts are not truncated. Duplicate rows
    count once and get the same scores. Null or conflicting labels are ignored, and with no labels every score is
    0.5. Other columns are ignored, and empty input produces empty output.
    """
    features_df = written(describe(docs, tags))
    with Steps(docs.sparkSession) as steps:
        unique_docs = features_df.dropDuplicates(DOC_KEY).withColumn(
            "draw", F.xxhash64(*DOC_KEY)
        )
        examples = steps.save(
            unique_docs.join(
                steps.save(get_consistent_labels(labels, "quality")), "doc_id", "left"
            )
        )
        sample = (
            examples.filter("label IS NOT NULL")
            .orderBy("draw")
            .limit(training.max_labelled)
            .toArrow()
        )
        # Sort by label so that the round-robin train/calibration split is stratified.
        sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
        is_holdout = np.arange(len(sample)) % _CALIBRATION_FOLDS == 1
        models = co_train(
            sample.filter(~is_holdout),
            examples.filter("label IS NULL").drop("label"),
            training,
        )

    holdout = sample.filter(is_holdout)
    holdout_labels = holdout["label"].to_numpy()
    holdout_features = {view: _to_feature_matrix(holdout, view) for view in VIEWS}
    models = {
        view: models[view].calibrated(holdout_features[view], holdout_labels)
        for view in VIEWS
    }
    holdout_log_odds = np.column_stack(
        [models[view].log_odds(holdout_features[view]) for view in VIEWS]
    )
    ensemble = Logistic.fit(holdout_log_odds, holdout_labels, CALIBRATION_PENALTY)

    view_log_odds = (
        F.coalesce(models[view].column(F.col(view)), F.lit(0.0)).alias(view)
        for view in VIEWS
    )
    view_scores = (sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEWS)
    score = sigmoid(ensemble.column(F.array(*VIEWS))).alias("score")
    scored = features_df.select("doc_id", *view_log_odds).select(
        "doc_id", *view_scores, score
    )
    return scored.withColumn("keep", F.col("score") >= 0.5)


def co_train(
    labelled: pa.Table, unlabelled: DataFrame, training: CoTrainingConfig
) -> dict[str, Logistic]:
    """Fit one model per view on the labelled rows plus the pseudo-labels produced by the other view."""
    train_sets = {view: labelled.select(["draw", view, "label"]) for view in VIEWS}

    def fit_models() -> dict[str, Logistic]:
        return {
            view: Logistic.fit(
                _to_feature_matrix(table, view), table["label"].to_numpy()
            )
            for view, table in train_sets.items()
        }

    models = fit_models()
    # Pseudo-label quotas preserve the class balance and never exceed the number of true labels in any round.
    class_counts = np.bincount(labelled["label"].to_numpy(), minlength=2)
    quotas = (
        np.ceil(class_counts * min(1.0, training.per_round / max(len(labelled), 1)))
        .astype(int)
        .tolist()
    )
    for _ in range(training.rounds if all(quotas) else 0):
        for teacher, student in (VIEWS, VIEWS[::-1]):
            seen_keys = unlabelled.sparkSession.createDataFrame(
                train_sets[student].select(["draw"])
            )
            unseen = unlabelled.join(F.broadcast(seen_keys), "draw", "left_anti")
            predictions = unseen.select(
                "draw",
                student,
                models[teacher].column(F.col(teacher)).alias("log_odds"),
            )
            candidates = predictions.filter(
                F.sign("log_odds") * models[student].column(F.col(student))
                > -_UNCERTAINTY_MARGIN
            )
            pseudo_labelled = _select_most_confident(
                candidates, quotas, training.confidence
            ).toArrow()
            train_sets[student] = pa.concat_tables(
                [train_sets[student], pseudo_labelled.cast(train_sets[student].schema)]
            )
        models = fit_models()
    return models


def _select_most_confident(
    predictions: DataFrame, quotas: Sequence[int], min_confidence: float
) -> DataFrame:
    """Pseudo-label the most confident rows of each class that reach `min_confidence`, up to the class quota."""
    class_dfs = []
    for label, quota in enumerate(quotas):
        class_log_odds = F.col("log_odds") * (2 * label - 1)
        confident = (
            predictions.filter(sigmoid(class_log_odds) >= min_confidence)
            .orderBy(class_log_odds.desc(), "draw")
            .limit(quota)
        )
        class_dfs.append(confident.drop("log_odds").withColumn("label", F.lit(label)))
    return reduce(lambda a, b: a.unionByName(b), class_dfs)


def _to_feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    values = table[view].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), len(values) // max(len(table), 1))
