import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewtally.llm import jobs
from reviewtally.llm.logistic import Logistic
from reviewtally.llm.quality import CoTrainingConfig, co_train, score_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    compute_roc_auc,
    make_corpus_df,
    labels,
)
from tests.support import to_multiset, collect_tuples


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scored_df = jobs.classify_quality(spark, sample_dir).join(
        jobs.table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").toArrow().to_pydict()
    assert np.mean(np.equal(held_out["keep"], held_out["quality"])) > 0.93
    for score_col in ("content_score", "metadata_score", "score"):
        assert compute_roc_auc(held_out[score_col], held_out["quality"]) > 0.8


def test_co_training_learns_metadata_signal_absent_from_labelled_data(spark):
    def make_feature_table(signs, draws, has_metadata_signal):
        content = pa.array([[float(sign)] for sign in signs], pa.list_(pa.float32()))
        metadata = pa.array(
            [[float(sign * has_metadata_signal)] for sign in signs],
            pa.list_(pa.float32()),
        )
        return pa.table({"draw": draws, "content": content, "metadata": metadata})

    labelled_table = make_feature_table([-1, 1] * 30, range(60), False).append_column(
        "label", pa.array([0, 1] * 30, pa.int32())
    )
    unlabelled_df = spark.createDataFrame(
        make_feature_table([-1, 1] * 100, range(100, 300), True)
    )
    baseline, co_trained = (
        co_train(labelled_table, unlabelled_df, CoTrainingConfig(rounds=rounds))[
            "metadata"
        ]
        for rounds in (0, 2)
    )
    assert baseline.weights[0] == pytest.approx(0) and co_trained.weights[0] > 2


def test_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    y_true = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * features[:, 0]))
    calibrated = Logistic(np.array([9.0]), 4.0).calibrated(features, y_true)
    assert [*calibrated.weights, calibrated.bias] == pytest.approx([2, -1], abs=0.1)


def test_scoring_handles_edge_case_documents_and_labels(spark):
    docs_df = make_corpus_df(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {"source": F.lit(None).cast("string"), "lang": F.lit("en")}
    )
    edge_case_labels_df = labels(
        spark,
        "quality",
        [(-5, 1), (-5, 1), (9_006, 1), (9_007, 0), (9_004, 0), (9_004, 1), (None, 1)],
    )
    scored_rows = score_quality(
        docs_df, edge_case_labels_df, training=CoTrainingConfig(rounds=1)
    ).collect()
    assert to_multiset(row[:1] for row in scored_rows) == to_multiset(
        document[:1] for document in EDGE_CASE_DOCUMENTS
    )
    assert all(
        0 <= row.score <= 1 and row.keep == (row.score >= 0.5) for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (9_001, 9_002)}) == 1

    assert set(
        collect_tuples(
            score_quality(
                docs_df, labels(spark, "quality", [(-5, None)]), tags=()
            ).select("score")
        )
    ) == {(0.5,)}
    assert score_quality(docs_df.limit(0), edge_case_labels_df).collect() == []
