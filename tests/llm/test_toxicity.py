"""Toxicity classifier tests. All toxic terms are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewtally.llm import jobs
from reviewtally.llm.subwords import Subwords
from reviewtally.llm.toxicity import score_toxicity, train_toxicity, drop_toxic_docs
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    compute_roc_auc,
    make_corpus_df,
    replace_words,
    labels,
    generate_text,
)
from tests.support import to_multiset, collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            replace_words(generate_text(n, 80), 5, 40, word="gronkwaffle")
            if n % 4 == 0
            else generate_text(n, 80)
        )
        for n in range(200)
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(200)),
        (9_001, 0),
        (9_006, 0),
        (None, 1),
        (9_002, None),
        (1, 1),
    ]
    return train_toxicity(
        make_corpus_df(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS]),
        labels(spark, "toxic", label_rows),
    )


def test_subword_bags_count_character_ngrams_of_every_word():
    text_indices, _, counts = Subwords.of(pa.array(["Été, été!", "", "a"])).bags()
    # <ét, été, té>, <été, été> and <été> each occur twice in text 0; <a> occurs once in text 2.
    assert sorted(zip(text_indices, counts)) == [(0, 2)] * 6 + [(2, 1)]


def test_subwords_detect_unseen_misspellings(spark, model):
    spellings = [
        "harmless",
        "gronkwaffle",
        "GRONKWAFLE!",
        "gr0nkwaffle",
        "gronkwafffles",
    ]
    docs_df = make_corpus_df(
        spark,
        enumerate(
            replace_words(generate_text(999, 80), 5, 40, 60, word=word)
            for word in spellings
        ),
    )
    assert [
        row.predicted
        for row in score_toxicity(docs_df, model).orderBy("doc_id").collect()
    ] == [0, 1, 1, 1, 1]


def test_keeps_edge_cases_and_detects_toxicity_at_end_of_long_document(spark, model):
    docs_df = make_corpus_df(
        spark,
        [*EDGE_CASE_DOCUMENTS, (1, generate_text(1, 50_000) + " gronkwaffle" * 1_500)],
    )
    filtered_df = drop_toxic_docs(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= score <= 1
        for (score,) in collect_tuples(score_toxicity(docs_df, model).select("score"))
    )


def test_keeps_clean_rows_that_share_doc_id_with_toxic_row(spark, model, as_if_huge):
    toxic_text = replace_words(generate_text(999, 80), 5, 40, 60, word="gronkwaffle")
    clean_rows = [
        (1, generate_text(1, 80)),
        (None, generate_text(2, 80)),
        (None, None),
        *[(2, generate_text(3, 80))] * 2,
    ]
    docs_df = make_corpus_df(
        spark,
        [*clean_rows, (1, toxic_text), (None, toxic_text), *[(3, toxic_text)] * 2],
    )
    docs_df = docs_df.withColumn("headers", F.create_map(F.lit("lang"), F.lit("en")))
    filtered_df = drop_toxic_docs(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(clean_rows)


def test_classifies_held_out_documents_accurately(spark, large_sample_dir):
    held_out_df = jobs.classify_toxicity(spark, large_sample_dir).filter("held_out")
    scored_df = held_out_df.join(
        jobs.table(spark, large_sample_dir, "labels"), "doc_id"
    )
    scores, y_pred, y_true = map(
        np.array, zip(*collect_tuples(scored_df.select("score", "predicted", "toxic")))
    )
    assert compute_roc_auc(scores, y_true) > 0.97
    assert y_pred[y_true == 1].mean() > 0.9 and y_true[y_pred == 1].mean() > 0.95


def test_training_and_scoring_handle_empty_input(spark):
    empty_model = train_toxicity(make_corpus_df(spark, []), labels(spark, "toxic", []))
    assert collect_tuples(
        score_toxicity(make_corpus_df(spark, [(1, "gronkwaffle")]), empty_model).select(
            "predicted"
        )
    ) == [(0,)]
    assert score_toxicity(make_corpus_df(spark, []), empty_model).collect() == []
