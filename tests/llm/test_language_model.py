import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewtally.llm import jobs, language_model
from reviewtally.llm.arrays import lengths_to_offsets
from reviewtally.llm.hidden_markov import HiddenMarkov
from reviewtally.llm.language_model import LanguageModelConfig, score_texts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    generate_text,
    words_of,
)
from tests.support import to_multiset, collect_tuples

SMALL_MODEL_SHAPE = LanguageModelConfig(states=3, words=2, min_count=1, passes=1)


def test_hmm_likelihoods_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(1)
    model = HiddenMarkov(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    start, transition, emission = model
    sequences = [[1, 0], [3], [2, 2, 0, 1, 3], [0, 3]]
    log_likelihoods = []
    expected = HiddenMarkov(*map(np.zeros_like, model))
    for symbols in sequences:
        paths = [np.array(path) for path in product(range(3), repeat=len(symbols))]
        path_probs = [
            start[p[0]] * transition[p[:-1], p[1:]].prod() * emission[symbols, p].prod()
            for p in paths
        ]
        log_likelihoods.append(math.log10(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            for counts, indices in zip(
                expected, (path[0], (path[:-1], path[1:]), (symbols, path))
            ):
                np.add.at(counts, indices, prob / sum(path_probs))

    batch = np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    assert model.log10_likelihoods(*batch) == pytest.approx(log_likelihoods)
    assert np.vstack(model.expected_counts(*batch)) == pytest.approx(
        np.vstack(expected)
    )


def test_counts_and_base_scores_are_exact_for_frequent_and_rare_words(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_FREQUENT_WORDS", 50)
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((n, generate_text(n, 30) + " Unheard" * (n % 2)) for n in range(10)),
    ]

    def is_held_out(doc_id) -> bool:
        return doc_id is not None and doc_id % 2 == 1

    counts = Counter(
        word
        for doc_id, text in documents
        if not is_held_out(doc_id)
        for word in [*words_of(text), ""]
    )

    def build_expected_row(doc_id, text) -> tuple:
        token_counts = [counts[word] for word in [*words_of(text), ""]]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )

    scored_rows = collect_tuples(
        score_texts(
            make_corpus_df(spark, documents),
            F.pmod("doc_id", F.lit(2)) == 1,
            SMALL_MODEL_SHAPE,
        )
    )
    assert to_multiset(row[:-1] for row in scored_rows) == to_multiset(
        build_expected_row(*document) for document in documents
    )
    assert all(-math.inf < row[-1] < 0 for row in scored_rows)


def test_text_probabilities_sum_to_one(spark):
    training_docs = [(-1, text) for text in [""] * 200 + ["a", "a b", "b", "a c"]]
    all_short_texts = [
        " ".join(words)
        for n in range(6)
        for words in product(["a", "b", "c", "unseen"], repeat=n)
    ]
    scored_df = score_texts(
        make_corpus_df(spark, [*training_docs, *enumerate(all_short_texts)]),
        F.col("doc_id") >= 0,
        SMALL_MODEL_SHAPE,
    )
    assert scored_df.filter("held_out").agg(F.sum(F.pow(10, "score"))).first()[
        0
    ] == pytest.approx(1, abs=1e-5)


def test_held_out_perplexity_is_lower_than_unigram_baseline(spark, sample_dir):
    held_out_df = jobs.score_language(spark, sample_dir).filter("held_out")
    gain_per_token = held_out_df.agg(
        F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    ).first()[0]
    assert 10**-gain_per_token < 0.6


def test_handles_empty_training_set_and_empty_corpus(spark):
    [row] = score_texts(
        make_corpus_df(spark, [(1, "a b")]), F.lit(True), SMALL_MODEL_SHAPE
    ).collect()
    assert row == (1, True, 3, 0, 0, 0, pytest.approx(3 * math.log10(0.5)))
    assert (
        score_texts(
            make_corpus_df(spark, []), F.lit(False), SMALL_MODEL_SHAPE
        ).collect()
        == []
    )
