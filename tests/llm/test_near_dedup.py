import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from reviewtally.folders import Steps
from reviewtally.llm import jobs
from reviewtally.llm.corpus import select_keyed_texts
from reviewtally.llm.lsh_forest import LSHForestConfig, find_candidate_pairs
from reviewtally.llm.minhash import with_signature
from reviewtally.llm.near_dedup import find_near_duplicates, without_near_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    replace_words,
    find_near_duplicate_representatives,
    generate_text,
    get_shingles,
    words_of,
)
from tests.support import to_multiset, read_stored_rows


def brute_force_near_dedup(documents) -> list[tuple]:
    representatives = find_near_duplicate_representatives(documents)
    return [
        (
            doc[0],
            len(get_shingles(words_of(doc[1]))),
            representatives[doc][0],
            representatives[doc] == doc,
        )
        for doc in documents
    ]


def find_representatives_by_all_pairs(texts: list[str]) -> list[int]:
    """Return the index of the first text in each text's cluster. Uses a matrix product for speed on large inputs."""
    shingle_sets = [get_shingles(words_of(text)) for text in texts]
    shared_shingles = [
        shingle
        for shingle, n in Counter(
            shingle for shingles in shingle_sets for shingle in shingles
        ).items()
        if n > 1
    ]
    incidence = np.array(
        [
            [shingle in shingles for shingle in shared_shingles]
            for shingles in shingle_sets
        ],
        float,
    )
    n_shared = incidence @ incidence.T
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    representatives = np.arange(len(shingle_sets))
    np.fill_diagonal(n_shared, sizes)
    for is_similar in 4 * n_shared >= 3 * (sizes[:, None] + sizes - n_shared):
        representatives[np.isin(representatives, representatives[is_similar])] = (
            representatives[is_similar].min()
        )
    return representatives.tolist()


def test_matches_brute_force_on_chains_large_clusters_and_edge_cases(spark):
    rng = random.Random(3)
    words = generate_text(1, 300).split()
    template = generate_text(2, 100)
    texts = [
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 12)),
        *(
            replace_words(
                template, *rng.sample(range(100), rng.randint(1, 4)), word=f"w{n}"
            )
            for n in range(300)
        ),
        *(f"{generate_text(3, 60)} {generate_text(1_000 + n, 25)}" for n in range(100)),
        f"{generate_text(3, 60)} {replace_words(generate_text(1_007, 25), 12)}",
        *[template] * 50,
        *(
            "a b c d e f g",
            "A B C  D\ne f g h",
            "k l m n o p",
            "k l m n o p q",
            "two words",
            "Two Words",
            "words two",
        ),
    ]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *zip(rng.sample(range(1_000), len(texts)), texts),
    ]
    assert to_multiset(
        find_near_duplicates(make_corpus_df(spark, documents))
    ) == to_multiset(brute_force_near_dedup(documents))


@pytest.mark.parametrize("salted", [False, True])
def test_job_matches_brute_force(spark, sample_dir, request, salted):
    if salted:
        request.getfixturevalue("as_if_huge")
    documents = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    assert to_multiset(jobs.group_near_duplicates(spark, sample_dir)) == to_multiset(
        brute_force_near_dedup(documents)
    )


def test_large_cluster_does_not_generate_all_candidate_pairs(spark):
    docs_df = make_corpus_df(
        spark,
        (
            (n, replace_words(generate_text(1, 200), n % 200, word=f"w{n}"))
            for n in range(2_000)
        ),
    )
    config = LSHForestConfig()
    signatures_df = with_signature(
        select_keyed_texts(docs_df), 5, config.trees * config.max_depth
    ).selectExpr("doc AS node", "signature")
    with Steps(spark) as steps:
        assert (
            2_000
            <= find_candidate_pairs(signatures_df, config, steps).count()
            < 2_000 * config.trees
        )


@pytest.mark.parametrize("n_copies, salted", [(2_000, False), (400, True)])
def test_clusters_match_brute_force_for_many_copies_near_similarity_threshold(
    spark, request, n_copies, salted
):
    if salted:
        request.getfixturevalue("as_if_huge")
    # Synthetic data: copies of one text, each slightly truncated and with a few words replaced.
    rng = random.Random(5)
    words = generate_text(1, 200).split()
    texts = [" ".join(words[: rng.randint(190, 200)]) for _ in range(n_copies)]
    texts = [
        replace_words(text, *rng.sample(range(200), rng.randint(4, 6)), word=f"w{n}")
        for n, text in enumerate(texts)
    ]
    result_df = find_near_duplicates(make_corpus_df(spark, enumerate(texts)))
    representatives = find_representatives_by_all_pairs(texts)
    assert result_df.filter("kept").count() == len(set(representatives))
    assert to_multiset(result_df.drop("n_shingles")) == to_multiset(
        (n, representative, n == representative)
        for n, representative in enumerate(representatives)
    )


@pytest.mark.parametrize("in_ranges", [False, True])
def test_large_branch_pairs_adjacent_nodes_in_signature_order(
    spark, request, in_ranges
):
    if in_ranges:
        request.getfixturevalue("as_if_huge")
    nodes = random.Random(7).sample(range(3_000), 3_000)
    rows = [(node, position.to_bytes(16, "big")) for position, node in enumerate(nodes)]
    signatures_df = spark.createDataFrame(sorted(rows), "node long, signature binary")
    with Steps(spark) as steps:
        pairs = set(
            map(
                frozenset,
                find_candidate_pairs(signatures_df, LSHForestConfig(trees=1), steps)
                .drop("votes")
                .collect(),
            )
        )
    assert sum(frozenset(pair) in pairs for pair in pairwise(nodes)) == len(nodes) - 1


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = make_corpus_df(spark, EDGE_CASE_DOCUMENTS)
    deduped_df = without_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        set(find_near_duplicate_representatives(EDGE_CASE_DOCUMENTS).values())
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).collect() == []
