import random

import pytest
from pyspark.sql import functions as F

from reviewtally.llm import decontamination, jobs
from reviewtally.llm.decontamination import (
    OverlapConfig,
    detect_benchmark_overlap,
    plan_passes,
    drop_contaminated_docs,
)
from reviewtally.llm.simhash import window_fingerprints, join_within_radius
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    replace_words,
    generate_text,
    get_shingles,
)
from tests.support import (
    to_multiset,
    make_df_from_columns,
    read_stored_rows,
    collect_tuples,
)


def test_simhash_bits_are_majority_vote_of_word_hashes(spark):
    words_df = make_df_from_columns(spark, words=[generate_text(1, 60).split()])
    sizes = OverlapConfig().sizes
    hashes = words_df.select(
        F.transform("words", lambda word: F.xxhash64(word))
    ).first()[0]
    actual = collect_tuples(
        window_fingerprints(words_df, sizes, stride=3).drop("words")
    )
    assert len(actual) == 20 * len(sizes)
    for start, level, fingerprint in actual:
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + sizes[level]])
            for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            2 * n > sizes[level] for n in bit_counts
        ]


@pytest.mark.parametrize(
    "radius, compact",
    [(0, False), (3, False), (7, False), (8, False), (7, True), (8, True)],
)
def test_join_matches_exactly_the_fingerprints_within_hamming_radius(
    spark, radius, compact
):
    rng = random.Random(radius)
    flipped_bits = [rng.sample(range(64), rng.randrange(11)) for _ in range(3_000)]
    masks = [
        (sum(1 << bit for bit in bits) + 2**63) % 2**64 - 2**63 for bits in flipped_bits
    ]
    probes_df = make_df_from_columns(
        spark,
        n=range(3_000),
        level=[1] * 3_000,
        fingerprint=[mask ^ -12_345 for mask in masks],
    )
    matched_df = join_within_radius(
        probes_df,
        make_df_from_columns(spark, level=[1], fingerprint=[-12_345]),
        radius,
        compact,
    )
    assert set(collect_tuples(matched_df.select("n"))) == {
        (n,) for n, bits in enumerate(flipped_bits) if len(bits) <= radius
    }


def test_detects_quotes_at_any_offset_and_length(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_ROWS", 20_000)
    items = {n: generate_text(n, n) for n in (12, 13, 25, 50, 200)}
    contexts = [
        (generate_text(500, n_before), generate_text(501, n_after))
        for n_before, n_after in enumerate([0, 9, 0, 5])
    ]
    quotes = [
        (n, f"{prefix} {item} {suffix}")
        for n, item in items.items()
        for prefix, suffix in contexts
    ]
    quotes += [
        (25, items[25].upper().replace(" ", " |\n")),
        (12, f"{generate_text(502, 20_000)} {items[12]}"),
    ]
    edited_quotes = [
        replace_words(items[50], 20),
        items[50].replace(". ", ". put in ", 1),
        " ".join(items[50].split()[:42]),
    ]
    non_matches = [
        " ".join(items[50].split()[:25]),
        " ".join(reversed(items[25].split())),
    ]
    documents = [
        *enumerate([text for _, text in quotes] + edited_quotes + non_matches),
        *EDGE_CASE_DOCUMENTS,
    ]
    benchmark_df = make_corpus_df(
        spark, [*items.items(), (12, items[12]), (1, None), (2, "?!")], "item_id"
    )
    rows = detect_benchmark_overlap(
        make_corpus_df(spark, documents), benchmark_df
    ).collect()

    assert to_multiset(row[:1] for row in rows) == to_multiset(
        document[:1] for document in documents
    )
    contaminated_rows = sorted(row for row in rows if row.contaminated)
    assert contaminated_rows[: len(quotes)] == [
        (n, True, 1, item_id, 1) for n, (item_id, _) in enumerate(quotes)
    ]
    assert [
        row.similarity for row in contaminated_rows[len(quotes) :]
    ] == pytest.approx([41 / 46, 42 / 46, 38 / 46])
    assert {row[2:] for row in rows if not row.contaminated} == {(0, None, 0)}


@pytest.mark.parametrize("compact", [False, True])
def test_edited_quote_precision_and_recall_against_brute_force(
    spark, monkeypatch, compact
):
    if compact:
        monkeypatch.setattr(decontamination, "INDEX_ROWS", 4_000)
    rng = random.Random(4)
    items = [generate_text(n, 15 + 3 * n).replace(".", "") for n in range(30)]
    quotes = []
    for item in items * 20:
        words = item.split()
        for _ in range(rng.randint(1, 4)):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["other"], [words[position], "extra"]]
            )
        quotes.append(
            f"{generate_text(500, rng.randrange(9))} {' '.join(words)} {generate_text(501, rng.randrange(9))}"
        )
    item_shingles = [get_shingles(item.split()) for item in items]
    doc_shingles = [get_shingles(quote.split()) for quote in quotes]
    containment = {
        (n, i): len(doc & item) / len(item)
        for n, doc in enumerate(doc_shingles)
        for i, item in enumerate(item_shingles)
    }
    expected = {pair for pair, score in containment.items() if score >= 0.75}

    overlap_df = detect_benchmark_overlap(
        make_corpus_df(spark, enumerate(quotes)),
        make_corpus_df(spark, enumerate(items), "item_id"),
    )
    actual = {
        (row.doc_id, row.item_id): row.similarity
        for row in overlap_df.filter("contaminated").collect()
    }
    assert 200 < len(expected) < len(quotes) and actual.keys() <= expected
    assert actual == pytest.approx({pair: containment[pair] for pair in actual})
    assert len(actual) >= 0.99 * len(expected)


def test_plans_few_bounded_passes_for_large_benchmark():
    assert [plan_passes(n, 7) for n in (0, 14_000, 20_000, 250_000, 600_000)] == [
        (1, False),
        (1, False),
        (2, False),
        (1, True),
        (3, True),
    ]


def test_ignores_shared_template_and_detects_short_items(spark):
    template = generate_text(1, 40)
    items = [
        *((n, f"{template} {generate_text(10 + n, 10)}") for n in range(30)),
        (None, "Shibboleth"),
    ]
    docs_df = make_corpus_df(
        spark,
        enumerate(
            [
                f"{template} {generate_text(2, 10)}",
                items[3][1],
                "say shibboleth, friend",
                None,
            ]
        ),
    )
    clean_df = drop_contaminated_docs(docs_df, make_corpus_df(spark, items, "item_id"))
    assert clean_df.dtypes == docs_df.dtypes and to_multiset(
        clean_df.select("doc_id")
    ) == to_multiset([(0,), (3,)])


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    items = [row["text"].upper() for row in read_stored_rows(sample_dir, "benchmark")]
    documents = read_stored_rows(sample_dir, "documents")
    expected_rows = [
        row for row in documents if any(item in row["text"].upper() for item in items)
    ]
    contaminated_df = jobs.find_benchmark_leaks(spark, sample_dir).filter(
        "contaminated"
    )
    assert expected_rows and to_multiset(
        contaminated_df.select("doc_id")
    ) == to_multiset((row["doc_id"],) for row in expected_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    non_empty, empty = [(1, generate_text(1, 20))], []
    assert collect_tuples(
        detect_benchmark_overlap(
            make_corpus_df(spark, non_empty), make_corpus_df(spark, empty, "item_id")
        )
    ) == [(1, False, 0, None, 0)]
    assert (
        detect_benchmark_overlap(
            make_corpus_df(spark, empty), make_corpus_df(spark, non_empty, "item_id")
        ).collect()
        == []
    )
