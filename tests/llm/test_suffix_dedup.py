import hashlib
import random
import re
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtally.llm import jobs
from reviewtally.llm.difference_cover import suffix_array
from reviewtally.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    replace_words,
    sort_distinct_documents,
    generate_text,
)
from tests.support import to_multiset, read_stored_rows


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 2**22]), max_size=60))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def brute_force_suffix_dedup(documents, length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(documents):
        data = (text or "").encode()
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\0+", keep_mask)
        ]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            keep_mask.count(0),
            bytes(compress(data, keep_mask)),
        )
    return [results[document] for document in documents]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(9, 2**15), (100, 200)], ids=["short", "crowded"]
)
def test_result_matches_brute_force(spark, length, shard_bytes):
    rng = random.Random(length)
    passage = generate_text(1, 60)
    line = generate_text(2, 10)
    texts = [
        *("".join(rng.choices("aé", k=rng.randrange(40))) for _ in range(60)),
        *(
            f"{generate_text(10 + n, n % 20)} {line} {generate_text(100 + n % 7, 20)}"
            for n in range(40)
        ),
        *(replace_words(passage, rng.randrange(60)) for _ in range(20)),
        *("z" * n for n in (length - 1, length, length + 1)),
        *("q" * (length - 1), "q" * (length - 1), "abc" * 1_500),
    ]
    # Short substrings repeat by chance, and the order of rows that share a doc_id is unspecified.
    documents = [
        *(EDGE_CASE_DOCUMENTS if length == 100 else EDGE_CASE_DOCUMENTS[:6]),
        *enumerate(texts),
    ]
    result_df = remove_repeated_bytes(
        make_corpus_df(spark, documents), length, shard_bytes
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_suffix_dedup(documents, length)
    )


def test_job_matches_brute_force(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    assert to_multiset(jobs.dedup_byte_strings(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, n_removed, deduped_bytes in brute_force_suffix_dedup(
            documents, 100
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_corpus_df(spark, [])).collect() == []
