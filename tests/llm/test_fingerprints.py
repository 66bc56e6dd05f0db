import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewtally.llm.arrays import window_hashes
from reviewtally.llm.fingerprints import (
    Syncmers,
    fingerprint_texts,
    likeness,
    matched_positions,
)
from reviewtally.llm.texts import Texts
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_corpus_df, generate_text
from tests.support import to_multiset


def anchors(*texts: str, syncmers: Syncmers = Syncmers()) -> list[np.ndarray]:
    return syncmers.anchors(Texts.of(pa.array(texts)))


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abc", max_size=40), min_size=1, max_size=3))
def test_anchors_are_closed_syncmers(texts):
    def is_syncmer(kmer: str) -> bool:
        smer_hashes = window_hashes(np.frombuffer(kmer.encode(), np.uint8), 3)
        return smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])

    for text, actual in zip(texts, anchors(*texts, syncmers=Syncmers(k=8, s=3))):
        expected = [
            start
            for start in range(len(text) - 7)
            if is_syncmer(text[start : start + 8])
        ]
        assert actual["position"].tolist() == (expected or [0])
        assert np.diff([-1, *expected, len(text) - 7]).max() <= 8 - 3


def test_matches_embedded_passage_at_shifted_offset():
    passage = generate_text(1, 100)
    prefix = generate_text(2, 37)
    passage_anchors, embedded_anchors = anchors(
        passage, f"{prefix}{passage}{generate_text(3, 63)}"
    )
    passage_offsets, embedded_offsets = matched_positions(
        passage_anchors, embedded_anchors
    )
    assert passage_offsets.tolist() == passage_anchors["position"].tolist() and set(
        embedded_offsets - passage_offsets
    ) == {len(prefix.encode())}


def test_similarity_is_fraction_of_shared_text():
    original, half_overlap, unrelated = anchors(
        generate_text(1, 400) + generate_text(2, 400),
        generate_text(1, 400) + generate_text(3, 400),
        generate_text(4, 800),
    )
    assert [
        likeness(original, candidate)
        for candidate in (original, half_overlap, unrelated)
    ] == [1, pytest.approx(0.5, abs=0.05), 0]


def test_fingerprints_edge_case_rows_independently(spark):
    docs_df = make_corpus_df(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {"copy": F.col("text"), "other": F.lit("something else")}
    )
    result_df = fingerprint_texts(docs_df, ["copy", "other"]).drop(
        "copy_fingerprint", "other_fingerprint"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, anchors(text or "")[0].tobytes(), 1.0, 0.0)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert fingerprint_texts(docs_df.limit(0)).collect() == []
