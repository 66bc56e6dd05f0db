import math
import os
import random
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from itertools import combinations
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import psutil
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewtally.llm import jobs, tokenization
from reviewtally.llm.packing import find_best_fill, pack_sequences, plan_bins, sequences
from reviewtally.llm.tokenization import TOKEN_DTYPE, CachingEncoder, tokenize_and_chunk
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_corpus_df, generate_text
from tests.support import to_multiset, make_df_from_columns, read_stored_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def get_tokenizer_path(filename: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def split_into_chunks(documents, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    chunk_rows = []
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        chunks = np.split(token_ids, range(max_length, len(token_ids), max_length))
        chunk_rows += [
            (doc_id, i, i * max_length, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]
    return chunk_rows


@pytest.mark.parametrize(
    ("name", "reuses_words"),
    [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_caching_encoder_matches_tokenizer_on_random_text(
    monkeypatch, name, reuses_words
):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    fragments = [*"aJsSİΣé7.,'! \n\x0b\x1c\x85\xa0\u030c\u0338\u3000联🔥"] * 9 + [
        "\x01",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    assert encoder.reuses_words == reuses_words
    for _ in range(1_500):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3)]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def megabytes_after_each_task(n_tasks: int) -> list[int]:
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    texts = pa.array([generate_text(1, 60_000)])
    rss_mb = []
    for _ in range(n_tasks):
        CachingEncoder(tokenizer_json).encode(texts)
        rss_mb.append(psutil.Process().memory_info().rss >> 20)
    return rss_mb


def test_worker_does_not_leak_memory_across_tasks():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_mb = pool.submit(megabytes_after_each_task, 36).result()
    assert min(rss_mb[-4:]) - max(rss_mb[4:8]) < 20


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 40))
def test_best_fill_matches_brute_force_subset_sum(lengths, capacity):
    selected = find_best_fill(Counter(lengths), capacity)
    subset_sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert selected <= Counter(lengths) and sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_bin_plan_for_trillion_chunks_is_compact_and_near_optimal():
    rng = random.Random(2)
    length_counts = {
        length: rng.randrange(1, 10**12 // (length + 200)) for length in range(1, 2_049)
    }
    plan = list(plan_bins(length_counts, 2_048))
    packed_counts = Counter()
    for pattern, n_bins in plan:
        packed_counts.update({length: n * n_bins for length, n in pattern.items()})
    assert packed_counts == length_counts and len(plan) < 10_000
    assert (
        sum(n_bins for _, n_bins in plan)
        < 1.001 * sum(length * n for length, n in length_counts.items()) / 2_048
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    documents = [*EDGE_CASE_DOCUMENTS, *((n, "a " * n) for n in (62, 63, 64))]
    packed_df = pack_sequences(
        tokenize_and_chunk(
            make_corpus_df(spark, documents), get_tokenizer_path(), 64
        ).withColumn("offset", F.lit("spare")),
        64,
    )
    sequence_bytes = {
        row.sequence_id: row.ids for row in sequences(packed_df).collect()
    }
    unpacked_chunks = (
        (*row[:4], sequence_bytes[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    )
    assert (
        to_multiset(unpacked_chunks) == to_multiset(split_into_chunks(documents, 64))
        and max(map(len, sequence_bytes.values())) == 4 * 64
    )


def test_job_packs_all_chunks_contiguously_with_near_optimal_sequence_count(
    spark, sample_dir
):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    rows = jobs.pack_documents(spark, sample_dir).orderBy("offset").collect()
    sequence_lengths = defaultdict(int)
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in split_into_chunks(documents, 2_048)
    )
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2_048 and len(
        sequence_lengths
    ) <= 1.005 * math.ceil(sum(sequence_lengths.values()) / 2_048)


def test_rejects_invalid_lengths_and_handles_empty_input(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_sequences(
            make_df_from_columns(spark, doc_id=[1, 2], piece=[0, 0], length=[9, None]),
            8,
        )
    assert jobs.build_packing_manifest(make_corpus_df(spark, [])).collect() == []
