"""Feature extraction for the two co-training views of a document: content and metadata."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtally.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    lengths_to_offsets,
    offsets_to_range_ids,
    range_sums,
)
from reviewtally.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from reviewtally.llm.texts import Texts, select_batch_columns, is_space, slices

VIEWS = ("content", "metadata")

_TAG_BUCKETS = 32
_WORD_LENGTHS = (2, 3, 4, 5, 7, 10, 15, 25)
_LINE_LENGTHS = (2, 16, 48, 128, 512)


def describe(docs: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return each row's `DOC_KEY`, `doc_id` and one feature array per view. `tags` names categorical columns."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts.of(batch["text"])
            tag_buckets = (
                batch["tags"].flatten().to_numpy().reshape(len(batch), len(tags))
            )
            views = {
                "content": _to_list_array(_extract_content_features(texts)),
                "metadata": _to_list_array(_metadata(texts, tag_buckets)),
            }
            yield pa.record_batch(
                {**select_batch_columns(batch, [*DOC_KEY, "doc_id"]), **views}
            )

    hashed_tags = (
        F.pmod(F.hash(F.lit(tag), docs[tag].cast("string")), F.lit(_TAG_BUCKETS))
        for tag in tags
    )
    keyed_texts = select_keyed_texts(
        docs, F.array(*hashed_tags).cast("array<int>").alias("tags")
    )
    return keyed_texts.mapInArrow(
        extract_features,
        f"{DOC_KEY_SCHEMA}, doc_id long, content array<float>, metadata array<float>",
    )


def _to_list_array(features: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
    return pa.ListArray.from_arrays(offsets, features.astype(np.float32).ravel())


def _histograms(
    text_ids: np.ndarray, bin_ids: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    """Return a normalized histogram per text, given each item's text index and bin index."""
    counts = np.bincount(
        text_ids * n_bins + bin_ids, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _extract_content_features(texts: Texts) -> np.ndarray:
    """Compute character class ratios, word and n-gram repetition rates, and the word length distribution."""
    data = texts.data
    words = texts.words()
    n_texts = len(texts.offsets) - 1
    upper, lower, digit = (
        (data >= first) & (data <= last) for first, last in (b"AZ", b"az", b"09")
    )
    non_ascii = data > 127
    period = data == ord(".")
    comma = data == ord(",")
    space = is_space(data)
    symbol = ~(upper | lower | digit | non_ascii | period | comma | space)
    n_bytes = np.maximum(np.diff(texts.offsets), 1)
    ratios = [
        range_sums(mask, texts.offsets) / n_bytes
        for mask in (upper, digit, non_ascii, period, comma, space, symbol)
    ]

    text_ids = offsets_to_range_ids(words.offsets)
    n_words = np.maximum(np.diff(words.offsets), 1)
    # Store the text index in the high bits of each n-gram key, so one sort finds the duplicates within every text.
    id_bits = np.uint64(n_texts.bit_length())
    text_prefixes = text_ids.astype(np.uint64) << np.uint64(64) - id_bits
    ngram_keys = text_prefixes | words.hashes() >> id_bits
    ratios.append(range_sums(~changes(ngram_keys), words.offsets) / n_words)
    for ngram_size in (1, 2, 4, 8):
        ratios.append(
            range_sums(~changes(np.sort(ngram_keys)), words.offsets) / n_words
        )
        next_indices = np.minimum(
            np.arange(len(text_ids)) + ngram_size, words.offsets[text_ids + 1] - 1
        )
        ngram_keys = (
            text_prefixes
            | mix64(
                (ngram_keys << id_bits) * GOLDEN_GAMMA
                + (ngram_keys[next_indices] << id_bits)
            )
            >> id_bits
        )

    word_length_hist = _histograms(
        text_ids,
        np.digitize(words.ends - words.starts, _WORD_LENGTHS),
        n_texts,
        len(_WORD_LENGTHS) + 1,
    )
    ratios = np.column_stack((*ratios, word_length_hist))
    return np.column_stack((ratios, np.sqrt(ratios)))


def _metadata(texts: Texts, tag_buckets: np.ndarray) -> np.ndarray:
    """Compute metadata features from each document's hashed tags, raw and compressed size, and line lengths."""
    n_bytes = np.diff(texts.offsets)
    n_texts = len(texts.offsets) - 1
    codec = pa.Codec("zstd", 1)
    compressed_size = np.array(
        [
            len(codec.compress(text))
            for text in np.split(texts.data, texts.offsets[1:-1])
        ]
    )
    compression_ratio = np.minimum(compressed_size / np.maximum(n_bytes, 1), 1)
    log_size = np.log1p(n_bytes)

    line_offsets = np.union1d(
        np.flatnonzero(texts.data == 10) + 1, lengths_to_offsets(n_bytes)
    )
    text_ids = texts.text_at(line_offsets[:-1])
    line_lengths = np.diff(line_offsets)
    max_line_length = np.zeros(n_texts, np.int64)
    np.maximum.at(max_line_length, text_ids, line_lengths)
    line_length_hist = _histograms(
        text_ids,
        np.digitize(line_lengths, _LINE_LENGTHS),
        n_texts,
        len(_LINE_LENGTHS) + 1,
    )
    line_stats = (
        np.log1p(np.bincount(text_ids, minlength=n_texts)),
        np.log1p(max_line_length),
        max_line_length / np.maximum(n_bytes, 1),
    )

    tag_features = np.zeros((n_texts, _TAG_BUCKETS))
    tag_features[np.arange(n_texts)[:, None], tag_buckets] = 1
    return np.column_stack(
        (
            log_size,
            log_size**2,
            np.log1p(compressed_size),
            compression_ratio,
            compression_ratio**2,
            *line_stats,
            line_length_hist,
            tag_features,
        )
    )
