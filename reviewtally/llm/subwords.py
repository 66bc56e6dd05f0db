"""Represent texts as bags of hashed character n-grams (Bojanowski et al., 2017)."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewtally.llm.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_range_ids,
    range_hashes,
    range_sums,
    expand_ranges,
)
from reviewtally.llm.texts import Texts

BUCKETS = 2**22

_NGRAM_LENGTHS = np.arange(3, 7)
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


class Subwords(NamedTuple):
    """Dictionary-encoded texts, so that n-grams are computed once per distinct word.

    `uses` holds the dictionary index of each word occurrence, and `buckets` the hashed n-grams of each distinct word.
    """

    uses: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Subwords":
        """Split on whitespace and ASCII punctuation, wrap each lowercased word in `<` and `>`, and hash its n-grams."""
        texts = Texts.of(column)
        words = texts._replace(
            data=np.frombuffer(
                texts.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
            )
        ).words()
        vocab, word_ids = words.distinct()
        wrapped = Texts.of(
            pc.binary_join_element_wise(
                "<", pc.utf8_lower(vocab.cast(pa.string())), ">", ""
            )
        )

        char_offsets = np.flatnonzero(np.append(wrapped.data, 0) & 0xC0 != 0x80)
        word_bounds = np.searchsorted(char_offsets, wrapped.offsets)
        remaining_chars = np.repeat(word_bounds[1:], np.diff(word_bounds)) - np.arange(
            len(char_offsets) - 1
        )
        ngram_counts = np.searchsorted(_NGRAM_LENGTHS, remaining_chars, "right")
        offsets = lengths_to_offsets(ngram_counts)
        ends = char_offsets[
            expand_ranges(
                np.arange(len(remaining_chars)) + _NGRAM_LENGTHS[0], ngram_counts
            )
        ]
        hashes = range_hashes(
            wrapped.data, np.repeat(char_offsets[:-1], ngram_counts), ends
        )
        return cls(
            word_ids,
            words.offsets,
            (hashes % np.uint64(BUCKETS)).astype(np.int32),
            offsets[word_bounds],
        )

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.text_offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket `values` over all n-grams of each text."""
        return range_sums(
            range_sums(values[self.buckets], self.word_offsets)[self.uses],
            self.text_offsets,
        )

    def only(self, bucket_mask: np.ndarray) -> "Subwords":
        """Keep only the n-grams whose buckets are true in `bucket_mask`."""
        mask = bucket_mask[self.buckets]
        return self._replace(
            buckets=self.buckets[mask],
            word_offsets=lengths_to_offsets(mask)[self.word_offsets],
        )

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse n-gram counts as (text index, bucket, count) arrays, sorted by text and bucket."""
        vocab_size = max(len(self.word_offsets) - 1, 1)
        pairs, word_counts = np.unique(
            offsets_to_range_ids(self.text_offsets) * vocab_size + self.uses,
            return_counts=True,
        )
        text_idx, word_ids = np.divmod(pairs, vocab_size)
        ngram_counts = np.diff(self.word_offsets)[word_ids]
        packed = (
            np.repeat(text_idx * BUCKETS, ngram_counts)
            + self.buckets[expand_ranges(self.word_offsets[word_ids], ngram_counts)]
        )
        # Pack the counts into the low bits, because sort is several times faster than argsort.
        bits = int(word_counts.max(initial=0)).bit_length()
        packed = np.sort(packed << bits | np.repeat(word_counts, ngram_counts))
        group_starts = np.flatnonzero(changes(packed >> bits))
        return *np.divmod(packed[group_starts] >> bits, BUCKETS), np.add.reduceat(
            packed & (1 << bits) - 1, group_starts
        )
