"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewtally.llm.arrays import lengths_to_offsets, expand_ranges
from reviewtally.llm.texts import Texts, binary_array, slices

TOKEN_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 2**19
_WORDS_PER_CALL = 64
# Words made up of these letters need no normalization or further splitting.
_PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿ"
# Synthetic text covering every kind of word boundary, plus case-folding edge cases.
_PROBE_TEXT = (
    "The CAT's, Été.\tA.B,c\r\n 3.5, x.. J̌, İ\x0b\x0cΣΑΣ. 联想, é.)  it'S.'s ́a"
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into chunks of `max_length` plus any remainder.

    `tokenizer_file` is the path to a `tokenizers` library file on the driver. Returns `doc_id`, the zero-based chunk
    index `piece`, the chunk's token offset `start`, its `length`, and its `ids` as little-endian 32-bit integers.

    A null or empty text yields only `end_id`. Every row is encoded, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slices(batches, 2**21):
            encoder = encoder or CachingEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            n_chunks = -(-sizes // max_length)
            text_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = expand_ranges(np.zeros_like(n_chunks), n_chunks)
            lengths = np.minimum(sizes[text_idx] - chunk_idx * max_length, max_length)
            chunk_columns = {
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * max_length,
                "length": lengths,
            }
            ids = binary_array(ids, lengths_to_offsets(lengths))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(text_idx), **chunk_columns, "ids": ids}
            )

    text = F.make_valid_utf8(F.coalesce(docs["text"].cast("string"), F.lit("")))
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"))
    return texts.mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Tokenizer wrapper that caches the ids of each distinct word, giving the same output many times faster.

    Caching requires a tokenizer that drops whitespace, ignores case, marks word endings, and never merges a letter
    with a following punctuation mark or digit. If a check on a probe text fails, it falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The model's internal word cache outlives the model, so a worker would leak one cache per task.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._reserved = [
            str(token).lower().encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[bytes, bytes] = {}
        self.reuses_words = False
        if word_suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocab = self._tokenizer.get_vocab()
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(word_suffix)
                ]
            ] = True
            self._spelling = {
                letter: pre_tokenize(letter)[0][0] for letter in _PLAIN_LETTERS
            }
            self._model = Tokenizer(self._tokenizer.model)
            per_word_ids, _ = self._by_words(
                _lowercase_ascii(Texts.of(pa.array([_PROBE_TEXT])))
            )
            self.reuses_words = np.array_equal(
                per_word_ids, self._whole([_PROBE_TEXT])[0]
            )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text within them."""
        texts = _lowercase_ascii(Texts.of(column))
        data = texts.data.tobytes()
        # Added tokens are matched verbatim, before any case folding or splitting.
        if not self.reuses_words or any(token in data for token in self._reserved):
            return self._whole(column.to_pylist())
        return self._by_words(texts)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return _flatten_token_ids(id_lists), lengths_to_offsets(
            [len(ids) for ids in id_lists]
        )

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Fast path of `_whole` that passes words of `_PLAIN_LETTERS` directly to the tokenizer's model in batches."""
        joined = " ".join(words)
        for letter, replacement in self._spelling.items():
            joined = joined.replace(letter, replacement)
        pretokenized = joined.split()
        batches = [
            pretokenized[i : i + _WORDS_PER_CALL]
            for i in range(0, len(pretokenized), _WORDS_PER_CALL)
        ]
        ids = _flatten_token_ids(
            self._model.encode_batch_fast([batch], is_pretokenized=True)[0].ids
            for batch in batches
        )
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return (ids, offsets) if len(offsets) == len(words) + 1 else self._whole(words)

    def _by_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        words = texts.words(also_before=_find_trailing_punctuation(texts.data))
        unique_words, word_ids = words.distinct()
        encoded = np.fromiter(
            map(self._known.get, _to_numpy(unique_words)), object, len(unique_words)
        )
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        is_plain = _to_numpy(
            pc.match_substring_regex(
                unique_words.take(cache_misses).cast(pa.string()),
                rf"\A[{_PLAIN_LETTERS}]+\z",
            )
        )
        for indices, encode in (
            (cache_misses[is_plain], self._plain),
            (cache_misses[~is_plain], self._whole),
        ):
            uncached_words = unique_words.take(indices)
            encoded[indices] = _to_numpy(
                binary_array(
                    *encode(_to_numpy(uncached_words.cast(pa.string())).tolist())
                )
            )
            self._known.update(zip(_to_numpy(uncached_words), encoded[indices]))
        ids, offsets = Texts.of(pa.array(encoded, pa.large_binary()).take(word_ids))
        return ids.view(TOKEN_DTYPE), offsets[words.offsets] // TOKEN_DTYPE.itemsize


def _flatten_token_ids(id_lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE)


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _lowercase_ascii(texts: Texts) -> Texts:
    """Lowercase ASCII letters, except before a possible combining mark, where case can affect Unicode composition."""
    lowered = texts.lowered()
    before_combining = np.flatnonzero(texts.data[1:] >= 0xCC)
    lowered.data[before_combining] = texts.data[before_combining]
    return lowered


def _find_trailing_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the positions of characters from `!` to `@` (including digits) that follow a lowercase ASCII letter."""
    before_punctuation = np.flatnonzero(data[1:] - np.uint8(33) < 32)
    return before_punctuation[data[before_punctuation] - np.uint8(97) < 26] + 1
