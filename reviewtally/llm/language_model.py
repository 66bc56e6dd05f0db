"""Text scoring with a hidden Markov language model trained on the corpus itself."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtally.folders import Steps, written
from reviewtally.llm.arrays import lengths_to_offsets, range_sums
from reviewtally.llm.corpus import select_keyed_texts
from reviewtally.llm.hidden_markov import (
    SYMBOL_DTYPE,
    HiddenMarkov,
    baum_welch_pass,
    initial_model,
)
from reviewtally.llm.texts import Texts, binary_array, select_batch_columns, slices

# Count and length limits for the broadcast frequent words (18 MB at most). Other words are looked up with a join.
_FREQUENT_WORDS = 2**18
_FREQUENT_BYTES = 56
_SLICE_BYTES = 2**22
# Reserved symbols for end-of-text and out-of-vocabulary words.
_END, _OTHER = 0, 1


class LanguageModelConfig(NamedTuple):
    """Model size and training hyperparameters.

    Up to `words` words with at least `min_count` occurrences get their own emission probability in each of `states`
    states. All other words share one, split in proportion to their add-one smoothed counts. Training runs `passes`
    iterations over all training texts, in segments of `segment` tokens.
    """

    states: int = 12
    words: int = 30_000
    min_count: int = 3
    passes: int = 5
    segment: int = 512


class _Vocabulary(NamedTuple):
    """Training word counts (`word`, `n`), the most frequent words in descending order, and corpus totals."""

    counts: DataFrame
    frequent: pa.Table
    n_modelled: int
    n_texts: int
    n_words: int
    n_kinds: int

    @property
    def weights(self) -> np.ndarray:
        """The add-one smoothed count of each symbol. `_OTHER` includes one extra word type for all unseen words."""
        word_weights = self.frequent["n"].to_numpy()[: self.n_modelled] + 1
        return np.concatenate(
            (
                [
                    self.n_texts + 1,
                    self.n_words + self.n_kinds + 1 - word_weights.sum(),
                ],
                word_weights,
            )
        ).astype(float)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows that are not `held_out` and return every text's log10 probability as `score`.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token. For each row,
    returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), the corpus-wide `train_tokens`,
    `base_score` (an add-one smoothed unigram baseline) and `score`. All unseen words map to one unknown word.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Every row counts, including
    duplicates and null ids. A null `held_out` is treated as false. With no training data, end-of-text and the unknown
    word are equally likely. Other columns are ignored, and empty input yields no rows.
    """
    if config.words > np.iinfo(SYMBOL_DTYPE).max - _OTHER:
        raise ValueError("too many words for 16-bit symbols")
    texts = select_keyed_texts(
        docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
    ).select("doc_id", "held_out", "text")
    with Steps(docs.sparkSession) as steps:
        vocabulary = _build_vocabulary(
            steps.save(_count_words(texts.filter("NOT held_out"))), config
        )
        encoded = steps.save(
            _encode(texts, vocabulary).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        model = initial_model(vocabulary.weights, config.states)
        for _ in range(config.passes):
            model = baum_welch_pass(
                encoded.filter("NOT held_out"), model, config.segment
            )

        infrequent_words = encoded.select(
            "row", F.explode("infrequent").alias("word")
        ).join(vocabulary.counts, "word")
        infrequent_stats = infrequent_words.groupBy("row").agg(
            F.count("*").alias("n_found"), F.sum(F.log10(F.col("n") + 1)).alias("logs")
        )
        scored = _with_likelihood(
            encoded.drop("infrequent"), model, vocabulary.weights
        ).join(infrequent_stats, "row", "left")
        log_counts = F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
        n_train_tokens = vocabulary.n_words + vocabulary.n_texts
        total_weight = (
            n_train_tokens + vocabulary.n_kinds + min(vocabulary.n_texts, 1) + 1
        )
        return written(
            scored.select(
                "doc_id",
                "held_out",
                "n_tokens",
                (F.col("n_known") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
                F.lit(n_train_tokens).cast("long").alias("train_tokens"),
                (log_counts - F.col("n_tokens") * math.log10(total_weight)).alias(
                    "base_score"
                ),
                (log_counts + F.col("per_count")).alias("score"),
            )
        )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the count `n` of each `word`. The empty word represents the end-of-text token."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            unique_words, word_indices = (
                Texts.of(batch["text"]).lowered().words().distinct()
            )
            yield pa.record_batch(
                {"word": unique_words, "n": np.bincount(word_indices)}
            )
            yield pa.record_batch({"word": [b""], "n": [len(batch)]})

    return (
        texts.select("text")
        .mapInArrow(compute_partial_counts, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _build_vocabulary(counts: DataFrame, config: LanguageModelConfig) -> _Vocabulary:
    length = F.length("word")
    # The histogram is safe to collect: N tokens have fewer than sqrt(2 N) distinct word counts.
    histogram = (
        counts.groupBy((length > 0).alias("is_word"), "n")
        .count()
        .toArrow()
        .sort_by([("n", "descending")])
    )
    is_word, frequencies, n_types = (column.to_numpy() for column in histogram.columns)
    n_texts = int(frequencies[~is_word].sum())
    frequencies = frequencies[is_word]
    n_types = n_types[is_word]
    frequency_cutoff = int(
        frequencies[np.cumsum(n_types) > _FREQUENT_WORDS].max(initial=0)
    )
    frequent = counts.filter(
        (F.col("n") > frequency_cutoff) & length.between(1, _FREQUENT_BYTES)
    ).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])
    n_modelled = min(
        config.words, int((frequent["n"].to_numpy() >= config.min_count).sum())
    )
    return _Vocabulary(
        counts,
        frequent,
        n_modelled,
        n_texts,
        int(frequencies @ n_types),
        int(n_types.sum()),
    )


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each text as `symbols`, with totals over frequent words and end-of-text, and its `infrequent` words."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(
        vocabulary.frequent
    )
    n_modelled = vocabulary.n_modelled
    n_texts = vocabulary.n_texts

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = broadcast_vocabulary.value
        log_counts = np.log10(np.append(frequent["n"].to_numpy(), 0) + 1)
        for batch in slices(batches, _SLICE_BYTES):
            words = Texts.of(batch["text"]).lowered().words()
            unique_words, word_indices = words.distinct()
            ranks = (
                pc.index_in(unique_words, frequent["word"].combine_chunks())
                .fill_null(len(frequent))
                .to_numpy()[word_indices]
            )
            symbols = np.where(ranks < n_modelled, ranks + _OTHER + 1, _OTHER).astype(
                SYMBOL_DTYPE
            )
            n_words = np.diff(words.offsets)
            is_infrequent = ranks == len(frequent)
            n_infrequent = range_sums(is_infrequent, words.offsets)
            output_columns = {
                "symbols": binary_array(
                    np.insert(symbols, words.offsets[1:], _END),
                    lengths_to_offsets(n_words + 1),
                ),
                "n_tokens": n_words + 1,
                "n_known": n_words - n_infrequent + min(n_texts, 1),
                "log_counts": range_sums(log_counts[ranks], words.offsets)
                + math.log10(n_texts + 1),
                "infrequent": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_infrequent),
                    unique_words.take(word_indices[is_infrequent]),
                ),
            }
            yield pa.record_batch(
                {
                    **select_batch_columns(batch, ["doc_id", "held_out"]),
                    **output_columns,
                }
            )

    stats_schema = "n_tokens long, n_known long, log_counts double"
    return texts.mapInArrow(
        encode_partition,
        f"doc_id long, held_out boolean, symbols binary, {stats_schema}, infrequent array<binary>",
    )


def _with_likelihood(
    encoded: DataFrame, model: HiddenMarkov, weights: np.ndarray
) -> DataFrame:
    """Replace `symbols` with `per_count`, their log10 likelihood if every token had a smoothed count of 1."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        [*model._replace(emission=model.emission / weights[:, None])]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Scoring is vectorized across texts, so batching texts of similar length is more efficient.
        sorted_batches = (batch.sort_by("n_tokens") for batch in batches)
        for batch in slices(sorted_batches, 2**21, "symbols"):
            data, offsets = Texts.of(batch["symbols"])
            scores = HiddenMarkov(*broadcast_model.value).log10_likelihoods(
                data.view(SYMBOL_DTYPE), offsets // SYMBOL_DTYPE.itemsize
            )
            yield batch.drop_columns("symbols").append_column(
                "per_count", pa.array(scores)
            )

    return encoded.mapInArrow(
        score_partition, encoded.drop("symbols").schema.add("per_count", "double")
    )
