"""Passage deduplication using sliding windows of sentences (Raffel et al., 2020)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtally.folders import Steps, written
from reviewtally.llm.arrays import (
    changes,
    uint64_windows,
    lengths_to_offsets,
    offsets_to_range_ids,
    range_hashes,
    sliding_extreme,
    expand_ranges,
    window_hashes,
)
from reviewtally.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    to_keyed_structs,
    select_keyed_texts,
    text_bytes,
)
from reviewtally.llm.excision import (
    total_span_bytes,
    remove_spans,
    merge_marks_into_spans,
    with_spans,
)
from reviewtally.llm.texts import Texts, Words, select_batch_columns, slices
from reviewtally.operators.lookups import salted_join

# ASCII terminators end a sentence only before whitespace, optionally with closing punctuation in between.
# Fullwidth terminators end a sentence anywhere.
_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_FULLWIDTH_TERMINATORS = [int.from_bytes(mark.encode(), "little") for mark in "。！？"]

_RANGE_SCHEMA = f"{DOC_KEY_SCHEMA}, hash long, start int, end int"


class SpanConfig(NamedTuple):
    """Settings that control which spans are compared for deduplication.

    A span of `sentences` sentences starts at every sentence and is extended until it reaches `min_bytes`. This
    avoids matching greetings or short text like "Yes. No. Yes." that repeats by chance. Fewer sentences also form
    a span if they reach `long_bytes`, so that passages of a few long sentences are not missed.

    A sentence of more than `run_on_words` words is treated as unpunctuated text, such as a transcript. It is also
    split into clauses of up to `clause_words` words, which form spans like the sentences of a separate text.

    A duplicate passage may start and end mid-sentence and so contain no complete span. Any run of more than
    `run_on_words` words that span removal leaves intact is therefore compared word by word, across sentence
    boundaries.
    """

    sentences: int = 3
    min_bytes: int = 100
    long_bytes: int = 150
    run_on_words: int = 50
    clause_words: int = 6


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence in a span that also occurs earlier in the corpus, including in the same text.

    Returns one row per input row with `doc_id`, the remaining `text`, the removed byte ranges as `spans`, and their
    total size as `n_removed`. A sentence ends at a terminator or line break and is removed with its trailing
    whitespace. Sentences must match exactly, by 64-bit hash, but whitespace between them is ignored. A duplicate run
    of more than `rule.run_on_words` words is never left intact: if no sentence or clause is removed from it, the
    entire run is removed.

    Null and empty texts are unchanged, and long texts are not truncated. Duplicate rows are treated as one document
    and get the same result. Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    deduplicated = _remove_duplicate_spans(docs, rule)
    return deduplicated.select(
        "row.doc_id",
        "text",
        "spans",
        total_span_bytes(F.col("spans")).alias("n_removed"),
    )


def dedup_corpus_sentences(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Deduplicate as in `remove_repeated_sentences`, preserving all columns and updating `n_chars` if present.

    Documents that lose all their sentences are dropped. Documents that had none to begin with are kept.
    """
    is_modified = F.size("spans") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    n_leading_whitespace = (
        F.regexp_instr(F.col("row.text").cast("string"), F.lit(r"\S")) - 1
    )
    is_fully_removed = is_modified & (
        n_leading_whitespace + total_span_bytes(F.col("spans"))
        == F.octet_length("row.text")
    )
    return (
        _remove_duplicate_spans(docs, rule)
        .filter(~is_fully_removed)
        .select(row.alias("row"))
        .select("row.*")
    )


def _remove_duplicate_spans(docs: DataFrame, rule: SpanConfig) -> DataFrame:
    texts = select_keyed_texts(docs).drop("doc_id")
    with Steps(docs.sparkSession) as steps:
        occurrences = _find_repeated_spans(_extract_spans(texts, rule), steps)
        removed_spans = steps.save(
            _merge_duplicate_spans(
                occurrences.filter("NOT is_anchor").drop("is_anchor")
            )
        )
        # A long duplicate run can only have been missed around a duplicate anchor that is still intact.
        anchors = occurrences.filter("is_anchor").drop("is_anchor")
        anchor_weights = (
            _drop_overlapping_marks(_mark_duplicates(anchors), removed_spans)
            .groupBy("hash")
            .agg(F.sum("weight").alias("weight"))
        )
        candidate_anchors = salted_join(
            anchors,
            anchor_weights.filter("weight > 0").select("hash"),
            ["hash"],
            "left_semi",
        )
        runs = steps.save(
            _extract_long_runs(texts, steps.save(candidate_anchors), rule)
        )
        marks = _drop_overlapping_marks(
            _mark_duplicates(runs).repartition(*DOC_KEY).distinct(), removed_spans
        ).drop("hash")
        marks = marks.unionByName(
            removed_spans.select(*DOC_KEY, F.inline("spans"), F.lit(1).alias("weight"))
        )
        docs_with_spans = with_spans(
            to_keyed_structs(docs), written(merge_marks_into_spans(marks))
        )
    remaining_text = remove_spans(text_bytes(F.col("row.text")), F.col("spans")).cast(
        "string"
    )
    return docs_with_spans.withColumn(
        "text", F.when(F.size("spans") > 0, remaining_text).otherwise(F.col("row.text"))
    )


def _find_repeated_spans(spans: DataFrame, steps: Steps) -> DataFrame:
    # Most spans are unique, so count hashes alone to find the duplicates without shuffling positions.
    duplicate_counts = steps.save(spans.groupBy("hash").count().filter("count > 1"))
    return steps.save(
        salted_join(
            spans,
            duplicate_counts.select("hash"),
            ["hash"],
            "left_semi",
            counts=duplicate_counts,
        )
    )


def _mark_duplicates(occurrences: DataFrame) -> DataFrame:
    """Mark every occurrence with `weight` 1, and add a mark of -1 to cancel the first occurrence of each hash."""
    first_occurrences = occurrences.groupBy("hash").agg(
        F.min(F.struct(*DOC_KEY, "start", "end")).alias("first")
    )
    cancellations = first_occurrences.select(
        "hash", "first.*", F.lit(-1).alias("weight")
    )
    return occurrences.withColumn("weight", F.lit(1)).unionByName(cancellations)


def _merge_duplicate_spans(occurrences: DataFrame) -> DataFrame:
    """Merge all but the first occurrence of each hash into per-document `spans`."""
    # Duplicate input rows produce identical marks, so deduplicate them before merging.
    return merge_marks_into_spans(
        _mark_duplicates(occurrences).repartition(*DOC_KEY).distinct()
    )


def _drop_overlapping_marks(marks: DataFrame, removed_spans: DataFrame) -> DataFrame:
    """Drop marks that overlap any removed span in the same document."""
    overlaps = F.exists(
        "spans",
        lambda span: (span["start"] < F.col("end")) & (span["end"] > F.col("start")),
    )
    return with_spans(marks, removed_spans).filter(~overlaps).drop("spans")


def _extract_spans(texts: DataFrame, rule: SpanConfig) -> DataFrame:
    """Return the `hash` and byte range of every span and anchor, distinguished by `is_anchor`."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch_texts = Texts.of(batch["text"])
            words = batch_texts.words()
            for is_anchor, find_ranges in (False, _hash_all_spans), (
                True,
                _find_anchors,
            ):
                range_batch = _to_range_batch(
                    batch, batch_texts, *find_ranges(batch_texts, words, rule)
                )
                yield range_batch.append_column(
                    "is_anchor", pa.array(np.full(len(range_batch), is_anchor))
                )

    return texts.mapInArrow(hash_spans, f"{_RANGE_SCHEMA}, is_anchor boolean")


def _extract_long_runs(
    texts: DataFrame, anchors: DataFrame, rule: SpanConfig
) -> DataFrame:
    """Return the `hash` and byte range of every run of `run_on_words` + 1 words that contains one of `anchors`."""
    run_length, n_positions = _run_shape(rule)

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch_texts = Texts.of(batch["text"])
            starts = batch["starts"]
            words = batch_texts.words()
            text_ids = offsets_to_range_ids(
                lengths_to_offsets(starts.value_lengths().to_numpy())
            )
            anchor_idx = np.searchsorted(
                words.starts,
                batch_texts.offsets[text_ids] + starts.flatten().to_numpy(),
            )
            min_start_idx = np.maximum(
                anchor_idx - n_positions + 1, words.offsets[text_ids]
            )
            start_idx = np.unique(
                expand_ranges(
                    min_start_idx,
                    np.minimum(anchor_idx, words.offsets[text_ids + 1] - run_length)
                    - min_start_idx
                    + 1,
                )
            )
            ends = _trailing_whitespace_ends(batch_texts, words.starts)[
                start_idx + run_length - 1
            ]
            yield _to_range_batch(
                batch,
                batch_texts,
                _run_hashes(words, run_length)[start_idx],
                words.starts[start_idx],
                ends,
            )

    anchors_by_doc = anchors.groupBy(DOC_KEY).agg(
        F.collect_set("start").alias("starts")
    )
    return texts.join(anchors_by_doc, DOC_KEY).mapInArrow(hash_runs, _RANGE_SCHEMA)


def _to_range_batch(
    batch: pa.RecordBatch,
    texts: Texts,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Convert hashed byte ranges to a `_RANGE_SCHEMA` record batch, with offsets relative to each text."""
    text_ids = texts.text_at(starts)
    range_columns = {
        "hash": hashes.view(np.int64),
        "start": (starts - texts.offsets[text_ids]).astype(np.int32),
        "end": (ends - texts.offsets[text_ids]).astype(np.int32),
    }
    return pa.record_batch(
        {**select_batch_columns(batch, DOC_KEY, text_ids), **range_columns}
    )


def _run_shape(rule: SpanConfig) -> tuple[int, int]:
    """Return the number of words in a long run and the number of positions where its anchor can start."""
    return rule.run_on_words + 1, rule.run_on_words // 2 + 1


def _run_hashes(words: Words, run_length: int) -> np.ndarray:
    """Hash every run of `run_length` consecutive words."""
    return window_hashes(words.hashes().view(np.uint8), 8 * run_length)[::8]


def _find_anchors(
    texts: Texts, words: Words, rule: SpanConfig
) -> tuple[np.ndarray, ...]:
    """Select each long run's anchor by winnowing, and return the anchors' hashes, starts and ends.

    The anchor is the run's half-length window with the minimum hash. Identical runs have identical anchors, and
    adjacent runs usually share one, so there are far fewer anchors than words.
    """
    run_length, n_positions = _run_shape(rule)
    hashes = _run_hashes(words, run_length - n_positions + 1)
    text_ids = offsets_to_range_ids(words.offsets)
    min_hashes = sliding_extreme(np.minimum, hashes, n_positions)
    min_hashes = np.where(
        text_ids[: len(min_hashes)] == text_ids[run_length - 1 :],
        min_hashes,
        np.uint64(0),
    )
    start_idx = np.flatnonzero(
        hashes
        == sliding_extreme(
            np.maximum, np.pad(min_hashes, n_positions - 1), n_positions
        )[: len(hashes)]
    )
    return (
        hashes[start_idx],
        words.starts[start_idx],
        _trailing_whitespace_ends(texts, words.starts)[
            start_idx + run_length - n_positions
        ],
    )


def _hash_all_spans(
    texts: Texts, words: Words, rule: SpanConfig
) -> tuple[np.ndarray, ...]:
    """Return the hash, start and end of every sentence span, and of every clause span within run-on sentences."""
    starts, ends = _split_sentences(words)
    spans = _hash_sentence_spans(texts, starts, ends, rule)
    is_run_on = (
        np.searchsorted(words.starts, ends)
        - np.searchsorted(words.ends, starts, "right")
        > rule.run_on_words
    )
    if not is_run_on.any():
        return spans

    run_on_starts = starts[is_run_on]
    lengths = (_trailing_whitespace_ends(texts, starts) - starts)[is_run_on]
    run_on_texts = Texts(
        texts.data[expand_ranges(run_on_starts, lengths)], lengths_to_offsets(lengths)
    )
    hashes, starts, ends = _hash_sentence_spans(
        run_on_texts, *_split_clauses(run_on_texts.words(), rule.clause_words), rule
    )
    shift = (run_on_starts - run_on_texts.offsets[:-1])[run_on_texts.text_at(starts)]
    return tuple(map(np.append, spans, (hashes, starts + shift, ends + shift)))


def _hash_sentence_spans(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, rule: SpanConfig
) -> tuple[np.ndarray, ...]:
    """Return the hash, start and end of every span formed from the given sentences."""
    text_ids = texts.text_at(starts)
    start_idx, end_idx = _span_sentence_ranges(
        ends - starts, np.searchsorted(text_ids, text_ids, "right"), rule
    )
    hashes = range_hashes(
        range_hashes(texts.data, starts, ends).view(np.uint8),
        8 * start_idx,
        8 * end_idx,
    )
    return (
        hashes,
        starts[start_idx],
        _trailing_whitespace_ends(texts, starts)[end_idx - 1],
    )


def _trailing_whitespace_ends(texts: Texts, starts: np.ndarray) -> np.ndarray:
    """Return the end offset of each sentence or word, including its trailing whitespace."""
    return np.minimum(
        np.append(starts, len(texts.data))[1:], texts.offsets[texts.text_at(starts) + 1]
    )


def _split_clauses(words: Words, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each clause, using content-defined chunking.

    A clause starts at every word with the minimum hash in some window of `window_size` words. Boundaries depend
    only on nearby words, so a passage splits into the same clauses wherever it appears.
    """
    hashes = words.hashes()
    text_ids = offsets_to_range_ids(words.offsets)
    min_hashes = sliding_extreme(np.minimum, hashes, window_size)
    min_hashes = np.where(
        text_ids[: len(min_hashes)] == text_ids[window_size - 1 :],
        min_hashes,
        np.uint64(0),
    )
    is_clause_start = changes(text_ids) | (
        hashes
        == sliding_extreme(
            np.maximum, np.pad(min_hashes, window_size - 1), window_size
        )[: len(hashes)]
    )
    return words.starts[is_clause_start], words.ends[np.roll(is_clause_start, -1)]


def _split_sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each sentence, excluding surrounding whitespace."""
    data = words.data
    last_byte_idx = words.ends - 1
    last_byte_idx -= np.isin(data[last_byte_idx], _CLOSING_PUNCTUATION) & (
        last_byte_idx > words.starts
    )
    # is_boundary[i] is true if a sentence ends before word i.
    is_boundary = np.append(False, np.isin(data[last_byte_idx], _SENTENCE_TERMINATORS))
    is_boundary[words.offsets] = True
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero((data == 10) | (data == 13)))
    ] = True
    fullwidth_idx = np.flatnonzero(data >= 0xE3)
    fullwidth_idx = fullwidth_idx[
        np.isin(
            uint64_windows(data)[fullwidth_idx] & np.uint64(0xFFFFFF),
            _FULLWIDTH_TERMINATORS,
        )
    ]
    is_sentence_end = np.zeros(len(data) + 3, bool)
    is_sentence_end[words.ends[is_boundary[1:]]] = is_sentence_end[
        fullwidth_idx + 3
    ] = True
    ends = np.flatnonzero(is_sentence_end)
    prev_ends = np.append(0, ends)[:-1]
    return (
        np.maximum(
            words.starts[np.searchsorted(words.ends, prev_ends, "right")], prev_ends
        ),
        ends,
    )


def _span_sentence_ranges(
    lengths: np.ndarray, text_ends: np.ndarray, rule: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans as half-open ranges of sentence indices.

    For each sentence, `text_ends` holds the index one past the last sentence of its text.
    """
    start_idx = np.arange(len(lengths))
    cumulative_bytes = np.cumsum(lengths)

    def find_span_ends(min_bytes: int) -> np.ndarray:
        return (
            np.searchsorted(
                cumulative_bytes, cumulative_bytes - lengths + max(min_bytes, 1)
            )
            + 1
        )

    regular_ends = np.maximum(
        start_idx + rule.sentences, find_span_ends(rule.min_bytes)
    )
    short_ends = find_span_ends(rule.long_bytes)
    has_regular = regular_ends <= text_ends
    has_short = (short_ends < regular_ends) & (short_ends <= text_ends)
    return np.append(start_idx[has_regular], start_idx[has_short]), np.append(
        regular_ends[has_regular], short_ends[has_short]
    )
