"""Exact substring deduplication (Lee et al., 2022) using a distributed suffix array.

Only suffixes with the same first `length` bytes, their *window*, must be co-located in one array. Suffixes are
therefore partitioned by a `key` that depends only on the window: its minimizer, the smallest hash of a shorter
substring. Adjacent suffixes usually share a key, so they are shuffled as one *piece* of text rather than individually.

1. Count the keys. A key that occurs once cannot be part of a duplicate, so its text is never shuffled.
2. Deduplicate identical pieces before the shuffle, so a passage costs the same in two documents as in millions.
3. Salt any remaining hot keys, such as a common line that appears in many different contexts. The first occurrence
   of each window within a salt bucket is then repartitioned, using the whole window as its key.
4. Sort each shard of keys with the difference-cover algorithm and compare adjacent prefixes.

Hashes are used only for partitioning. Duplicates are always determined by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtally.folders import Steps, written
from reviewtally.llm.arrays import (
    changes,
    lengths_to_offsets,
    sliding_extreme,
    expand_ranges,
    window_hashes,
)
from reviewtally.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from reviewtally.llm.difference_cover import shares_prefix, suffix_array
from reviewtally.llm.excision import (
    total_span_bytes,
    remove_spans,
    merge_marks_into_spans,
    with_spans,
)
from reviewtally.llm.texts import Texts, binary_array, select_batch_columns, slices

# Periodic text has a single key throughout, so it is split into pieces of this many windows.
_PIECE_WINDOWS = 1024
# The hashes for this many bytes of text fit in the CPU cache.
_CACHED_BYTES = 2**16
_SLICE_BYTES = 2**24
_SEGMENT_KEY = [*DOC_KEY, "offset"]


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Occurrences may overlap but
    never cross documents, and are matched against the original input. Returns each row's `doc_id`, `n_bytes`, the
    removed byte ranges as `spans`, their total size as `n_removed`, and the remaining bytes as `kept`, which may end
    mid-character. `shard_bytes` is the target size of one suffix array and does not affect the result.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows count as one document and get
    the same result. Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    texts = select_keyed_texts(docs)
    with Steps(docs.sparkSession) as steps:
        doc_segments = texts.select(*DOC_KEY, F.lit(0).alias("offset"), "text")
        pieces, marks = _dedup_shared_pieces(
            doc_segments, length, max(1, (length - 4) // 3), steps
        )
        key_sizes = pieces.groupBy("key").agg(
            F.sum(F.col("end") - F.col("start") + length).alias("load")
        )
        hot_keys = steps.save(key_sizes.filter(F.col("load") > 2 * shard_bytes))
        if not hot_keys.isEmpty():
            hot_pieces = pieces.join(hot_keys, "key")
            first_occurrences = steps.save(
                _dedup_within_shards(hot_pieces, length, shard_bytes)
            )
            segments = first_occurrences.select(
                *DOC_KEY, F.col("start").alias("offset"), "text"
            )
            windows, window_marks = _dedup_shared_pieces(
                segments, length, length, steps
            )
            marks += [
                _ranges_to_marks(hot_pieces, 1),
                _ranges_to_marks(first_occurrences, -1),
                *window_marks,
            ]
            pieces = pieces.join(hot_keys, "key", "left_anti").unionByName(windows)
        marks.append(
            _ranges_to_marks(_find_duplicate_windows(pieces, length, shard_bytes), 1)
        )
        spans = written(
            merge_marks_into_spans(
                reduce(lambda a, b: a.unionByName(b), marks), reach=length - 1
            )
        )
    return with_spans(texts, spans).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        total_span_bytes(F.col("spans")).alias("n_removed"),
        remove_spans(F.col("text"), F.col("spans")).alias("kept"),
    )


def _ranges_to_marks(ranges: DataFrame, weight: int) -> DataFrame:
    return ranges.select(*DOC_KEY, "start", "end", F.lit(weight).alias("weight"))


def _dedup_shared_pieces(
    segments: DataFrame, length: int, minimizer_length: int, steps: Steps
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the first occurrence of each piece with a repeated key, and marks for the windows of its duplicates.

    Marking every copy and then subtracting the first avoids a join on pieces, which are heavily skewed.
    """
    # Salted runs are already known to be shared, so a hot key sends only one row per input slice to each group.
    runs = _minimizer_runs(segments, length, minimizer_length).withColumn(
        "n", F.count("*").over(Window.partitionBy("key", "salt"))
    )
    runs_agg = F.collect_set(F.struct("key", "start", "end", "doubled")).alias("runs")
    candidates = (
        runs.filter("n > 1 OR shared_nearby OR doubled")
        .groupBy(_SEGMENT_KEY)
        .agg(runs_agg)
    )
    candidates = steps.save(candidates, compression="zstd")

    start, end = F.col("start"), F.col("end")
    copies = segments.join(candidates, _SEGMENT_KEY).select(
        *_SEGMENT_KEY, "text", F.inline("runs")
    )
    copies = copies.withColumn(
        "text",
        F.substring("text", start - F.col("offset") + 1, end - start + length - 1),
    )
    first_occurrences = copies.groupBy("key", "text").agg(
        F.min(F.struct(*DOC_KEY, start, end, "doubled")).alias("first")
    )
    pieces = steps.save(
        first_occurrences.select("key", "text", "first.*"), compression="zstd"
    )
    return pieces, [
        _ranges_to_marks(candidates.select(*DOC_KEY, F.inline("runs")), 1),
        _ranges_to_marks(pieces, -1),
    ]


def _minimizer_runs(
    segments: DataFrame, length: int, minimizer_length: int
) -> DataFrame:
    """Return runs of window start positions that share a `key`, the minimum hash of `minimizer_length` bytes.

    A run is `doubled` if its key may repeat within the run, and `shared_nearby` if it repeats in its input slice.
    Within a slice, all but one of the runs that share a key get a nonzero `salt`.
    """

    def build_run_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts.of(batch["text"])
        text_idx, columns = _find_runs_in_batch(texts, length, minimizer_length)
        shift = batch["offset"].to_numpy()[text_idx] - texts.offsets[text_idx]
        columns |= {
            bound: (columns[bound] + shift).astype(np.int32)
            for bound in ("start", "end")
        }
        return pa.record_batch(
            {**select_batch_columns(batch, _SEGMENT_KEY, text_idx), **columns}
        )

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            runs = pa.concat_batches(
                [build_run_batch(part) for part in slices([batch], _CACHED_BYTES)]
            )
            order = np.argsort(runs["key"].to_numpy())
            is_first = changes(runs["key"].to_numpy()[order])
            salt = np.empty(len(runs), np.int32)
            is_shared = np.empty(len(runs), bool)
            salt[order], is_shared[order] = np.where(is_first, 0, order + 1), ~(
                is_first & np.roll(is_first, -1)
            )
            yield runs.append_column(
                "shared_nearby", pa.array(is_shared)
            ).append_column("salt", pa.array(salt))

    run_schema = "offset int, key long, doubled boolean, start int, end int, shared_nearby boolean, salt int"
    return segments.filter(F.length("text") >= length).mapInArrow(
        find_runs, f"{DOC_KEY_SCHEMA}, {run_schema}"
    )


def _find_runs_in_batch(
    texts: Texts, length: int, minimizer_length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    hashes = window_hashes(texts.data, minimizer_length)
    width = length - minimizer_length + 1
    keys = sliding_extreme(np.minimum, hashes, width)
    # A substring is the minimizer of some window if the largest key of the windows covering it equals its hash.
    minimizers = hashes[
        hashes == sliding_extreme(np.maximum, np.pad(keys, width - 1), width)
    ]
    repeated = minimizers[~changes(minimizers)]

    is_run_start = changes(keys)
    is_run_start[texts.offsets[texts.offsets < len(keys)]] = True
    starts = np.flatnonzero(is_run_start)
    sizes = np.diff(starts, append=len(keys))
    for start, size in zip(
        starts[sizes > _PIECE_WINDOWS], sizes[sizes > _PIECE_WINDOWS]
    ):
        is_run_start[start : start + size : _PIECE_WINDOWS] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = texts.text_at(starts)
    ends = np.minimum(
        np.append(starts[1:], len(keys)), texts.offsets[text_idx + 1] - length + 1
    )
    is_valid = ends > starts
    run_keys = keys[starts[is_valid]]
    columns = {
        "key": run_keys.view(np.int64),
        "doubled": np.isin(run_keys, repeated[changes(repeated)], kind="sort"),
    }
    return text_idx[is_valid], {
        **columns,
        "start": starts[is_valid],
        "end": ends[is_valid],
    }


def _find_duplicate_windows(
    pieces: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the ranges of windows in `pieces` that duplicate an earlier window."""

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        _, key_idx, counts = np.unique(
            shard["key"].to_numpy(), return_inverse=True, return_counts=True
        )
        is_candidate = (counts[key_idx] > 1) | shard["doubled"].to_numpy()
        if not is_candidate.any():
            return shard.select([*DOC_KEY, "start", "end"])[:0]
        return _select_windows(shard.filter(is_candidate), length, firsts=False)

    n_bytes = pieces.agg(F.sum(F.col("end") - F.col("start") + length)).first()[0] or 0
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(n_bytes // shard_bytes + 1))
    )
    return sharded.groupBy("shard").applyInArrow(
        find_shard_duplicates, f"{DOC_KEY_SCHEMA}, start int, end int"
    )


def _dedup_within_shards(pieces: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Salt each key in proportion to its `load` and keep the first occurrence of each window per salt bucket."""
    salted = pieces.withColumn(
        "share", F.pmod(F.xxhash64("text"), F.ceil(F.col("load") / shard_bytes))
    )
    schema = f"{DOC_KEY_SCHEMA}, start int, end int, text binary"
    return salted.groupBy("key", "share").applyInArrow(
        lambda group: _select_windows(group, length, firsts=True), schema
    )


def _select_windows(pieces: pa.Table, length: int, firsts: bool) -> pa.Table:
    """Return the ranges of duplicate windows in `pieces` or, if `firsts`, of first occurrences with their `text`."""
    # Sort into corpus order so that the first occurrence of a window has the lowest offset.
    pieces = pieces.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    texts = Texts.of(pieces["text"])
    is_window, is_first = np.zeros((2, len(texts.data)), bool)
    is_window[
        expand_ranges(texts.offsets[:-1], np.diff(texts.offsets) - length + 1)
    ] = True
    suffixes = suffix_array(texts.data.astype(np.int64) + 1)
    windows = suffixes[is_window[suffixes]]
    is_first[
        np.minimum.reduceat(
            windows, np.flatnonzero(~shares_prefix(texts.data, windows, length))
        )
    ] = True

    boundaries = np.flatnonzero(
        np.diff(
            is_first if firsts else is_window & ~is_first, prepend=False, append=False
        )
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    piece_idx = texts.text_at(starts)
    shift = pieces["start"].to_numpy()[piece_idx] - texts.offsets[piece_idx]
    columns = {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }
    if firsts:
        sizes = ends - starts + length - 1
        columns["text"] = binary_array(
            texts.data[expand_ranges(starts, sizes)], lengths_to_offsets(sizes)
        )
    return pa.table({**select_batch_columns(pieces, DOC_KEY, piece_idx), **columns})
