"""Document fingerprints from closed syncmers (Edgar, 2021).

A `k`-byte string is a closed syncmer if its `s`-byte substring with the smallest hash is the first or the last one.
Selection is context-independent, so a passage produces the same anchors wherever it appears.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtally.llm.arrays import changes, range_hashes, sliding_extreme, window_hashes
from reviewtally.llm.corpus import text_bytes
from reviewtally.llm.texts import Texts, binary_array, slices

ANCHOR_DTYPE = np.dtype([("position", "<u4"), ("hash", "<u4")])


class Syncmers(NamedTuple):
    """Selects `k`-byte anchors with density about `2 / (k - s + 1)`, at least one per `k - s` consecutive positions."""

    k: int = 24
    s: int = 5

    def anchors(self, texts: Texts) -> list[np.ndarray]:
        """Return an ordered `ANCHOR_DTYPE` array per text. A text too short for a syncmer is hashed as one anchor."""
        hashes = window_hashes(texts.data, self.s)
        width = self.k - self.s + 1
        min_hashes = sliding_extreme(np.minimum, hashes, width)
        starts = np.flatnonzero(
            (min_hashes == hashes[: len(min_hashes)])
            | (min_hashes == hashes[width - 1 :])
        )
        starts = starts[starts + self.k <= texts.offsets[texts.text_at(starts) + 1]]

        flat_anchors = np.empty(len(starts), ANCHOR_DTYPE)
        flat_anchors["position"] = starts - texts.offsets[texts.text_at(starts)]
        flat_anchors["hash"] = range_hashes(texts.data, starts, starts + self.k)
        anchors = np.split(flat_anchors, np.searchsorted(starts, texts.offsets[1:-1]))
        unanchored = np.flatnonzero([not len(text_anchors) for text_anchors in anchors])
        for i, text_hash in zip(
            unanchored,
            range_hashes(
                texts.data, texts.offsets[unanchored], texts.offsets[unanchored + 1]
            ),
        ):
            anchors[i] = np.array([(0, text_hash.astype(np.uint32))], ANCHOR_DTYPE)
        return anchors


def fingerprint_texts(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Return the `keep` columns and a `fingerprint` of `text`: its `ANCHOR_DTYPE` records packed into a binary value.

    For each additional text column in `compare_with`, adds `<column>_fingerprint` and its similarity to `text` as
    `<column>_likeness` (see `likeness`). Other columns are ignored.

    Identical texts have identical fingerprints and a similarity of 1. Null texts are treated as empty, and long texts
    are not truncated. Rows are processed independently, including duplicates and null ids. Empty input yields no rows.
    """
    output_types = {"fingerprint": "binary"}
    for column in compare_with:
        output_types |= {
            f"{column}_fingerprint": "binary",
            f"{column}_likeness": "double",
        }
    text_columns = ["text", *compare_with]

    def extract_anchors(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
        # Use chunks small enough for their hashes to fit in the CPU cache.
        return [
            anchors
            for chunk in slices([batch], 2**16, column)
            for anchors in syncmers.anchors(Texts.of(chunk[column]))
        ]

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text_anchors, *comparison_anchors = (
                extract_anchors(batch, column) for column in text_columns
            )
            output_arrays = [_pack_anchors(text_anchors)]
            for other in comparison_anchors:
                output_arrays += [
                    _pack_anchors(other),
                    pa.array(map(likeness, text_anchors, other), pa.float64()),
                ]
            passthrough = batch.drop_columns(text_columns)
            yield pa.record_batch(
                [*passthrough.columns, *output_arrays],
                [*passthrough.column_names, *output_types],
            )

    input_df = docs.select(
        *keep, *(text_bytes(docs[column]).alias(column) for column in text_columns)
    )
    schema_df = input_df.select(
        *keep,
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in output_types.items()),
    )
    return input_df.mapInArrow(fingerprint_partition, schema_df.schema)


def _pack_anchors(anchors: list[np.ndarray]) -> pa.Array:
    return binary_array(
        np.concatenate([text_anchors.view(np.uint64) for text_anchors in anchors]),
        np.cumsum([0, *map(len, anchors)]),
    )


def matched_positions(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of two fingerprints' shared anchors in each text, ordered by position in the first.

    The nth occurrence of a hash is paired with its nth occurrence in the other fingerprint. A match is kept only if
    an adjacent match has the same offset, which distinguishes shared passages from coincidental phrases.
    """
    _, left, right = np.intersect1d(
        _occurrence_keys(one),
        _occurrence_keys(other),
        assume_unique=True,
        return_indices=True,
    )
    order = np.argsort(left)
    left = one["position"][left[order]]
    right = other["position"][right[order]]
    if min(len(one), len(other)) == 1:
        return left, right
    is_run_start = changes(right - left)
    is_aligned = ~(is_run_start & np.roll(is_run_start, -1))
    return left[is_aligned], right[is_aligned]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Return the Dice similarity of two fingerprints: the fraction of their anchors that match, from 0 to 1."""
    return 2 * len(matched_positions(one, other)[0]) / (len(one) + len(other))


def _occurrence_keys(anchors: np.ndarray) -> np.ndarray:
    """Build a unique key per anchor from its hash and the number of earlier occurrences of that hash."""
    order = np.argsort(anchors["hash"], kind="stable")
    hashes = anchors["hash"][order].astype(np.int64)
    keys = np.empty(len(order), np.int64)
    keys[order] = (
        np.arange(len(order)) - np.searchsorted(hashes, hashes)
    ) << 32 | hashes
    return keys
