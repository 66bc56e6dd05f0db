"""Word shingle sets and their MinHash signatures (Broder, 1997)."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewtally.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    lengths_to_offsets,
    expand_ranges,
)
from reviewtally.llm.texts import Texts, binary_array, slices

DIGIT_DTYPE = np.dtype("<u2")


def with_shingles(df: DataFrame, shingle_size: int) -> DataFrame:
    """Replace the binary `text` column with `shingles`, an array of distinct 64-bit shingle hashes."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingle_sets = _build_shingle_sets(Texts.of(batch["text"]), shingle_size)
            shingles = pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, shingle_sets))),
                np.concatenate(shingle_sets).view(np.int64),
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    return df.mapInArrow(
        compute_shingles, f"{df.drop('text').schema.toDDL()}, shingles array<long>"
    )


def with_signature(df: DataFrame, shingle_size: int, n_digits: int) -> DataFrame:
    """Replace `text` with its shingle set's size (`n_shingles`), 128-bit `digest` and MinHash `signature`.

    The signature is a binary value holding `n_digits` digits of type `DIGIT_DTYPE`.
    """
    multipliers = np.random.default_rng(0).integers(
        0, 2**32, n_digits, np.uint32
    ) | np.uint32(1)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingle_sets = _build_shingle_sets(Texts.of(batch["text"]), shingle_size)
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            hashes, starts = (
                np.concatenate(shingle_sets).astype(np.uint32),
                lengths_to_offsets(sizes)[:-1][sizes > 0],
            )
            permuted, signatures = np.empty_like(hashes), np.zeros(
                (len(batch), n_digits), DIGIT_DTYPE
            )
            min_hashes = [
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
            signatures[sizes > 0] = np.transpose(min_hashes)
            new_columns = {
                "n_shingles": sizes,
                "digest": [
                    hashlib.blake2b(shingle_set, digest_size=16).digest()
                    for shingle_set in shingle_sets
                ],
                "signature": binary_array(
                    signatures.ravel(), np.arange(len(batch) + 1) * n_digits
                ),
            }
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                {
                    **dict(zip(passthrough.column_names, passthrough.columns)),
                    **new_columns,
                }
            )

    schema = f"{df.drop('text').schema.toDDL()}, n_shingles long, digest binary, signature binary"
    return df.mapInArrow(compute_signatures, schema)


def _build_shingle_sets(texts: Texts, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order.

    A text with at least one word but fewer than `shingle_size` is padded to form a single shingle.
    """
    words = texts.lowered().words()
    n_words = np.diff(words.offsets)
    padded = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    rolling_hashes = padded[: len(padded) - shingle_size + 1]
    for offset in range(1, shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded[offset : offset + len(rolling_hashes)]
        )
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingles = mix64(
        rolling_hashes[
            expand_ranges(lengths_to_offsets(n_words + shingle_size - 1)[:-1], counts)
        ]
    )
    return [
        hashes[changes(hashes)]
        for hashes in map(np.sort, np.split(shingles, lengths_to_offsets(counts)[1:-1]))
    ]
