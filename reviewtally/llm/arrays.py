"""Vectorized NumPy hashing and sliding-window helpers that avoid per-byte and per-word Python loops in tasks."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_range_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the range index of each element in the ranges delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive ranges that partition `values`. Empty ranges sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset from 0 to `len(data)` inclusive."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each variable-length byte range."""
    lengths = ends - starts
    chunks = uint64_windows(data)
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    tail_offsets = 8 * expand_ranges(np.ones_like(tail_counts), tail_counts)
    tail_sizes = np.minimum(
        np.repeat(lengths[long_ranges], tail_counts) - tail_offsets, 8
    )
    tail_chunks = (
        chunks[np.repeat(starts[long_ranges], tail_counts) + tail_offsets]
        & _LOW_BYTE_MASKS[tail_sizes]
    )
    hashes[long_ranges] += range_sums(
        mix64(tail_chunks + tail_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(tail_counts),
    )
    return mix64(hashes)


def window_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every sliding window of `window_size` bytes, using prefix doubling."""
    current_size = min(window_size, 8)
    hashes = uint64_windows(data)[: max(len(data) - current_size + 1, 0)].copy()
    if current_size < 8:
        hashes &= _LOW_BYTE_MASKS[current_size]
    hashes *= GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(32)
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        combined = hashes[:-step] * np.uint64(
            pow(int(GOLDEN_GAMMA), current_size + 1, 2**64)
        )
        combined += hashes[step:]
        hashes = combined
        current_size = current_size + step
    return hashes


def sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum. `ufunc` is `np.minimum` or `np.maximum`."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size = current_size + step
    return values
