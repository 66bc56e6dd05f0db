"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from reviewtally.llm.arrays import changes


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be positive integers."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate((symbols, np.zeros(3, np.int64)))
    base = max(n, int(text.max())) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Include the empty suffix where needed as a sentinel between the two halves of the sample in the recursion.
    mod1_positions = np.arange(1, n + 1, 3)
    mod2_positions = np.arange(2, n, 3)
    sample = np.concatenate((mod1_positions, mod2_positions))
    order = _sort_sample_suffixes((pairs[:-1] * base + text[2:]).take(sample))[
        n % 3 == 1 :
    ]
    sample = sample.take(order)
    is_mod1 = order < len(mod1_positions)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # After skipping one or two symbols, any two suffixes are both in the sample and can be compared by rank.
    shift1_keys = text[:n] * base + rank[1 : n + 1]
    shift2_keys = pairs[:n] * base + rank[2 : n + 2]
    mod0_positions = 3 * np.argsort(shift1_keys[::3])
    merge_indices = np.arange(len(mod0_positions))
    for keys, positions in (
        (shift1_keys, sample.compress(is_mod1)),
        (shift2_keys, sample.compress(~is_mod1)),
    ):
        merge_indices += np.searchsorted(
            keys.take(positions), keys.take(mod0_positions)
        )
    merged = np.full(n, -1)
    merged[merge_indices] = mod0_positions
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def _sort_sample_suffixes(triples: np.ndarray) -> np.ndarray:
    """Sort the sample suffixes by their leading triples, recursing on the triples' ranks to break ties."""
    order = np.argsort(triples)
    is_new = changes(triples[order])
    if is_new.all():
        return order
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new)
    return suffix_array(ranks)


def shares_prefix(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the entries in `starts` whose first `length` bytes equal those of the previous entry."""
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[
        starts
    ]
    return np.append(False, prefixes[1:] == prefixes[:-1])
