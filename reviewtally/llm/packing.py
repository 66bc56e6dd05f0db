"""Pack document chunks into training sequences using minimum bin slack (Fleszar and Hindi, 2002).

Chunks of equal length are interchangeable, so the packing plan is built from a length histogram, whose size is
bounded regardless of corpus size. Spark then assigns the chunks to the planned slots. Packing is global, so no
space is wasted at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtally.folders import Steps
from reviewtally.operators.ordering import with_row_number

_PLACEMENT_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("size", "first", "last", "per_sequence", "sequence", "at")
    ]
)


def pack_sequences(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset` within that sequence.

    Sequences are numbered from 0, have no gaps and hold at most `capacity` tokens. Existing `sequence_id` and
    `offset` columns are replaced, and all others are preserved. Every row gets its own slot, including duplicates,
    and chunks of equal length are assigned in id order. Empty input produces empty output.

    Raises `ValueError` if any length is null or outside the range 1 to `capacity`.
    """
    input_df = chunks.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("serial")
    with Steps(chunks.sparkSession) as steps:
        indexed = steps.save(
            input_df.select("length", F.struct("*").alias("row"), row_id)
        )
        length = F.col("length")
        length_counts = dict(
            indexed.groupBy(F.when(length.between(1, capacity), length))
            .count()
            .collect()
        )
        if None in length_counts:
            raise ValueError(f"every length must be from 1 to {capacity}")
        ranked = with_row_number(
            indexed, ["row.doc_id", "row.piece", "serial"], ["length"]
        )

    placements = F.broadcast(
        chunks.sparkSession.createDataFrame(_plan_placements(length_counts, capacity))
    )
    assigned = ranked.join(
        placements,
        (length == F.col("size")) & F.col("pos").between(F.col("first"), F.col("last")),
    )
    return assigned.selectExpr(
        "row.*",
        "sequence + (pos - first) DIV per_sequence AS sequence_id",
        "at + (pos - first) % per_sequence * size AS offset",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the binary `ids` of packed chunks into one row per `sequence_id`, with the chunk `offsets`."""
    grouped = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped.select(
        "sequence_id", F.col("parts.offset").alias("offsets"), ids.alias("ids")
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield `(pattern, n_bins)` until all chunks are packed, where `pattern` counts the chunks per length in a bin.

    Each pattern takes the longest remaining chunk plus the combination that best fills the rest of the bin.
    Repeating it as often as possible at least halves the remaining count of one length, so there are at most
    `capacity` * 64 distinct patterns.
    """
    length_counts = dict(sorted(length_counts.items(), reverse=True))
    while length_counts:
        longest = next(iter(length_counts))
        pattern = find_best_fill(
            {**length_counts, longest: length_counts[longest] - 1}, capacity - longest
        ) + Counter([longest])
        n_bins = min(length_counts[length] // n for length, n in pattern.items())
        yield pattern, n_bins
        for length, n in pattern.items():
            length_counts[length] -= n * n_bins
            if not length_counts[length]:
                del length_counts[length]


def find_best_fill(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk lengths that best fill `capacity`, preferring those listed first in `length_counts`.

    Solves subset sum with a bitset: bit `n` of `reachable` is set if some of the chunks seen so far sum to `n`.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, n in length_counts.items():
        if reachable >> capacity:
            break
        for _ in range(min(n, capacity // length)):
            history.append((length, reachable))
            reachable |= reachable << length & capacity_mask
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _plan_placements(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the placement table that maps chunks to sequences.

    Each row assigns the chunks of length `size` ranked `first` to `last` to consecutive sequences starting at
    `sequence`. Each of those sequences holds `per_sequence` of them, starting at offset `at`.
    """
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, n_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            placements.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + n * n_bins,
                    n,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += n * n_bins
            offset += n * length
        sequence_id += n_bins
    return pa.Table.from_pylist(
        [dict(zip(_PLACEMENT_SCHEMA.names, placement)) for placement in placements],
        _PLACEMENT_SCHEMA,
    )
