"""Exact set-similarity join using the prefix and positional filters of Xiao, Wang, Lin and Yu (2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Candidate pairs
are never materialized: the smaller sets are indexed in blocks, and each set probes the blocks that may hold a match.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtally.folders import Steps
from reviewtally.llm.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_range_ids,
    expand_ranges,
)
from reviewtally.operators.lookups import Lookup, salted_join
from reviewtally.operators.ordering import GroupBounds, with_row_number

# These limits bound per-task memory and do not affect the result.
_SETS_PER_BLOCK = 1_024
_SHINGLES_PER_BLOCK = 2**18
_SHINGLES_PER_BATCH = 2**16
# Shingles found in more than this many of a block's indexed sets are counted by dense matrix multiplication.
_SPARSE_HOSTS = 32


def find_cross_component_edges(
    sets: DataFrame, threshold: Fraction, steps: Steps
) -> DataFrame:
    """Return `(node, peer)` edges between components, given rows of `node`, `component` and `shingles`.

    The edges connect any two components that contain a pair of sets with Jaccard similarity of at least `threshold`.
    """
    assignments = steps.save(
        _assign_blocks(_prefix_shingles(sets, threshold, steps), steps)
    )
    blocked_sets = (
        assignments.join(sets, "node")
        .repartition("block")
        .sortWithinPartitions("block", "visits")
    )

    def probe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_probe), parts in groupby(
            _parts(batches), lambda part: (part["block"][0], part["visits"][0])
        ):
            if not is_probe.as_py():
                index = _BlockIndex(
                    pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                )
            else:
                yield from (index.links(part, threshold) for part in parts)

    return steps.save(
        blocked_sets.mapInArrow(probe_blocks, "node long, peer long").distinct()
    )


def _prefix_shingles(sets: DataFrame, threshold: Fraction, steps: Steps) -> DataFrame:
    """Return each `shingle` that could be the rarest one a set shares with a similar set in another component.

    `room` is the maximum size of the other set under the positional filter. `in_majority` is true if the set belongs
    to the component in which this shingle is most frequent.
    """
    num = F.lit(threshold.numerator).cast("long")
    denom = F.lit(threshold.denominator).cast("long")
    exploded = sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    is_cross_component = F.min("component") != F.max("component")
    # Shingles unique to one component rank as the rarest, so dropping them does not shift any other position.
    counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("count"), is_cross_component.alias("is_mixed")
    )
    shared = Lookup(counts.filter("is_mixed").drop("is_mixed"), ["shingle"], steps.save)
    remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    prefix_rows = (
        shared.join_to(exploded)
        .withColumn("rest", remaining)
        .filter(F.col("rest") * denom >= F.col("size") * num)
    )
    max_size = (
        F.call_function("div", F.col("rest") * (denom + num), num) - F.col("size")
        if threshold
        else F.lit(2**31)
    )
    prefixes = steps.save(
        prefix_rows.select(
            "shingle", "node", "component", "size", max_size.alias("room")
        )
    )

    component_counts = (
        prefixes.groupBy("shingle", "component").count().groupBy("shingle")
    )
    top_component = F.max(F.struct("count", "component"))["component"]
    majority_components = component_counts.agg(
        F.when(is_cross_component, top_component).alias("majority")
    ).dropna()
    candidates = Lookup(majority_components, ["shingle"], steps.save).join_to(prefixes)
    return candidates.withColumn(
        "in_majority", F.col("component") == F.col("majority")
    ).drop("majority")


def _assign_blocks(prefixes: DataFrame, steps: Steps) -> DataFrame:
    """Map each `node` to the `block` that indexes it (`visits` false) and the blocks it probes (`visits` true)."""
    index_prefixes = prefixes.filter("room >= size")
    indexed = index_prefixes.groupBy("node", "size").agg(
        *(F.min(name).alias(name) for name in ("in_majority", "shingle"))
    )
    indexed = steps.save(indexed.withColumn("scale", F.ceil(F.log2("size"))))
    numbered = with_row_number(
        indexed,
        ["in_majority", "shingle", "node"],
        ["scale"],
        GroupBounds(indexed.count()),
    )
    capacity = F.least(
        F.ceil(_SHINGLES_PER_BLOCK / F.pow(2, "scale")), F.lit(_SETS_PER_BLOCK)
    )
    block_id = F.floor((F.col("pos") - 1) / capacity) * 32 + F.col("scale")
    block_lookup = Lookup(
        numbered.select("node", block_id.alias("block")), ["node"], steps.save
    )

    join_keys = ["shingle", "in_majority"]
    rank = F.struct("size", "node")
    index = (
        block_lookup.join_to(index_prefixes)
        .groupBy(*join_keys, "block")
        .agg(F.min(rank).alias("least"), F.max("room").alias("most"))
    )
    # The majority component never probes itself, which avoids quadratic cost on large, already connected groups.
    probe_targets = F.when(F.col("in_majority"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    candidates = salted_join(
        prefixes.withColumn("in_majority", F.explode(probe_targets)), index, join_keys
    )
    in_bounds = (
        (F.col("least") < rank)
        & (F.col("least.size") <= F.col("room"))
        & (F.col("size") <= F.col("most"))
    )
    probes = candidates.filter(in_bounds).select("node", "block").distinct()
    return block_lookup.rows.withColumn("visits", F.lit(False)).union(
        probes.withColumn("visits", F.lit(True))
    )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into bounded slices, each holding only indexed sets or only probe sets of a single block."""
    for batch in batches:
        starts = lengths_to_offsets(batch["shingles"].value_lengths().to_numpy())[:-1]
        is_boundary = changes(batch["block"].to_numpy()) | changes(
            batch["visits"].to_numpy(zero_copy_only=False)
        )
        is_boundary |= changes(starts // _SHINGLES_PER_BATCH) | changes(
            np.arange(len(batch)) // _SETS_PER_BLOCK
        )
        for start, end in pairwise([*np.flatnonzero(is_boundary).tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def _flatten_sets(sets: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the set sizes, the flattened shingles, and the set index of each shingle."""
    sizes = sets["shingles"].value_lengths().to_numpy().astype(np.int64)
    return (
        sizes,
        sets["shingles"].flatten().to_numpy(),
        offsets_to_range_ids(lengths_to_offsets(sizes)),
    )


class _BlockIndex:
    """Inverted index from shingles to the sets of one block."""

    def __init__(self, sets: pa.RecordBatch):
        self.components = sets["component"].to_numpy().copy()
        self.sizes, shingles, set_idx = _flatten_sets(sets)
        order = np.argsort(shingles)
        self.holders = set_idx[order]
        self.shingles, self.starts, self.counts = np.unique(
            shingles[order], return_index=True, return_counts=True
        )
        self.is_dense = self.counts > _SPARSE_HOSTS
        self.rows = np.cumsum(self.is_dense) - 1
        self.matrix = np.zeros((self.is_dense.sum(), len(sets)), np.float32)
        dense = np.repeat(self.is_dense, self.counts)
        self.matrix[np.repeat(self.rows, self.counts)[dense], self.holders[dense]] = 1

    def links(self, probes: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
        """Return edges from each probe's component to those of similar indexed sets, and merge them in the index."""
        sizes, shingles, probe_idx = _flatten_sets(probes)
        overlap = self._common(shingles, probe_idx, len(sizes))
        num = threshold.numerator
        denom = threshold.denominator
        is_similar = overlap * (denom + num) >= (sizes[:, None] + self.sizes) * num
        components = probes["component"].to_numpy()
        nodes = []
        peers = []
        for row in np.flatnonzero(
            (is_similar & (components[:, None] != self.components)).any(axis=1)
        ):
            matched = np.setdiff1d(self.components[is_similar[row]], components[row])
            self.components[np.isin(self.components, matched)] = components[row]
            nodes += [components[row]] * len(matched)
            peers += matched.tolist()
        return pa.record_batch(
            {"node": np.array(nodes, np.int64), "peer": np.array(peers, np.int64)}
        )

    def _common(
        self, shingles: np.ndarray, probe_idx: np.ndarray, n_probes: int
    ) -> np.ndarray:
        """Count the shingles that each probe set shares with each indexed set."""
        pos = np.minimum(
            np.searchsorted(self.shingles, shingles), len(self.shingles) - 1
        )
        in_index = self.shingles[pos] == shingles
        n_indexed = len(self.sizes)
        dense = in_index & self.is_dense[pos]
        sparse = in_index & ~self.is_dense[pos]
        probe_matrix = np.zeros((n_probes, len(self.matrix)), np.float32)
        probe_matrix[probe_idx[dense], self.rows[pos[dense]]] = 1
        counts = self.counts[pos[sparse]]
        flat_idx = (
            np.repeat(probe_idx[sparse] * n_indexed, counts)
            + self.holders[expand_ranges(self.starts[pos[sparse]], counts)]
        )
        sparse_overlap = np.bincount(flat_idx, minlength=n_probes * n_indexed).reshape(
            n_probes, n_indexed
        )
        return sparse_overlap + (probe_matrix @ self.matrix).astype(np.int64)
