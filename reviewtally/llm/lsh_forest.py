"""Candidate generation for set similarity search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree orders the sets by `label`, a slice of their MinHash signature. A branch is a bucket of sets whose labels
share a prefix. The more similar two sets are, the deeper the branch they share in some tree.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtally.folders import Steps
from reviewtally.llm.minhash import DIGIT_DTYPE
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ordering import GroupBounds, with_previous_row


class LSHForestConfig(NamedTuple):
    """LSH forest settings. Regions are the shallowest branches in the depth range with at most `region_size` sets.

    With the defaults, two sets with similarity 0.75 have a 5 in a million chance of sharing no branch.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    region_size: int = 16


def find_candidate_pairs(
    signatures: DataFrame, config: LSHForestConfig, steps: Steps
) -> DataFrame:
    """Return candidate `(node, peer)` pairs and their `votes` count, given rows of `node` and `signature`.

    Each set is paired with its predecessors in its region, the shallowest branch within the size limit. In the
    oversized branches above it, a set is paired with its neighbor in label order, which shares the longest prefix,
    and with each branch's representative. The number of pairs therefore grows linearly with the number of sets,
    however many are similar, but a similar pair within an oversized branch may be missed.
    """
    return find_candidates_and_overflow(signatures, config, steps)[0]


def find_candidates_and_overflow(
    signatures: DataFrame, config: LSHForestConfig, steps: Steps
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and each `node` in an oversized branch. Together they cover all pairs sharing a branch."""
    members = steps.save(_members(signatures, config, steps))
    paths = members.withColumn(
        "depth", F.explode(F.sequence(F.lit(config.min_depth), F.lit(config.max_depth)))
    )
    paths = paths.withColumn("branch", _branch_key(F.col("root"), F.col("depth")))
    branches = paths.groupBy("branch").agg(
        F.count("*").alias("size"), F.max("member").alias("centre")
    )
    branches = Lookup(
        branches.filter("size > 1").select("branch", "size", "centre.*"),
        ["branch"],
        steps.save,
    )
    branch_members = branches.join_to(paths)
    is_oversized = F.col("size") > config.region_size

    preceding_window = (
        Window.partitionBy("branch")
        .orderBy("label", "member")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    region_peers = branch_members.filter(~is_oversized).withColumn(
        "mates", F.collect_list("member").over(preceding_window)
    )
    representative_pairs = branch_members.filter(is_oversized).select(
        "member", F.struct("company", "node")
    )
    overflow = members.filter(F.col("count") > config.region_size).drop("count")
    bounds = GroupBounds(branches.rows.agg(F.max("size")).collect()[0][0] or 0)
    neighbor_pairs = with_previous_row(
        overflow, "root", ["label", "member"], bounds
    ).select("member", "previous.member")
    pairs = (
        region_peers.select("member", F.explode("mates"))
        .union(representative_pairs)
        .union(neighbor_pairs)
        .toDF("one", "other")
    )
    pair_key = F.least("one", "other")["node"].alias("node"), F.greatest(
        "one", "other"
    )["node"].alias("peer")
    candidates = (
        pairs.filter("one != other").groupBy(*pair_key).agg(F.count("*").alias("votes"))
    )
    return candidates, overflow.select("member.node").distinct()


def _branch_key(tree: Column, depth: Column) -> Column:
    return F.xxhash64(
        tree, F.substring("label", F.lit(1), depth * DIGIT_DTYPE.itemsize)
    )


def _members(signatures: DataFrame, config: LSHForestConfig, steps: Steps) -> DataFrame:
    """Return a row per set and top-level branch (`root`) with `count` > 1. `member` sorts by its summed root counts."""
    label_bytes = config.max_depth * DIGIT_DTYPE.itemsize
    per_tree = signatures.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(config.trees - 1)))
    )
    labelled = per_tree.withColumn(
        "label",
        F.substring("signature", F.col("tree") * label_bytes + 1, F.lit(label_bytes)),
    )
    entries = labelled.select(
        "node",
        "label",
        _branch_key(F.col("tree"), F.lit(config.min_depth)).alias("root"),
    )
    shared_roots = Lookup(
        entries.groupBy("root").count().filter("count > 1"), ["root"], steps.save
    )
    total_root_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    return shared_roots.join_to(entries).select(
        "root", "count", "label", F.struct(total_root_size, "node").alias("member")
    )
