"""Graph algorithms as iterative joins. Each step is checkpointed, and none collects a node's edges in one task."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtally.folders import Steps, checkpointed
from reviewtally.operators.lookups import Lookup

# Bypassing a vertex with at most this many neighbours never increases the edge count.
_LOW_DEGREE_THRESHOLD = 3
_HOPS_PER_FOLD = 16


def _replace_with_parents(df: DataFrame, column: str, parents: Lookup) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    joined = parents.join_to(df.withColumn("_child", F.col(column)), "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).select(*df.columns)


def _parents(edges: DataFrame, seed: int, steps: Steps) -> Lookup:
    """Assign each node a parent: the node with the lowest seeded hash among itself and its neighbours.

    That only halves a star graph, so on odd seeds a leaf always takes its neighbour as parent. Doing so on
    every seed would make the endpoints of an isolated edge swap indefinitely.
    """

    def priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("draw"), F.col(node).alias("node")
        )

    def directed_edge(source: str, target: str) -> Column:
        return F.struct(
            F.col(source).alias("_child"), priority(target).alias("neighbour")
        )

    adjacency = edges.select(
        F.inline(F.array(directed_edge("node", "peer"), directed_edge("peer", "node")))
    )
    min_neighbour = F.min("neighbour")
    force_merge = (F.count("*") == 1) & F.lit(seed % 2 == 1)
    parent = F.when(force_merge, min_neighbour).otherwise(
        F.least(min_neighbour, priority("_child"))
    )
    return Lookup(
        adjacency.groupBy("_child").agg(parent["node"].alias("_parent")),
        ["_child"],
        steps.save,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node of the undirected edges `(node, peer)` with its `component`, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration removes a constant fraction of
    the nodes by merging them into a neighbour, so even a long chain takes O(log n) iterations.
    A star, the typical shape of a duplicate cluster, takes at most three.
    """
    with Steps(edges.sparkSession) as steps:
        edges = steps.save(edges)
        parents = _parents(edges, 0, steps)
        components = parents.rows.toDF("node", "component")
        for seed in count(1):
            merged = _replace_with_parents(
                _replace_with_parents(edges, "node", parents), "peer", parents
            ).filter("node != peer")
            endpoints = F.least("node", "peer").alias("node"), F.greatest(
                "node", "peer"
            ).alias("peer")
            edges = steps.replace(edges, merged.select(*endpoints).distinct())
            if edges.isEmpty():
                return checkpointed(components)
            parents = _parents(edges, seed, steps)
            components = _replace_with_parents(components, "component", parents)
            if not parents.is_small:
                components = steps.save(components)


def propagate_nearest_labels(memberships: DataFrame) -> DataFrame:
    """Propagate labels over `(link, node, label)` rows. Nodes are strings, and are adjacent if they share a link.

    Returns each unlabelled node that can reach a labelled one, with the minimum `hops` and the smallest
    `label` at that distance. Propagation uses the bipartite node-link graph, so no group is expanded into pairs.
    Chains and trees are first contracted with shortcut edges, then labels propagate one hop at a time.
    """
    node = F.concat(F.lit("n"), "node")
    link = F.concat(F.lit("l"), "link")
    label = F.col("label")
    # Edges are directed from `source` to `target`. A null source marks a candidate label for the target.
    to_links = memberships.select(F.when(label.isNull(), node), link, F.lit(0), label)
    to_nodes = memberships.filter(label.isNull()).select(link, node, F.lit(1), label)
    with Steps(memberships.sparkSession) as steps:
        edges = steps.save(
            _keep_shortest_edges(
                to_links.union(to_nodes).toDF("source", "target", "hops", "label")
            )
        )
        reached = _propagate_labels(_with_shortcuts(edges, steps), steps).filter(
            F.col("target").startswith("n")
        )
        return checkpointed(
            reached.select(F.substr("target", F.lit(2)).alias("node"), "label", "hops")
        )


def _keep_shortest_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges by `(source, target)`, keeping the fewest hops. The remaining columns break ties."""
    sort_key = F.struct(*edges.drop("source", "target").columns)
    return (
        edges.groupBy("source", "target")
        .agg(F.min(sort_key).alias("best"))
        .select("source", "target", "best.*")
    )


def _continued(
    edges: DataFrame, before: DataFrame, how: str, steps: Steps
) -> DataFrame:
    """Extend each edge backwards by joining it to the edges in `before` that end at its source."""
    predecessors = Lookup(
        before.toDF("_origin", "source", "_hops", "_label"), ["source"], steps.save
    )
    return predecessors.join_to(edges, how).select(
        F.when(F.col("_hops").isNull(), F.col("source"))
        .otherwise(F.col("_origin"))
        .alias("source"),
        "target",
        (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
        F.coalesce("_label", "label").alias("label"),
    )


def _with_shortcuts(edges: DataFrame, steps: Steps) -> DataFrame:
    """Bypass low-degree vertices with shortcut edges, so that those vertices only receive labels.

    Each iteration bypasses those with a lower hash than their neighbours, a quarter of them or more, so a chain
    is contracted in O(log n) iterations (Miller and Reif, 1985).
    """
    for seed in range(
        math.ceil(
            math.log(
                edges.count() + 1, (_LOW_DEGREE_THRESHOLD + 1) / _LOW_DEGREE_THRESHOLD
            )
        )
    ):
        with Steps(edges.sparkSession) as local_steps:
            source_hash = F.when(
                F.col("source").isNotNull(), F.xxhash64("source", F.lit(seed))
            )
            endpoints = edges.select(
                "target", source_hash.alias("rival"), F.lit(False).alias("leads_on")
            )
            endpoints = endpoints.union(
                edges.filter("source IS NOT NULL").select(
                    "source", F.lit(None), F.lit(True)
                )
            )
            is_local_min = F.coalesce(
                F.xxhash64("target", F.lit(seed)) < F.min("rival"), F.lit(True)
            )
            can_bypass = (
                F.max("leads_on")
                & (F.count("rival") <= _LOW_DEGREE_THRESHOLD)
                & ~F.min("leads_on")
            )
            candidates = local_steps.save(
                endpoints.groupBy("target")
                .agg(is_local_min.alias("wins"), can_bypass.alias("is_thin"))
                .filter("is_thin")
            )
            if candidates.isEmpty():
                break
            incoming_edges = edges.join(
                candidates.filter("wins"), "target", "left_semi"
            ).select(*edges.columns)
            contracted = _continued(edges, incoming_edges, "left", local_steps).filter(
                "NOT source <=> target"
            )
            edges = steps.replace(edges, _keep_shortest_edges(contracted))
    return edges


def _propagate_labels(edges: DataFrame, steps: Steps) -> DataFrame:
    """Find the nearest label for each vertex. Each hop saves only the candidates that improve on all earlier ones."""
    reached = frontier = edges.filter("source IS NULL")
    checkpoints: list[DataFrame] = []
    while True:
        candidates = _continued(edges, frontier, "inner", steps).withColumn(
            "is_new", F.lit(True)
        )
        best = _keep_shortest_edges(
            candidates.union(reached.withColumn("is_new", F.lit(False)))
        )
        frontier = steps.save(best.filter("is_new").drop("is_new"))
        if frontier.isEmpty():
            return _keep_shortest_edges(reached)
        reached = reached.union(frontier)
        if len(checkpoints) == _HOPS_PER_FOLD:
            reached = steps.save(_keep_shortest_edges(reached))
            steps.release(*checkpoints)
            checkpoints = [reached]
        checkpoints.append(frontier)
