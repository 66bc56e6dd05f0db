"""Tests comparing the generic operators with brute-force results on skewed input where one key has a third of the rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewtally.operators import graph, ordering
from reviewtally.operators.bloom import build_filter, with_membership
from reviewtally.operators.cover import greedy_cover
from reviewtally.operators.graph import connected_components, propagate_nearest_labels
from reviewtally.operators.lookups import Lookup, salted_join
from reviewtally.operators.ordering import (
    first_k_per_group,
    repartition_groups,
    with_preceding_max,
    with_row_number,
    with_previous_row,
)
from tests import models
from tests.support import to_multiset, make_df_from_columns, collect_tuples

N_ROWS = 9_000


def value_desc_window():
    return Window.partitionBy("key").orderBy(F.desc("value"), "id")


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(N_ROWS).select(
        "id", key.alias("key"), F.nullifzero(F.col("id") % 7).alias("value")
    )


@pytest.fixture
def fixed_shuffles(spark):
    """Disable AQE and auto-broadcast so Spark does not coalesce small test partitions or broadcast small tables."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_largest_partition_share(df) -> float:
    return (
        max(n for _, n in collect_tuples(df.groupBy(F.spark_partition_id()).count()))
        / N_ROWS
    )


@pytest.mark.parametrize("bounds", [None, ordering.GroupBounds(N_ROWS)])
def test_row_numbers_match_window_function(skewed, bounds):
    numbered_df = with_row_number(skewed, [F.desc("value"), "id"], ["key"], bounds)
    assert to_multiset(numbered_df) == to_multiset(
        skewed.withColumn("pos", F.row_number().over(value_desc_window()))
    )


def test_row_numbers_are_global_without_group_keys(skewed):
    numbered_df = with_row_number(skewed, [F.desc("id")]).select("id", "pos")
    assert to_multiset(numbered_df) == to_multiset(
        (row_id, N_ROWS - row_id) for row_id in range(N_ROWS)
    )


@pytest.mark.parametrize("k", [2, 2_000])
def test_first_k_per_group_for_small_and_large_k(skewed, k):
    expected_df = skewed.withColumn(
        "pos", F.row_number().over(value_desc_window())
    ).filter(F.col("pos") <= k)
    assert to_multiset(
        first_k_per_group(skewed, [F.desc("value"), "id"], ["key"], k)
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("bounds", [None, ordering.GroupBounds(N_ROWS)])
def test_previous_row_matches_lag_across_partition_boundaries(skewed, bounds):
    lagged_df = with_previous_row(skewed, "key", [F.desc("value"), "id"], bounds)
    assert to_multiset(lagged_df.select("id", "previous.id")) == to_multiset(
        skewed.select("id", F.lag("id").over(value_desc_window()))
    )


def test_hot_key_is_split_across_partitions(skewed):
    assert (
        get_largest_partition_share(repartition_groups(skewed, ["key"], ["id"])) < 0.2
    )


def test_preceding_max_has_unbounded_lookback(spark):
    batches_df = make_df_from_columns(
        spark,
        batch_id=[-70_000, -1, 0, 1, 10**6, 10**9],
        value=[None, 5, 3, 9, None, 1],
    )
    preceding_max_df = with_preceding_max(
        batches_df, before="batch_id", peak="value"
    ).select("batch_id", "before", "peak")
    assert to_multiset(preceding_max_df) == to_multiset(
        [
            (-70_000, None, None),
            (-1, -70_000, None),
            (0, -1, 5),
            (1, 0, 5),
            (10**6, 1, 9),
            (10**9, 10**6, 9),
        ]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_plain_join(spark, skewed, as_if_huge, how):
    names_df = spark.range(0, 600, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert to_multiset(Lookup(names_df, ["key"]).join_to(skewed, how)) == to_multiset(
        skewed.join(names_df, "key", how)
    )


def test_large_lookup_join_reduces_skew(spark, skewed, as_if_huge, fixed_shuffles):
    keys_df = spark.range(500).toDF("key")
    assert get_largest_partition_share(skewed.join(keys_df, "key")) > 1 / 3
    assert get_largest_partition_share(Lookup(keys_df, ["key"]).join_to(skewed)) < 0.2


def test_salted_join_with_precomputed_counts_reduces_skew_without_extra_scan(
    spark, skewed, fixed_shuffles
):
    keys_df = spark.range(500).toDF("key")
    counts_df = skewed.groupBy("key").count()
    salted_join(
        skewed.filter(F.raise_error("read too early").isNull()),
        keys_df,
        ["key"],
        counts=counts_df,
    )
    joined_df = salted_join(
        skewed, keys_df, ["key"], counts=counts_df.filter("count > 100")
    )
    assert to_multiset(joined_df) == to_multiset(skewed.join(keys_df, "key"))
    assert get_largest_partition_share(joined_df) < 0.2


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_lookup_size_accounts_for_variable_length_columns(spark, kind):
    assert Lookup(
        spark.range(40).withColumn("text", F.lit("x").cast(kind)), ["id"]
    ).is_small
    assert not Lookup(
        spark.range(40).withColumn("text", F.repeat(F.hex("id"), 2**20).cast(kind)),
        ["id"],
    ).is_small


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(2_000)]
    star = [(10_000, 10_001 + leaf) for leaf in range(1_000)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    nodes, peers = zip(*chain, *star, *cycle)
    components_df = connected_components(
        make_df_from_columns(spark, node=nodes, peer=peers)
    )
    # If the plan's size estimate compounds across iterations, the planner stalls on slightly longer chains.
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        < 2_000
    )
    nodes_by_component = {}
    for node, component in collect_tuples(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-3, -2, -1],
        list(range(2_001)),
        list(range(10_000, 11_001)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_star_graphs_of_any_size_converge_within_three_iterations(spark, monkeypatch):
    iterations, original_parents = [], graph._parents
    monkeypatch.setattr(
        graph, "_parents", lambda *args: iterations.append(1) or original_parents(*args)
    )
    sizes = [1, 2, 30, 1_000, 20_000]
    hubs, leaves = zip(
        *((-size, size * 100_000 + leaf) for size in sizes for leaf in range(size))
    )
    components_df = connected_components(
        make_df_from_columns(spark, node=leaves, peer=hubs)
    )
    stars_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert to_multiset(stars_df) == to_multiset((-size, size + 1) for size in sizes)
    assert len(iterations) <= 3


def brute_force_label_propagation(
    groups: list[list[str]], seed_labels: dict[str, int]
) -> list[tuple]:
    label_by_node, results, hops = dict(seed_labels), [], 0
    while True:
        hops += 1
        candidates = [
            (label_by_node[src], dst)
            for group in groups
            for src in group
            for dst in group
            if src in label_by_node and dst not in label_by_node
        ]
        frontier = {node: label for label, node in sorted(candidates, reverse=True)}
        if not frontier:
            return results
        label_by_node |= frontier
        results += [(node, label, hops) for node, label in frontier.items()]


def assert_labels_propagated(
    spark, groups: list[list[str]], seed_labels: dict[str, int]
) -> None:
    links, nodes = zip(
        *((link, node) for link, group in enumerate(groups) for node in group)
    )
    members_df = make_df_from_columns(
        spark, link=links, node=nodes, label=map(seed_labels.get, nodes)
    )
    assert to_multiset(propagate_nearest_labels(members_df)) == to_multiset(
        brute_force_label_propagation(groups, seed_labels)
    )


def test_label_propagation_covers_long_chain_and_breaks_ties_by_smallest_label(
    spark, monkeypatch
):
    joins, original_continued = [], graph._continued
    monkeypatch.setattr(
        graph, "_continued", lambda *args: joins.append(1) or original_continued(*args)
    )
    rng = random.Random(3)
    chain = [[f"chain {step}", f"chain {step + 1}"] for step in range(600)]
    random_groups = [
        [f"tangle {node}" for node in rng.sample(range(300), rng.choice([2, 3]))]
        for _ in range(120)
    ]
    seed_labels = {
        "chain 0": 7,
        "chain 600": 2,
        **{f"tangle {node}": node for node in range(4)},
    }
    assert_labels_propagated(spark, chain + random_groups, seed_labels)
    # Propagating along the chain one hop at a time would take 600 joins.
    assert len(joins) <= 35


def test_labels_propagate_hop_by_hop_when_graph_is_too_dense_for_shortcuts(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "_HOPS_PER_FOLD", 2)
    layers = [[f"{depth} {node}" for node in range(4)] for depth in range(4)]
    dense_groups = [
        layer + next_layer
        for layer, next_layer in zip(layers, layers[1:])
        for _ in range(4)
    ]
    assert_labels_propagated(spark, dense_groups, {"0 0": 2, "0 1": 1})


@pytest.mark.parametrize("most_picks", [20, 200])
def test_greedy_cover_matches_sequential_reference(spark, most_picks):
    rng = random.Random(most_picks)
    weighted_sets = [
        ({f"t{rng.randrange(60)}" for _ in range(3)}, rng.randint(1, 3))
        for _ in range(300)
    ]
    sets_df = make_df_from_columns(
        spark,
        terms=(sorted(terms) for terms, _ in weighted_sets),
        n=(n for _, n in weighted_sets),
    )
    assert greedy_cover(sets_df, most_picks) == models.greedy_set_cover(
        weighted_sets, most_picks
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = F.col("id").cast("string")
    bloom_df = build_filter(spark.range(20_000), key)
    matches_df = with_membership(spark.range(40_000), key, bloom_df, "found").filter(
        "found"
    )
    assert matches_df.filter("id < 20000").count() == 20_000
    assert matches_df.filter("id >= 20000").count() < 200
    assert bloom_df.count() * 8 < 20_000 * 2.5
