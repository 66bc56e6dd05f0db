"""Tests for physical plan properties that determine job performance on large inputs."""

import re

import pytest

from reviewtally import catalog
from reviewtally.operators.tallies import COUNT_SPECS
from reviewtally.plans.feed.validation import count_total_and_bad_lines
from reviewtally.sources.tables import feed_lines
from reviewtally.streaming.trends.brands import compute_cumulative_brand_rankings

JOBS = catalog.discover_jobs()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that executes a DataFrame or named job and returns its final physical plan."""

    def get_executed_plan(query) -> str:
        query = JOBS[query](spark, sample_dir) if isinstance(query, str) else query
        query.collect()
        capsys.readouterr()
        query.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize(
    "name", ["classify_brand", "parse_json_documents", "decode_extended_json"]
)
def test_row_level_jobs_have_no_shuffles_or_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize("tally", COUNT_SPECS, ids=lambda spec: spec.name)
def test_filtering_on_parsed_fields_does_not_reparse_json(
    spark, sample_dir, plan_of, tally
):
    plan = plan_of(
        tally.accepted(feed_lines(spark, sample_dir)).filter(f"{tally.key} > ''")
    )
    # One parse runs on every line; the second runs only on the few ambiguous lines.
    assert plan.count("from_json(") == 2


def test_brand_counts_prune_columns_and_partially_aggregate_before_single_shuffle(
    plan_of,
):
    plan = plan_of("count_by_brand")
    assert "ReadSchema: struct<reference_name:string,time_stamp:int>" in plan
    assert re.search(
        r"PushedFilters: \[IsNotNull\(reference_name\), IsNotNull\(time_stamp\)]", plan
    )
    assert plan.count("Exchange ") == 1 and plan.index("Exchange ") < plan.index(
        "partial_count"
    )
    assert plan.count("lower(") == 1


@pytest.mark.parametrize(
    "name", ["top_products", "top_products_per_brand", "first_comment_counts"]
)
def test_top_n_jobs_apply_window_group_limit_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["accidental_alias_matches", "brand_conflict_matrix", "match_brand_alias"]
)
def test_title_audits_deduplicate_titles_before_matching(plan_of, name):
    plan = plan_of(name)
    assert "lower(" not in plan[plan.rindex("Exchange ") :]


@pytest.mark.parametrize(
    "name", ["format_rank_line", "all_time_product_ranking", "normalized_title_ranking"]
)
def test_full_rankings_avoid_windows_single_partitions_and_cross_joins(plan_of, name):
    assert not re.search("Window|SinglePartition|NestedLoop|Cartesian", plan_of(name))


def test_strict_validation_partially_aggregates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(count_total_and_bad_lines(feed_lines(spark, sample_dir)))
    pre_shuffle_plan = plan[plan.rindex("Exchange ") :]
    assert (
        re.search(r"HashAggregate.*partial_count", pre_shuffle_plan)
        and "Sort" not in pre_shuffle_plan
    )
    assert plan.count("FileScan") == 1


def test_running_totals_partition_windows_by_block_and_accumulate_across_blocks(
    spark, plan_of
):
    counts_df = spark.range(0, 300_000, 1_000).selectExpr(
        "id AS batch_id", "'惠普' AS brand", "2L AS n"
    )
    rankings_df = compute_cumulative_brand_rankings(counts_df)
    assert rankings_df.filter("total_n != batch_id / 500 + 2").isEmpty()
    partition_specs = re.findall(
        r"windowspecdefinition\(([^(]*?)batch_id#\d+L ASC", plan_of(rankings_df)
    )
    assert partition_specs and all("_block" in spec for spec in partition_specs)
