"""Verify each job's output against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewtally import catalog
from reviewtally.sources import streams
from reviewtally.statements import get_job_sql
from reviewtally.streaming import runner
from tests.support import assert_matches_reference_sql

JOBS = catalog.discover_jobs()
SQL_DEFINED_JOBS = [name for name, job in JOBS.items() if get_job_sql(job)]
# Jobs whose query plan depends on the size of a lookup table or group.
SIZE_SENSITIVE_JOBS = [
    "all_time_product_ranking",
    "brand_leaderboard_job",
    "brand_rule_usage",
    "brand_viewer_feed_job",
    "classify_brand_by_rules",
    "comment_id_count_job",
    "feed_batch_health",
    "product_count_changelog_job",
    "product_leaderboard_job",
    "product_title_families",
    "repeated_comment_ids",
    "restate_brand_counts",
    "sort_collection_by_time",
    "sort_time_stamps",
    "spread_brand_over_links",
    "stream_event_time_counts",
    "stream_repeat_alerts",
    "strict_batch_validation",
]
# Jobs whose results depend on line order or time order.
ORDER_SENSITIVE_JOBS = [
    "brand_viewer_feed_job",
    "stream_event_time_counts",
    "stream_first_seen_comments",
    "stream_new_products",
    "stream_repeat_alerts",
    "stream_sliding_top_products",
    "stream_top_product_changes",
]


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_reference_sql(spark, awkward_dir, sample_dir, empty_dir, name):
    def check_job(data_dir: str) -> None:
        assert_matches_reference_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)

    # Run all three datasets concurrently to save time and verify that jobs sharing a session do not interfere.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_job, [awkward_dir, sample_dir, empty_dir]))


@pytest.mark.parametrize("name", SIZE_SENSITIVE_JOBS)
def test_large_input_plan_matches_reference_sql(spark, awkward_dir, as_if_huge, name):
    assert_matches_reference_sql(
        JOBS[name](spark, awkward_dir), JOBS[name], awkward_dir
    )


@pytest.mark.parametrize("name", ORDER_SENSITIVE_JOBS)
def test_out_of_order_files_with_bounded_triggers_match_reference_sql(
    spark, awkward_dir, monkeypatch, name
):
    queries, original_launch = [], runner.launch
    monkeypatch.setitem(streams.BOUNDED_TRIGGER_OPTIONS, "maxBytesPerTrigger", "1")
    monkeypatch.setattr(
        runner,
        "launch",
        lambda *args: queries.append(original_launch(*args)) or queries[-1],
    )
    assert_matches_reference_sql(
        JOBS[name](spark, awkward_dir), JOBS[name], awkward_dir
    )
    assert (
        sum(progress["numInputRows"] > 0 for progress in queries[0].recentProgress) >= 3
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_DEFINED_JOBS))
def test_job_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected_row_counts = {"sampled_brand_counts": 11, "forecast_brand_volume": 77}
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
