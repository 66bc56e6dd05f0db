"""Small hand-computed examples that define the intended behavior of the jobs and their reference SQL."""

import json
from datetime import date

import pytest

from reviewtally import catalog
from tests.support import (
    START_EPOCH_SECONDS,
    to_multiset,
    make_feed_rows,
    make_review_rows,
    write_data_dir,
)

HOUR, DAY = 3_600, 86_400


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(job_name: str, reviews=(), lines=()):
        columns = ("time_stamp", "reference_name", "comment_id")
        review_rows = make_review_rows(dict(zip(columns, review)) for review in reviews)
        data_dir = write_data_dir(
            tmp_path, stored_reviews=review_rows, feed_lines=make_feed_rows(lines)
        )
        return to_multiset(catalog.discover_jobs()[job_name](spark, data_dir))

    return run_job


def test_trending_requires_five_reviews_and_triple_the_prior_week_daily_average(
    result_of,
):
    daily_counts = {
        ("a", 0): 14,
        ("a", 7): 6,
        ("b", 0): 4,
        ("b", 1): 4,
        ("b", 2): 4,
        ("b", 7): 5,
        ("c", 0): 4,
        ("c", 8): 5,
    }
    reviews = [
        (day * DAY, title) for (title, day), n in daily_counts.items() for _ in range(n)
    ]
    assert result_of("trending_products", reviews) == to_multiset(
        [
            (date(1970, 1, 1), "a", 14, 0, None),
            (date(1970, 1, 8), "a", 6, 14, 3.0),
            (date(1970, 1, 9), "c", 5, 0, None),
        ]
    )


def test_streak_ends_on_new_leader_or_empty_hour(result_of):
    titles_by_hour = {
        0: ["hp", "hp", "dell"],
        1: ["dell", "hp"],
        2: ["dell"],
        4: ["dell"],
    }
    reviews = [
        (hour * HOUR, title)
        for hour, titles in titles_by_hour.items()
        for title in titles
    ]
    expected = [(0, 1, "惠普", 2, 3), (2, 2, "戴尔", 1, 1), (4, 4, "戴尔", 1, 1)]
    assert result_of("brand_leader_streaks", reviews) == to_multiset(expected)


def test_rank_movement_looks_back_exactly_one_week(result_of):
    titles_by_day = {4: "aa", 10: "b", 11: "bbc", 25: "b"}
    reviews = [
        (day * DAY, title) for day, titles in titles_by_day.items() for title in titles
    ]
    assert result_of("product_rank_movement", reviews) == to_multiset(
        [
            (date(1970, 1, 5), "a", 2, 1, None, None),
            (date(1970, 1, 5), "b", 1, 2, None, None),
            (date(1970, 1, 12), "b", 2, 1, 2, 1),
            (date(1970, 1, 12), "c", 1, 2, None, None),
            (date(1970, 1, 26), "b", 1, 1, None, None),
        ]
    )


def test_rollup_sums_reviews_and_recomputes_distinct_counts_per_level(result_of):
    reviews = [
        (0, "hp", 1),
        (31 * DAY, "hp", 1),
        (31 * DAY, "dell", None),
        (None, "hp", 2),
    ]
    assert result_of("review_count_rollup", reviews) == to_multiset(
        [
            ("1970-01", "惠普", 1, 1, 1),
            ("1970-02", "惠普", 1, 1, 1),
            ("1970-02", "戴尔", 1, 1, 0),
            ("1970-01", "all", 1, 1, 1),
            ("1970-02", "all", 2, 2, 1),
            ("all", "惠普", 2, 1, 1),
            ("all", "戴尔", 1, 1, 0),
            ("all", "all", 3, 2, 1),
        ]
    )


def test_feed_health_counts_stalls_malformed_lines_and_out_of_order_timestamps(
    result_of,
):
    arrivals = [(0, 5), (0.5, 9), (0.5, START_EPOCH_SECONDS + 1), (3, 8), (3, 9)]
    # The last line is synthetic and intentionally malformed.
    lines = [
        *(
            (second, json.dumps({"time_stamp": timestamp}))
            for second, timestamp in arrivals
        ),
        (3, "}"),
    ]
    expected = [
        (START_EPOCH_SECONDS, 3, 0, 0, 2, 5, 9, 0),
        (START_EPOCH_SECONDS + 3, 3, 1, 2, 2, 8, 9, 1),
    ]
    assert result_of("feed_batch_health", lines=lines) == to_multiset(expected)


def test_reconciliation_assigns_first_matching_status_to_each_document(result_of):
    sent_documents = [(1, "a"), (1, "b"), (2, None), (2, 7), (3, "a"), (4, "a")]
    lines = [
        (0, json.dumps({"_id": {"$oid": f"{doc_id:024x}"}, "reference_name": title}))
        for doc_id, title in sent_documents
    ]
    expected = [
        (0, "not_sent"),
        (2, "title_differs"),
        (2, "sent_repeatedly"),
        (1, "ok"),
        (1, "not_stored"),
    ]
    result = result_of(
        "reconcile_feed_with_store", [(0, "a"), (0, "a"), (0, None), (0, "a")], lines
    )
    assert result == to_multiset(
        (f"{doc_id:024x}", *row) for doc_id, row in enumerate(expected)
    )
