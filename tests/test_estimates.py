"""Tests that approximate results match the exact results within each estimator's error bounds."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from reviewtally.functions.brands import BRANDS
from reviewtally.plans.estimates import forecast, sampling, sketches
from reviewtally.sources.tables import stored_reviews
from reviewtally.streaming.leaderboards.recorded import comment_id_count_job
from reviewtally.streaming.runner import AVAILABLE_NOW
from reviewtally.streaming.trends import products
from tests import models
from tests.support import (
    EPOCH,
    Inbox,
    to_multiset,
    run_reference_sql,
    make_feed_rows,
    epoch_to_datetime,
    make_reviews_df,
    read_stored_rows,
    collect_tuples,
)


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def complete(data_dir: str, *columns: str) -> list[tuple]:
    """Return the given columns of the stored reviews, dropping rows where any of them is null."""
    rows = (
        tuple(review[column] for column in columns)
        for review in read_stored_rows(data_dir)
    )
    return [row for row in rows if None not in row]


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    assert all(
        abs(estimate - exact) <= max(3, 0.15 * exact) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def test_daily_and_cumulative_distinct_id_counts(spark, data_dir):
    ids_by_day = defaultdict(list)
    for crawled_at, comment_id in complete(data_dir, "crawled_at", "comment_id"):
        ids_by_day[crawled_at.date()].append(comment_id)
    rows = sorted(collect_tuples(sketches.approx_distinct_comment_ids(spark, data_dir)))
    assert [row[:2] for row in rows] == sorted(
        (day, len(ids)) for day, ids in ids_by_day.items()
    )
    assert_close_counts(
        [(estimate, len(set(ids_by_day[day]))) for day, _, estimate, _ in rows]
    )
    seen_ids, cumulative_pairs = set(), []
    for day, _, _, estimate in rows:
        seen_ids.update(ids_by_day[day])
        cumulative_pairs.append((estimate, len(seen_ids)))
    assert_close_counts(cumulative_pairs)


def test_distinct_products_per_brand_over_rolling_30_days(spark, data_dir):
    titles_by_day_brand = defaultdict(list)
    for timestamp, title in complete(data_dir, "time_stamp", "reference_name"):
        titles_by_day_brand[
            epoch_to_datetime(timestamp).date(), models.get_expected_brand(title)
        ].append(title)
    rows = collect_tuples(sketches.approx_brand_product_reach(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(titles_by_day_brand)
    pairs = []
    for day, brand, n_reviews, estimate in rows:
        window_titles = [
            title
            for days_back in range(30)
            for title in titles_by_day_brand.get(
                (day - timedelta(days_back), brand), []
            )
        ]
        assert n_reviews == len(window_titles)
        pairs.append((estimate, len(set(window_titles))))
    assert_close_counts(pairs)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays_by_day = defaultdict(list)
    for crawled_at, timestamp in complete(data_dir, "crawled_at", "time_stamp"):
        delays_by_day[crawled_at.date()].append(
            (crawled_at - EPOCH) // timedelta(seconds=1) - timestamp
        )
    rows = collect_tuples(sketches.approx_crawl_delay_quantiles(spark, data_dir))
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (day, len(delays), max(delays)) for day, delays in delays_by_day.items()
    )
    for day, n, _, *estimates in rows:
        sorted_delays = sorted(delays_by_day[day])
        assert estimates == sorted(estimates) and set(estimates) <= set(sorted_delays)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_right(sorted_delays, estimate) >= (q - 0.005) * n - 1
            assert bisect_left(sorted_delays, estimate) <= (q + 0.005) * n + 1


def test_stored_id_check_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    stored_ids = {str(comment_id) for (comment_id,) in complete(data_dir, "comment_id")}
    line_counts = Counter()
    for _, key, n in collect_tuples(run_reference_sql(comment_id_count_job, data_dir)):
        line_counts[key] += n
    del line_counts["null"]
    rows = collect_tuples(sketches.approx_already_stored(spark, data_dir))
    assert to_multiset(row[:2] for row in rows) == to_multiset(line_counts.items())
    assert all(maybe_stored for key, _, maybe_stored in rows if key in stored_ids)
    false_positive_flags = [
        maybe_stored for key, _, maybe_stored in rows if key not in stored_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_sampled_counts_are_within_tolerance_and_independent_of_row_order(
    spark, data_dir
):
    exact_counts = Counter(
        models.get_expected_brand(title)
        for (title,) in complete(data_dir, "reference_name")
    )
    rows = collect_tuples(sampling.sampled_brand_counts(spark, data_dir))
    assert sorted(brand for brand, _, _ in rows) == sorted(BRANDS)
    for brand, n_sampled, estimate in rows:
        assert (
            estimate == 10 * n_sampled
            and abs(estimate - exact_counts[brand])
            <= 10 + 15 * exact_counts[brand] ** 0.5
        )
    assert to_multiset(
        sampling.estimate_brand_counts(stored_reviews(spark, data_dir).repartition(5))
    ) == to_multiset(rows)


def assert_heavy_hitters(rows: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {title for title, n in exact_counts.items() if n * 200 >= total} <= {
        title for title, _, _ in rows
    }
    for title, estimate, n_total in rows:
        assert (
            n_total == total
            and exact_counts[title] >= 0.004 * total
            and abs(estimate - exact_counts[title]) <= 0.001 * total
        )


def test_finds_heavy_hitter_products(spark, data_dir):
    exact_counts = run_reference_sql(
        products.stream_decayed_product_scores, data_dir
    ).select(["reference_name", "n"])
    assert_heavy_hitters(
        collect_tuples(products.approx_heavy_products(spark, data_dir)),
        dict(collect_tuples(exact_counts)),
    )


def test_finds_heavy_hitters_across_restarts_when_titles_exceed_sketch_capacity(
    spark, tmp_path
):
    frequent_titles = ["hot"] * 30_000 + ["just enough"] * 500 + ["too few"] * 399
    titles = frequent_titles + [
        f"rare {i}" for i in range(100_000 - len(frequent_titles))
    ]
    random.Random(4).shuffle(titles)
    lines = make_feed_rows(
        (0, json.dumps({"reference_name": title})) for title in titles
    )
    stream_input = Inbox(spark, tmp_path)
    output_dir = str(tmp_path / "output")
    for batch in (lines[:45_000], lines[45_000:]):
        stream_input.deliver(batch)
        query = products.start_heavy_products(
            stream_input.feed(), output_dir, interval=AVAILABLE_NOW
        )
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert_heavy_hitters(
        collect_tuples(products.heavy_products(spark, output_dir).read()),
        Counter(titles),
    )


def test_forecast_error_on_holdout_week_is_comparable_to_naive_baseline(
    spark, data_dir, capsys
):
    exact_counts = Counter(
        (models.get_expected_brand(title), epoch_to_datetime(timestamp).date())
        for timestamp, title in complete(data_dir, "time_stamp", "reference_name")
    )
    forecast_df = forecast.forecast_brand_volume(spark, data_dir)
    holdout_days = [date(2024, 6, day) for day in range(24, 31)]
    assert to_multiset(forecast_df.drop("predicted_n")) == to_multiset(
        (brand, day, exact_counts[brand, day], exact_counts[brand, day - timedelta(7)])
        for brand in BRANDS
        for day in holdout_days
    )
    model_error, naive_error = forecast.compute_mean_absolute_errors(forecast_df)
    assert (
        model_error <= 1 + 1.5 * naive_error
        and forecast_df.filter("predicted_n >= 0").count() == 77
    )
    assert f"{model_error:.2f} for the forecast" in capsys.readouterr().out


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    def predict(daily_counts: list[int]) -> list[float]:
        days = [day for day, n in enumerate(daily_counts) for _ in range(n)]
        reviews_df = make_reviews_df(
            spark,
            ({"reference_name": "hp", "time_stamp": day * 86_400} for day in days),
        )
        forecast_df = forecast.forecast_week(
            reviews_df, date(1970, 1, 1) + timedelta(56)
        ).filter("brand = '惠普'")
        return [row.predicted_n for row in forecast_df.orderBy("review_day").collect()]

    weekly_pattern = [50] * 5 + [100] * 2
    history = weekly_pattern * 7 + [50, 50, 900, 50, 50, 100, 100]
    assert predict(history) == pytest.approx(weekly_pattern, rel=0.1)
    assert predict(history + [500] * 7) == predict(history)


def test_forecast_uses_full_history(spark):
    def predict(old_weekly_pattern: list[int]) -> list[float]:
        days = [
            day
            for day, n in enumerate(old_weekly_pattern * 20 + [2] * 7 * 10)
            for _ in range(n)
        ]
        reviews_df = make_reviews_df(
            spark,
            ({"reference_name": "hp", "time_stamp": day * 86_400} for day in days),
        )
        forecast_df = forecast.forecast_week(
            reviews_df, date(1970, 1, 1) + timedelta(210), half_life_days=1_000
        )
        return [
            row.predicted_n
            for row in forecast_df.filter("brand = '惠普'")
            .orderBy("review_day")
            .collect()
        ]

    assert predict([2] * 7) == pytest.approx([2] * 7)
    assert predict([2] * 6 + [9])[6] > 3
