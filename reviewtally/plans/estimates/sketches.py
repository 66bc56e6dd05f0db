"""Approximate distinct counts, quantiles and membership tests using mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtally.folders import new_work_dir
from reviewtally.functions.clock import epoch_seconds
from reviewtally.functions.text import NULL_KEY
from reviewtally.operators.bloom import build_filter, with_membership
from reviewtally.operators.branding import with_brand
from reviewtally.operators.history import assign_review_days, filter_titled_reviews
from reviewtally.operators.ranking import count_by
from reviewtally.operators.tallies import COMMENT_ID
from reviewtally.sinks.tables import save
from reviewtally.sources.tables import feed_lines, stored_reviews

# HyperLogLog with 2**13 registers: 8 kB at most, and a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_PERCENTILES = (50, 90, 99)


def _crawl_day() -> Column:
    return F.col("crawled_at").cast("date").alias("crawl_day")


def _count_and_sketch_aggs(value: Column) -> list[Column]:
    return [
        F.count("*").alias("n_reviews"),
        F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias("sketch"),
    ]


def estimate_distinct_ids_by_day(reviews: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct comment ids by crawl day. The window holds only one sketch per day."""
    crawled = reviews.dropna(subset=["comment_id", "crawled_at"])
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("crawl_day"))
    return (
        crawled.groupBy(_crawl_day())
        .agg(*_count_and_sketch_aggs(F.col("comment_id")))
        .select(
            "crawl_day",
            "n_reviews",
            F.hll_sketch_estimate("sketch").alias("approx_day_ids"),
            F.hll_sketch_estimate(cumulative_sketch).alias("approx_ids_so_far"),
        )
    )


def build_daily_title_sketches(reviews: DataFrame) -> DataFrame:
    """Compute the review count and a HyperLogLog sketch of titles per day and brand."""
    # Hash the titles because the sketch ignores empty strings.
    aggregations = _count_and_sketch_aggs(F.xxhash64("reference_name"))
    return (
        with_brand(assign_review_days(filter_titled_reviews(reviews)))
        .groupBy("review_day", "brand")
        .agg(*aggregations)
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Merge daily sketches into each brand's review count and approximate distinct titles over a rolling window."""
    rolling_window = (
        Window.partitionBy("brand")
        .orderBy(F.unix_date("review_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return sketches.select(
        "review_day",
        "brand",
        F.sum("n_reviews").over(rolling_window).alias("n_reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "approx_titles"
        ),
    )


def estimate_crawl_delay_quantiles(reviews: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of the review-to-crawl delay in seconds, per crawl day."""
    delay = epoch_seconds(F.col("crawled_at")) - F.col("time_stamp")
    quantiles = F.percentile_approx(
        delay, [percentile / 100 for percentile in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        reviews.dropna(subset=["crawled_at", "time_stamp"])
        .groupBy(_crawl_day())
        .agg(
            F.count("*").alias("n"),
            F.max(delay).alias("max_delay"),
            *(
                quantiles[i].alias(f"delay_p{percentile}")
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def build_stored_id_bloom_filter(reviews: DataFrame) -> DataFrame:
    """Build a Bloom filter of the stored comment ids, cast to strings."""
    return build_filter(reviews, F.col("comment_id").cast("string"))


def check_feed_against_bloom_filter(
    lines: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Return each comment id in the feed with its line count and whether the Bloom filter might contain it."""
    key_counts = count_by(
        COMMENT_ID.accepted(lines), "comment_key", name="n_lines"
    ).filter(F.col("comment_key") != NULL_KEY)
    return with_membership(
        key_counts, F.col("comment_key"), bloom_filter, "maybe_stored"
    )


def approx_distinct_comment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct reviews crawled, to monitor the duplicate rate."""
    return estimate_distinct_ids_by_day(stored_reviews(spark, data_dir))


def approx_brand_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct products reviewed per brand over a rolling 30-day window, from saved daily sketches."""
    sketches = build_daily_title_sketches(stored_reviews(spark, data_dir))
    return estimate_rolling_reach(
        save(sketches, new_work_dir(spark, "reach"), "daily_sketches")
    )


def approx_crawl_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate crawl delay quantiles, which indicate how long event-time counts should accept late data."""
    return estimate_crawl_delay_quantiles(stored_reviews(spark, data_dir))


def approx_already_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag comment ids in the feed that are probably already stored, using a saved Bloom filter."""
    bloom_filter = save(
        build_stored_id_bloom_filter(stored_reviews(spark, data_dir)),
        new_work_dir(spark, "screening"),
        "id_filter",
    )
    return check_feed_against_bloom_filter(feed_lines(spark, data_dir), bloom_filter)
