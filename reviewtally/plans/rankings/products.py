"""Product rankings over historical reviews."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtally.functions.text import normalize_title
from reviewtally.operators.branding import with_brand
from reviewtally.operators.history import (
    assign_review_days,
    title_counts,
    filter_titled_reviews,
)
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ranking import count_by, leader, rank, top_k
from reviewtally.sources.tables import stored_reviews

_DAYS_PER_WEEK = 7


def rank_titles_with_cumulative_counts(reviews: DataFrame) -> DataFrame:
    """Rank all titles and add the cumulative review count and share at each rank.

    Titles with tied counts are adjacent, so the running sum needs only one row per distinct count.
    N reviews produce at most sqrt(2N) distinct counts.
    """
    ranking = rank(count_by(reviews, "reference_name"), "reference_name", within=())
    tie_groups = ranking.groupBy("n").agg(
        F.sum("n").alias("_reviews"), F.max("pos").alias("_last_pos")
    )
    count_desc_window = Window.orderBy(F.desc("n"))
    running_totals = tie_groups.select(
        "n",
        "_last_pos",
        F.sum("_reviews").over(count_desc_window).alias("_through_level"),
        F.sum("_reviews").over(Window.partitionBy()).alias("_total"),
    )
    cumulative_count = F.col("_through_level") - (
        F.col("_last_pos") - F.col("pos")
    ) * F.col("n")
    cumulative_cols = [
        cumulative_count.alias("cumulative_n"),
        (cumulative_count / F.col("_total")).alias("cumulative_share"),
    ]
    return (
        Lookup(running_totals, ["n"])
        .join_to(ranking)
        .select("pos", "reference_name", "n", *cumulative_cols)
    )


def get_monthly_top_titles_by_brand(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` titles per month and brand, with their share of the brand's reviews."""
    group_keys = ["month_start", "brand"]
    month = F.trunc("review_day", "month").alias("month_start")
    counts = with_brand(
        count_by(
            assign_review_days(filter_titled_reviews(reviews)), month, "reference_name"
        )
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("n").alias("_total"))
    top_titles = top_k(counts, "reference_name", k, group_keys).join(totals, group_keys)
    return top_titles.select(
        *group_keys,
        "pos",
        "reference_name",
        "n",
        (F.col("n") / F.col("_total")).alias("share_of_brand")
    )


def rank_titles_by_week(reviews: DataFrame) -> DataFrame:
    """Rank titles per week and compare each rank with that of the immediately preceding week."""
    week = F.trunc("review_day", "week").alias("week_start")
    ranking = rank(
        count_by(
            assign_review_days(filter_titled_reviews(reviews)), week, "reference_name"
        ),
        "reference_name",
        ["week_start"],
    )
    title_window = Window.partitionBy("reference_name").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(title_window))
        == _DAYS_PER_WEEK
    )
    with_previous_rank = ranking.withColumn(
        "previous_pos", F.when(is_consecutive_week, F.lag("pos").over(title_window))
    )
    return with_previous_rank.withColumn(
        "places_gained", F.col("previous_pos") - F.col("pos")
    )


def detect_review_spikes(
    reviews: DataFrame,
    factor: int = 3,
    min_reviews: int = 5,
    lookback_days: int = _DAYS_PER_WEEK,
) -> DataFrame:
    """Find days when a title's review count is at least `min_reviews` and `factor` times its trailing daily mean."""
    n, n_prior = F.col("n"), F.col("n_prior")
    lookback_window = (
        Window.partitionBy("reference_name")
        .orderBy(F.unix_date("review_day"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        count_by(
            assign_review_days(filter_titled_reviews(reviews)),
            "review_day",
            "reference_name",
        )
        .withColumn("n_prior", F.coalesce(F.sum(n).over(lookback_window), F.lit(0)))
        .filter((n >= min_reviews) & (n * lookback_days >= n_prior * factor))
        .withColumn("growth", F.try_divide(n * lookback_days, n_prior))
    )


def rank_normalized_titles(reviews: DataFrame) -> DataFrame:
    """Rank normalized titles, using the most frequent spelling of each as its display title."""
    products = (
        title_counts(reviews)
        # The explode blocks pushdown, so normalization runs once per distinct title instead of once per review.
        .withColumn(
            "title_key", F.explode(F.array(normalize_title(F.col("reference_name"))))
        )
        .filter("title_key != ''")
        .groupBy("title_key")
        .agg(
            leader("reference_name", count="n_reviews").alias("display_title"),
            F.sum("n_reviews").alias("n"),
            F.count("*").alias("n_spellings"),
        )
    )
    return rank(products, "title_key", within=())


def all_time_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products across all stored reviews, with cumulative shares to show how concentrated reviews are."""
    return rank_titles_with_cumulative_counts(stored_reviews(spark, data_dir))


def top_products_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most reviewed products per brand and month."""
    return get_monthly_top_titles_by_brand(stored_reviews(spark, data_dir))


def product_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly product ranking with week-over-week rank changes."""
    return rank_titles_by_week(stored_reviews(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a product's review count was at least three times its daily mean over the prior seven days."""
    return detect_review_spikes(stored_reviews(spark, data_dir))


def normalized_title_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products after merging titles that differ only in case, character width or whitespace."""
    return rank_normalized_titles(stored_reviews(spark, data_dir))
