"""Historical brand reports. Windows run over daily or hourly aggregates, so they do not grow with review volume."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtally.functions.clock import HOUR
from reviewtally.operators.branding import fill_missing_brands, with_brand
from reviewtally.operators.history import (
    group_by_comment_id,
    daily_brand_counts,
    assign_review_days,
    filter_titled_reviews,
)
from reviewtally.operators.ranking import (
    count_by,
    ranking_order,
    outer_join_counts,
    top_k,
)
from reviewtally.plans.rankings.batches import count_brands_per_batch
from reviewtally.sources.tables import stored_reviews

ROLLUP_ALL_LABEL = "all"


def build_daily_brand_series(reviews: DataFrame) -> DataFrame:
    """Compute every brand's count, daily share, rolling seven-day sum and running total for each day with reviews."""
    brand_window = Window.partitionBy("brand").orderBy(F.unix_date("review_day"))
    return fill_missing_brands(daily_brand_counts(reviews), ["review_day"]).withColumns(
        {
            "day_share": F.col("n") / F.sum("n").over(Window.partitionBy("review_day")),
            "n_7_days": F.sum("n").over(brand_window.rangeBetween(-6, 0)),
            "running_n": F.sum("n").over(brand_window),
        }
    )


def _count_distinct_ids_per_cube_cell(branded_reviews: DataFrame) -> DataFrame:
    """Count distinct comment ids per month-by-brand cube cell, shuffling each id once instead of four times.

    The set of cells collected per id is bounded by months times brands, however many duplicates the id has.
    """

    def expand_grouping_sets(cell: Column) -> Column:
        months = (cell["review_month"], F.lit(None))
        brands = (cell["brand"], F.lit(None))
        return F.array(
            *(
                F.struct(m.alias("review_month"), b.alias("brand"))
                for m in months
                for b in brands
            )
        )

    reviews_with_id = branded_reviews.filter(F.col("comment_id").isNotNull())
    cells_per_id = reviews_with_id.groupBy("comment_id").agg(
        F.collect_set(F.struct("review_month", "brand")).alias("cells")
    )
    cube_cells = cells_per_id.select(
        F.inline(
            F.array_distinct(F.flatten(F.transform("cells", expand_grouping_sets)))
        )
    )
    return count_by(cube_cells, "review_month", "brand", name="n_comment_ids")


def build_monthly_brand_cube(reviews: DataFrame) -> DataFrame:
    """Count reviews, titles and comment ids by month and brand, with exact distinct counts at every cube level."""
    dimensions = ["review_month", "brand"]
    reviews_with_month = assign_review_days(filter_titled_reviews(reviews)).withColumn(
        "review_month", F.col("review_day").cast("string").substr(1, 7)
    )
    # Two distinct counts in one cube would expand each review into twelve rows, title included.
    title_cube = (
        with_brand(count_by(reviews_with_month, "review_month", "reference_name"))
        .cube(*dimensions)
        .agg(
            F.sum("n").alias("n_reviews"),
            F.count_distinct("reference_name").alias("n_titles"),
        )
    )
    comment_id_cube = _count_distinct_ids_per_cube_cell(with_brand(reviews_with_month))
    grand_total = reviews.sparkSession.range(1).select(
        *(F.lit(None).cast("string").alias(name) for name in dimensions)
    )
    return outer_join_counts(
        dimensions, title_cube, comment_id_cube, grand_total
    ).fillna(ROLLUP_ALL_LABEL, dimensions)


def find_leader_streaks(reviews: DataFrame, batch_seconds: int = HOUR) -> DataFrame:
    """Find streaks of consecutive batches in which the same brand ranked first."""
    leaders = top_k(count_brands_per_batch(reviews, batch_seconds), "brand", 1)
    # Gaps and islands: the batch id minus the brand's row number is constant within a streak.
    streak_id = F.col("batch_id") - F.row_number().over(
        Window.partitionBy("brand").orderBy("batch_id")
    )
    return (
        leaders.withColumn("_run", streak_id)
        .groupBy("brand", "_run")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.count("*").alias("n_batches"),
            F.sum("n").alias("n"),
        )
        .select("first_batch_id", "last_batch_id", "brand", "n_batches", "n")
    )


def compare_raw_and_deduplicated_rankings(reviews: DataFrame) -> DataFrame:
    """Compare daily brand rankings before and after deduplicating to the earliest record per comment id."""
    group_keys = ["review_day", "brand"]
    branded_reviews = with_brand(assign_review_days(filter_titled_reviews(reviews)))
    earliest = F.min(F.struct("time_stamp", "object_id", *group_keys)).alias("earliest")
    deduplicated = (
        group_by_comment_id(branded_reviews).agg(earliest).select("earliest.*")
    )
    counts = outer_join_counts(
        group_keys,
        count_by(branded_reviews, *group_keys, name="n_raw"),
        count_by(deduplicated, *group_keys, name="n_original"),
    )

    def rank_within_day(count_col: str) -> Column:
        return F.row_number().over(
            Window.partitionBy("review_day").orderBy(*ranking_order("brand", count_col))
        )

    return counts.select(
        *group_keys,
        "n_raw",
        rank_within_day("n_raw").cast("long").alias("pos_raw"),
        "n_original",
        rank_within_day("n_original").cast("long").alias("pos_original"),
    )


def brand_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily time series per brand for charting, with missing brands filled in."""
    return build_daily_brand_series(stored_reviews(spark, data_dir))


def review_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored reviews by month and brand, with subtotals and a grand total."""
    return build_monthly_brand_cube(stored_reviews(spark, data_dir))


def brand_leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's streaks of consecutive hours ranked first."""
    return find_leader_streaks(stored_reviews(spark, data_dir))


def deduplicated_brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how duplicates from repeated crawls affect the daily brand ranking."""
    return compare_raw_and_deduplicated_rankings(stored_reviews(spark, data_dir))
