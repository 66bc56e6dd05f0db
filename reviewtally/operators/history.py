"""Base views over the stored reviews, shared by most reports."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reviewtally.functions.clock import to_batch_id, review_day
from reviewtally.operators.branding import with_brand
from reviewtally.operators.ranking import count_by


def filter_titled_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews with a non-null product title."""
    return reviews.filter(F.col("reference_name").isNotNull())


def assign_review_batches(reviews: DataFrame, batch_seconds: int) -> DataFrame:
    """Add the `batch_id` of each review's tumbling event-time window, dropping reviews without a timestamp."""
    timestamp = F.col("time_stamp")
    return reviews.filter(timestamp.isNotNull()).withColumn(
        "batch_id", to_batch_id(timestamp, batch_seconds)
    )


def assign_review_days(reviews: DataFrame) -> DataFrame:
    """Add `review_day`, dropping reviews without a timestamp."""
    return reviews.filter(F.col("time_stamp").isNotNull()).withColumn(
        "review_day", review_day()
    )


def group_by_comment_id(reviews: DataFrame) -> GroupedData:
    """Group reviews by `comment_id`. Each row with a null id forms its own group."""
    comment_id = F.col("comment_id")
    return reviews.groupBy(
        comment_id, F.when(comment_id.isNull(), F.col("object_id")).alias("_alone")
    )


def title_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per distinct title as `n_reviews`, so that each title's text is processed only once."""
    return count_by(filter_titled_reviews(reviews), "reference_name", name="n_reviews")


def daily_brand_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per `review_day` and built-in `brand` as `n`."""
    return count_by(
        with_brand(assign_review_days(filter_titled_reviews(reviews))),
        "review_day",
        "brand",
    )
