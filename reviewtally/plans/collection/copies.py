"""Detect and deduplicate reviews that were crawled more than once and therefore share a comment id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.folders import new_work_dir
from reviewtally.operators.history import group_by_comment_id
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ranking import count_by
from reviewtally.sinks.tables import save
from reviewtally.sources.tables import stored_reviews


def summarize_duplicates(reviews: DataFrame) -> DataFrame:
    """Return one row per duplicated comment id, summarizing how its records differ.

    Most ids occur only once, so they are filtered out first, using just the id, to avoid needless distinct counts.
    """
    counts = count_by(reviews.filter(F.col("comment_id").isNotNull()), "comment_id")
    duplicate_ids = Lookup(counts.filter("n > 1").select("comment_id"), ["comment_id"])
    records = reviews.select(
        "object_id", "comment_id", "reference_name", "time_stamp", "crawled_at"
    )
    summary = (
        duplicate_ids.join_to(records, "left_semi")
        .groupBy("comment_id")
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("reference_name").alias("n_titles"),
            F.count_distinct("time_stamp").alias("n_time_stamps"),
            F.min("crawled_at").alias("first_crawled_at"),
            F.max("crawled_at").alias("last_crawled_at"),
        )
    )
    return summary.withColumn(
        "copies_disagree", F.greatest("n_titles", "n_time_stamps") > 1
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the most recently crawled record of each review, with the number of records in `n_copies`."""
    columns = [name for name in reviews.columns if name != "n_copies"]
    latest = F.max_by(F.struct(*columns), F.struct("crawled_at", "object_id"))
    deduplicated = group_by_comment_id(reviews).agg(
        latest.alias("latest"), F.count("*").alias("n_copies")
    )
    return deduplicated.select("latest.*", "n_copies")


def repeated_comment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated comment ids and whether their records differ in title or timestamp."""
    return summarize_duplicates(stored_reviews(spark, data_dir))


def keep_latest_review_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collection deduplicated by comment id, so that a replay counts each review once."""
    deduplicated = save(
        get_latest_reviews(stored_reviews(spark, data_dir)),
        new_work_dir(spark, "deduplicated"),
        "reviews",
    )
    return deduplicated.select(
        "object_id", "comment_id", "reference_name", "time_stamp", "n_copies"
    )
