"""Detect bursts of reviews on a product using gap-based sessionization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.operators.history import assign_review_batches, filter_titled_reviews
from reviewtally.sources.streams import read_stored_reviews_stream
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)
from reviewtally.streaming.state import RunningTable

GAP_SECONDS = 600
MIN_BURST_REVIEWS = 5


def merge_intervals(intervals_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each title's intervals (`first_stamp`, `last_stamp`, `n`) that overlap or are within `gap_seconds`."""
    title_window = Window.partitionBy("reference_name").orderBy("first_stamp")
    max_previous_end = (
        F.max("last_stamp")
        .over(title_window.rowsBetween(Window.unboundedPreceding, -1))
        .cast("long")
    )
    is_same_session = F.coalesce(
        F.col("first_stamp") - max_previous_end <= gap_seconds, F.lit(False)
    )
    return (
        intervals_df.withColumn(
            "_opens_at", F.when(~is_same_session, F.col("first_stamp"))
        )
        .withColumn("first_stamp", F.max("_opens_at").over(title_window))
        .groupBy("reference_name", "first_stamp")
        .agg(F.max("last_stamp").alias("last_stamp"), F.sum("n").alias("n"))
    )


def review_sessions(
    spark: SparkSession, folder: str, gap_seconds: int = GAP_SECONDS
) -> RunningTable:
    """Return the table of review sessions per title. `gap_seconds` must match the job's session gap."""
    schema = "reference_name STRING, first_stamp INT, last_stamp INT, n BIGINT"
    return RunningTable(
        spark,
        folder,
        "sessions",
        schema,
        lambda intervals_df: merge_intervals(intervals_df, gap_seconds),
    )


def start_review_sessions(
    reviews: DataFrame,
    folder: str,
    gap_seconds: int = GAP_SECONDS,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Maintain `review_sessions` from a stream of stored reviews, accepting arbitrarily late data.

    A title's reviews in the same tumbling window of `gap_seconds` always share a session, so they are pre-aggregated.
    This limits skew: a title's partition has one row per tumbling window, even if it has a third of all reviews.
    """
    spark = reviews.sparkSession
    claim_output_folder(spark, folder, "review_sessions", gap_seconds=gap_seconds)
    sessions_table = review_sessions(spark, folder, gap_seconds)

    def process_trigger(trigger_df: DataFrame, trigger: int) -> None:
        intervals_df = trigger_df.groupBy("reference_name", "batch_id").agg(
            F.min("time_stamp").alias("first_stamp"),
            F.max("time_stamp").alias("last_stamp"),
            F.count("*").alias("n"),
        )
        sessions_table.add(intervals_df, trigger)

    batched_df = assign_review_batches(
        filter_titled_reviews(reviews), gap_seconds
    ).select("reference_name", "batch_id", "time_stamp")
    return start_job(batched_df, folder, process_trigger, interval)


def stream_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible campaigns: sessions of five or more reviews on one product with no gap over ten minutes."""
    sessions_table = review_sessions(
        spark,
        run_available_now(
            start_review_sessions, read_stored_reviews_stream(spark, data_dir)
        ),
    )
    return sessions_table.read().filter(F.col("n") >= MIN_BURST_REVIEWS)
