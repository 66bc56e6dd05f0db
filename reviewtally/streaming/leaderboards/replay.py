"""Build all three leaderboards from a single replay of the stored reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.actions import cached, concurrently
from reviewtally.folders import scratch_folder
from reviewtally.functions.clock import DAY, to_batch_id, epoch_seconds
from reviewtally.functions.text import as_key
from reviewtally.operators.branding import with_brand
from reviewtally.operators.history import filter_titled_reviews
from reviewtally.operators.ranking import count_by
from reviewtally.operators.tallies import BRAND, COMMENT_ID, PRODUCT
from reviewtally.sinks.json_lines import export_reviews
from reviewtally.sources.streams import read_dump_stream
from reviewtally.sources.tables import stored_reviews
from reviewtally.streaming.leaderboards.publishing import Leaderboard
from reviewtally.streaming.restating import compute_trigger_revision
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)


def start_replay(
    reviews: DataFrame,
    folder: str,
    batch_seconds: int = DAY,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Update all three leaderboards in a single pass over a stream of stored reviews.

    `crawled_at` is used as the arrival time. Reviews where it is null are dropped.
    """
    spark = reviews.sparkSession
    claim_output_folder(spark, folder, "replay", batch_seconds=batch_seconds)
    leaderboards = {
        tally: Leaderboard(spark, folder, tally)
        for tally in (PRODUCT, BRAND, COMMENT_ID)
    }

    def process_trigger(trigger_df: DataFrame, trigger: int) -> None:
        with cached(trigger_df), concurrently(spark) as submit:
            revision, n_rows = compute_trigger_revision(trigger_df, trigger)
            for tally, leaderboard in leaderboards.items() if revision else ():
                counts_df = count_by(
                    filter_titled_reviews(trigger_df) if tally is BRAND else trigger_df,
                    "batch_id",
                    tally.key,
                )
                submit(leaderboard.add, counts_df, revision, n_rows)

    keyed_df = with_brand(reviews.filter(F.col("crawled_at").isNotNull())).select(
        to_batch_id(epoch_seconds(F.col("crawled_at")), batch_seconds).alias(
            "batch_id"
        ),
        "reference_name",
        "brand",
        as_key(F.col("comment_id")).alias("comment_key"),
    )
    return start_job(keyed_df, folder, process_trigger, interval)


def summarize_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review count, top title, top brand and distinct comment id count for each replayed batch."""
    is_top_ranked = F.col("pos") == 1
    product_summary_df = (
        Leaderboard(spark, folder, PRODUCT)
        .counts()
        .groupBy("batch_id")
        .agg(
            F.sum("n").alias("n_reviews"),
            F.max(F.when(is_top_ranked, F.col("reference_name"))).alias("top_title"),
            F.max("n").alias("top_title_n"),
        )
    )
    top_brands_df = Leaderboard(spark, folder, BRAND).counts().filter(is_top_ranked)
    brand_summary_df = top_brands_df.select(
        "batch_id", F.col("brand").alias("top_brand"), F.col("n").alias("top_brand_n")
    )
    id_counts_df = count_by(
        Leaderboard(spark, folder, COMMENT_ID).counts(),
        "batch_id",
        name="n_comment_keys",
    )
    return product_summary_df.join(brand_summary_df, "batch_id", "left").join(
        id_counts_df, "batch_id"
    )


def replay_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection, stream the export through all three leaderboards, and summarize each day."""
    with scratch_folder(spark, "export") as scratch_dir:
        export_path = export_reviews(stored_reviews(spark, data_dir), scratch_dir)
        return summarize_replay(
            spark, run_available_now(start_replay, read_dump_stream(spark, export_path))
        )
