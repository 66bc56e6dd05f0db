"""Leaderboards computed per Spark micro-batch rather than per arrival-time window."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.folders import checkpointed, scratch_folder
from reviewtally.operators.ordering import GroupBounds
from reviewtally.operators.ranking import count_by, rank
from reviewtally.operators.tallies import PRODUCT, CountSpec
from reviewtally.sinks.tables import Table, save
from reviewtally.sources.streams import read_multi_trigger_feed_stream
from reviewtally.sources.tables import table_path
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)


def rank_trigger(lines: DataFrame, tally: CountSpec = PRODUCT) -> DataFrame:
    """Compute a single ranking over all of `lines`, regardless of arrival time. The input is scanned once."""
    counts_df = checkpointed(count_by(tally.accepted(lines), tally.key))
    return rank(
        counts_df,
        tally.key,
        within=(),
        bounds=GroupBounds(tally.most_keys or counts_df.count()),
    )


def start_micro_batches(
    feed: DataFrame,
    folder: str,
    query: Callable[[DataFrame], DataFrame] = rank_trigger,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Apply `query` to each micro-batch independently and write the results partitioned by trigger id."""
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "micro_batches")

    def process_trigger(lines: DataFrame, trigger: int) -> None:
        save(query(lines), folder, f"results/trigger={trigger}")

    return start_job(feed, folder, process_trigger, interval)


def stream_micro_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products per micro-batch, then return each product's total count, micro-batch count and best rank."""
    with scratch_folder(spark, "halves") as scratch_dir:
        folder = run_available_now(
            start_micro_batches,
            read_multi_trigger_feed_stream(
                spark, table_path(data_dir, "feed_lines"), scratch_dir
            ),
        )
    rankings_df = Table(
        spark, folder, "results", "reference_name STRING, n BIGINT, pos BIGINT"
    ).read()
    return rankings_df.groupBy("reference_name").agg(
        F.sum("n").alias("total_n"),
        F.count("*").alias("n_batches"),
        F.min("pos").alias("best_pos"),
    )
