"""Sort the review timestamps within each second of the feed, newest first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.actions import cached
from reviewtally.operators.ordering import with_row_number
from reviewtally.operators.tallies import parse_timestamped_lines
from reviewtally.sources.streams import read_recorded_feed_stream
from reviewtally.streaming.restating import RestatedTable, compute_trigger_revision
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)


def get_sorted_timestamps_table(spark: SparkSession, folder: str) -> RestatedTable:
    """Return the table of review timestamps, numbered newest first within each one-second batch."""
    return RestatedTable(
        spark,
        folder,
        "stamps",
        "batch_id BIGINT, pos BIGINT, time_stamp INT, line_id BIGINT",
    )


def start_stamp_sort(
    feed: DataFrame, folder: str, interval: TriggerInterval = EVERY_SECOND
) -> StreamingQuery:
    """Maintain the sorted timestamps table. A batch that receives late lines is fully re-sorted."""
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "stamp_sort")
    table = get_sorted_timestamps_table(spark, folder)

    def process_trigger(timestamps_df: DataFrame, trigger: int) -> None:
        with cached(timestamps_df):
            revision, n_rows = compute_trigger_revision(timestamps_df, trigger)
            if revision:
                existing_df, bounds = table.reopen(revision, n_rows)
                combined_df = timestamps_df.unionByName(existing_df.drop("pos"))
                sort_cols = [F.desc("time_stamp"), "line_id"]
                table.restate(
                    with_row_number(combined_df, sort_cols, ["batch_id"], bounds),
                    revision,
                )

    return start_job(
        parse_timestamped_lines(feed).select("batch_id", "time_stamp", "line_id"),
        folder,
        process_trigger,
        interval,
    )


def sort_time_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each second's review timestamps in descending order, as an indicator of feed freshness."""
    return (
        get_sorted_timestamps_table(
            spark,
            run_available_now(
                start_stamp_sort, read_recorded_feed_stream(spark, data_dir)
            ),
        )
        .read()
        .drop("line_id")
    )
