"""Alert on duplicate comment ids that arrive within seconds of each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.actions import cached, concurrently
from reviewtally.functions.clock import epoch_micros
from reviewtally.functions.text import NULL_KEY
from reviewtally.operators.ordering import GroupBounds, with_previous_row
from reviewtally.operators.tallies import COMMENT_ID
from reviewtally.sources.streams import read_recorded_feed_stream
from reviewtally.streaming.restating import RestatedTable, compute_trigger_revision
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)


def repeat_alerts(spark: SparkSession, folder: str) -> RestatedTable:
    """Return the alerts table, which holds each duplicate line, its previous occurrence and the time between them."""
    schema = "batch_id BIGINT, line_id BIGINT, comment_key STRING, previous_line_id BIGINT, gap_micros BIGINT"
    return RestatedTable(spark, folder, "repeat_alerts", schema)


def _with_repeat_gaps(occurrences_df: DataFrame, bounds: GroupBounds) -> DataFrame:
    return with_previous_row(
        occurrences_df, "comment_key", ["micros", "line_id"], bounds
    ).withColumns(
        {
            "previous_line_id": F.col("previous.line_id"),
            "gap_micros": F.col("micros") - F.col("previous.micros"),
        }
    )


def start_repeat_alerts(
    feed: DataFrame,
    folder: str,
    within_seconds: int = 10,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Write each line whose comment id last occurred at most `within_seconds` earlier to `repeat_alerts`.

    Lines may arrive out of order. Every occurrence of an id is stored. Each trigger reads the occurrences
    around its own time range and restates the alerts that its lines could affect.
    """
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "repeat_alerts", within_seconds=within_seconds)
    alerts_table = repeat_alerts(spark, folder)
    schema = "batch_id BIGINT, comment_key STRING, micros BIGINT, line_id BIGINT"
    occurrences_table = RestatedTable(spark, folder, "sightings", schema)

    def process_trigger(lines_df: DataFrame, trigger: int) -> None:
        with cached(lines_df), concurrently(spark) as submit:
            revision, n_lines = compute_trigger_revision(lines_df, trigger)
            if revision:
                existing_df, bounds = occurrences_table.reopen(
                    revision.widened(within_seconds, within_seconds), n_lines
                )
                occurrences_df = lines_df.unionByName(existing_df)
                submit(occurrences_table.restate, occurrences_df, revision)
                duplicates_df = _with_repeat_gaps(occurrences_df, bounds).filter(
                    F.col("gap_micros") <= within_seconds * 1_000_000
                )
                alerts_table.restate(
                    duplicates_df, revision.widened(after=within_seconds)
                )

    keyed_df = COMMENT_ID.accepted(feed).filter(F.col("comment_key") != NULL_KEY)
    arrival_micros = epoch_micros(F.col("received_at")).alias("micros")
    return start_job(
        keyed_df.select("batch_id", "comment_key", arrival_micros, "line_id"),
        folder,
        process_trigger,
        interval,
    )


def stream_repeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that repeat a comment id within ten seconds. Per-second counts miss duplicates across batches."""
    return (
        repeat_alerts(
            spark,
            run_available_now(
                start_repeat_alerts, read_recorded_feed_stream(spark, data_dir)
            ),
        )
        .read()
        .drop("batch_id")
    )
