"""Stream the brand leaderboard to a viewer: each second is emitted once, in order, followed by an end marker."""

import sys
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.actions import cached, concurrently
from reviewtally.folders import Steps
from reviewtally.functions.brands import BRANDS
from reviewtally.functions.clock import arrival_batch_id
from reviewtally.functions.text import LINE_END, rank_line
from reviewtally.operators.ordering import GroupBounds, with_row_number
from reviewtally.operators.ranking import (
    sum_counts,
    count_by,
    ranking_order,
    outer_join_counts,
)
from reviewtally.operators.tallies import BRAND, counts_with_rejects, extract_rejects
from reviewtally.sinks.displays import send_messages
from reviewtally.sinks.tables import TriggerLog, quarantine
from reviewtally.sources.streams import read_recorded_feed_stream
from reviewtally.sources.tables import feed_lines
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)
from reviewtally.streaming.state import TriggerState

SECOND_ALREADY_SENT = "second_already_sent"


def viewer_log(spark: SparkSession, folder: str) -> TriggerLog:
    """Return the log of sent messages, each recorded exactly once and numbered from 1."""
    return TriggerLog(
        spark,
        folder,
        "viewer_log",
        "message_no BIGINT, batch_id BIGINT, message STRING",
    )


def start_viewer_feed(
    feed: DataFrame,
    folder: str,
    viewer: TextIO | None = None,
    expected: DataFrame | None = None,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Append each complete second's messages to `viewer_log` and send them to `viewer`, such as a connection.

    Seconds with no counted lines still get an end marker, which clears the stale leaderboard. In a live feed, a
    second is complete once a line arrives for a later second; any of its lines that arrive after that are
    quarantined. Files of a recorded feed may arrive out of order, so `expected` provides `n_lines` per `batch_id`,
    and a second is complete only once all of its lines have arrived.

    Delivery to the viewer is at-least-once: the last trigger may be resent after a crash. The log is exactly-once.
    """
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "viewer_feed")
    message_log = viewer_log(spark, folder)
    quarantine_table = quarantine(spark, folder)
    # Rejected lines are counted under a null brand.
    pending_state = TriggerState(
        spark, folder, "unsent", "batch_id BIGINT, brand STRING, n BIGINT"
    )
    cursor_state = TriggerState(
        spark, folder, "cursor", "next_second BIGINT, n_sent BIGINT"
    )
    batch_id = F.col("batch_id")

    def process_batch(lines: DataFrame, trigger: int) -> None:
        next_second, n_sent = cursor_state.received(trigger).first() or (None, 0)
        is_late = F.coalesce(batch_id < F.lit(next_second), F.lit(False))
        validated_lines = lines.withColumn(
            "reason", F.coalesce("reason", F.when(is_late, SECOND_ALREADY_SENT))
        )
        with cached(
            counts_with_rejects(validated_lines, "brand")
        ) as new_counts, concurrently(spark) as submit:
            submit(quarantine_table.write, extract_rejects(new_counts), trigger)
            counts = sum_counts(
                new_counts.filter(~is_late)
                .drop("bad")
                .union(pending_state.received(trigger)),
                "batch_id",
                "brand",
            )
            seconds = _get_complete_seconds(counts, next_second, expected)
            if seconds:
                with cached(
                    _build_viewer_messages(counts, seconds, n_sent)
                ) as messages:
                    message_log.write(messages, trigger)
                    next_second, n_messages = seconds.stop, messages.count()
                    if viewer:
                        send_messages(messages, viewer, n_messages)
                counts, n_sent = (
                    counts.filter(batch_id >= next_second),
                    n_sent + n_messages,
                )
            submit(pending_state.pass_on, counts, trigger)
            cursor_columns = {
                "next_second": F.lit(next_second).cast("long"),
                "n_sent": F.lit(n_sent).cast("long"),
            }
            cursor_state.pass_on(
                spark.range(0, 1, numPartitions=1).withColumns(cursor_columns), trigger
            )

    return start_job(BRAND.check(feed), folder, process_batch, interval)


def _get_complete_seconds(
    counts: DataFrame, next_second: int | None, expected: DataFrame | None
) -> range:
    """Return the range from the next unsent second up to, but excluding, the first incomplete second."""
    first, end = counts.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is None:
        return range(0)
    if expected is not None:
        expected_unsent = (
            expected
            if next_second is None
            else expected.filter(F.col("batch_id") >= next_second)
        )
        incomplete_seconds = outer_join_counts(
            ["batch_id"], counts.drop("brand"), expected_unsent
        ).filter("n < n_lines")
        end = incomplete_seconds.agg(
            F.least(F.min("batch_id"), F.lit(end + 1))
        ).first()[0]
    return range(first if next_second is None else next_second, end)


def _build_viewer_messages(counts: DataFrame, seconds: range, n_sent: int) -> DataFrame:
    end_markers = counts.sparkSession.range(seconds.start, seconds.stop).selectExpr(
        "id", "NULL", "0L"
    )
    rows = counts.filter(
        F.col("brand").isNotNull() & (F.col("batch_id") < seconds.stop)
    ).union(end_markers)
    bounds = GroupBounds(len(seconds) * (len(BRANDS) + 1))
    message = F.when(F.col("n") > 0, rank_line("brand", LINE_END)).otherwise(LINE_END)
    numbered_rows = with_row_number(
        rows, ["batch_id", *ranking_order("brand")], bounds=bounds
    )
    return numbered_rows.select(
        (F.col("pos") + n_sent).alias("message_no"),
        "batch_id",
        message.alias("message"),
    )


def brand_viewer_feed_job(
    spark: SparkSession, data_dir: str, viewer: TextIO | None = None
) -> DataFrame:
    """Emit brand leaderboard messages for the recorded feed, including idle seconds, and return the viewer log."""
    with Steps(spark) as steps:
        expected = steps.save(
            count_by(
                feed_lines(spark, data_dir),
                arrival_batch_id().alias("batch_id"),
                name="n_lines",
            )
        )
        folder = run_available_now(
            start_viewer_feed,
            read_recorded_feed_stream(spark, data_dir),
            viewer=viewer,
            expected=expected,
        )
    return viewer_log(spark, folder).read()


def live_socket_leaderboard(
    spark: SparkSession, data_dir: str, viewer: TextIO | None = None
) -> DataFrame:
    """Send the recorded feed's rankings to `viewer` (stdout by default) and return traffic metrics per second.

    Use `start_viewer_feed` to send rankings from a TCP line feed, by wall-clock second.
    """
    sent_messages = brand_viewer_feed_job(spark, data_dir, viewer or sys.stdout)
    traffic_metrics = F.count("*").alias("n_messages"), F.sum(
        F.octet_length("message")
    ).alias("n_bytes")
    return sent_messages.groupBy("batch_id").agg(
        F.min_by("message", "message_no").alias("first_message"), *traffic_metrics
    )
