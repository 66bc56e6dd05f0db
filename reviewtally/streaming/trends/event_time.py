"""Daily counts by event time (when a review was written), with late arrivals tracked separately."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally import schemas
from reviewtally.actions import cached, concurrently
from reviewtally.folders import Steps
from reviewtally.functions.clock import DAY, review_day
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ordering import with_preceding_max
from reviewtally.operators.tallies import parse_timestamped_lines
from reviewtally.sinks.tables import TriggerLog
from reviewtally.sources.streams import read_recorded_feed_stream
from reviewtally.streaming.restating import RestatedTable, compute_trigger_revision
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)
from reviewtally.streaming.state import RunningTable


def _sum_counts_by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("review_day").agg(
        *(F.sum(name).alias(name) for name in ("n_on_time", "n_late"))
    )


def daily_counts(spark: SparkSession, folder: str) -> RunningTable:
    """Return the table of on-time and late line counts per event date."""
    schema = "review_day DATE, n_on_time BIGINT, n_late BIGINT"
    return RunningTable(spark, folder, "daily_counts", schema, _sum_counts_by_day)


def late_lines(spark: SparkSession, folder: str) -> TriggerLog:
    """Return the log of late lines for reprocessing. Lines reclassified by a later trigger have an ID but no text."""
    return TriggerLog(
        spark, folder, "late_lines", f"{schemas.FEED_SCHEMA}, time_stamp INT"
    )


def start_event_time_counts(
    feed: DataFrame,
    folder: str,
    allowed_lateness: int = DAY,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Incrementally update `daily_counts` and copy late lines to `late_lines`.

    A line is late if its event time is more than `allowed_lateness` seconds behind the maximum event time of all
    earlier arrival seconds. Spark's watermark is unsuitable here: it advances per trigger rather than per second,
    and drops late data. Reviews timestamped after their own arrival are ignored, since a single one could
    mark everything else as late.

    Lines may arrive out of order. Each is stored with its `horizon`, the maximum event time of all earlier seconds,
    and is re-evaluated when a later trigger adds lines to those seconds.
    """
    spark = feed.sparkSession
    claim_output_folder(
        spark, folder, "event_time_counts", allowed_lateness=allowed_lateness
    )
    counts_table = daily_counts(spark, folder)
    late_lines_log = late_lines(spark, folder)
    schema = "batch_id BIGINT, line_id BIGINT, received_at TIMESTAMP_NTZ, time_stamp INT, horizon INT"
    timestamps_table = RestatedTable(spark, folder, "stamps", schema)

    def is_late(horizon_column: str) -> Column:
        return F.coalesce(
            F.col(horizon_column).cast("long") - F.col("time_stamp") > allowed_lateness,
            F.lit(False),
        )

    is_newly_late = is_late("horizon") & ~is_late("old_horizon")
    n_late = is_newly_late.cast("long")
    delta_columns = {
        "review_day": review_day(),
        "n_on_time": F.col("is_new").cast("long") - n_late,
        "n_late": n_late,
    }
    new_line_defaults = {"old_horizon": F.lit(None).cast("int"), "is_new": F.lit(True)}

    def process_batch(lines: DataFrame, trigger: int) -> None:
        # Reread the input to find late lines, to avoid caching all the raw text.
        with Steps(spark) as steps, cached(
            lines.drop("raw_line")
        ) as events, concurrently(spark) as submit:
            revision, _ = compute_trigger_revision(events, trigger)
            if revision:
                existing_rows, revision = timestamps_table.reopen_onwards(revision)
                existing_rows = existing_rows.withColumnRenamed(
                    "horizon", "old_horizon"
                ).withColumn("is_new", F.lit(False))
                events, lines = events.unionByName(existing_rows), lines.unionByName(
                    existing_rows, allowMissingColumns=True
                )
            max_event_times = events.groupBy("batch_id").agg(
                F.max(F.greatest("time_stamp", "old_horizon")).alias("newest")
            )
            horizon_lookup = Lookup(
                with_preceding_max(max_event_times, horizon="newest"),
                ["batch_id"],
                steps.save,
            )
            if revision:
                submit(
                    timestamps_table.restate, horizon_lookup.join_to(events), revision
                )
            submit(
                late_lines_log.write,
                horizon_lookup.join_to(lines).filter(is_newly_late),
                trigger,
            )
            counts_table.add(
                horizon_lookup.join_to(events).withColumns(delta_columns), trigger
            )

    return start_job(
        parse_timestamped_lines(feed)
        .filter("time_stamp <= batch_id")
        .withColumns(new_line_defaults),
        folder,
        process_batch,
        interval,
    )


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's reviews per event date, split into on-time and more than a day late."""
    return daily_counts(
        spark,
        run_available_now(
            start_event_time_counts, read_recorded_feed_stream(spark, data_dir)
        ),
    ).read()
