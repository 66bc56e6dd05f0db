"""Deduplicate the feed, keeping the first line for each comment id or product title."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.functions.text import NULL_KEY
from reviewtally.operators.history import filter_titled_reviews
from reviewtally.operators.tallies import parse_comment_key_lines, parse_titled_lines
from reviewtally.sinks.tables import Table, TriggerLog
from reviewtally.sources.streams import read_file_stream, read_recorded_feed_stream
from reviewtally.sources.tables import stored_reviews
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)

_ARRIVAL_ORDER = ["received_at", "line_id"]


class FirstSeenLines(TriggerLog):
    """Log of the first line for each key, ordered by `received_at`, then `line_id`.

    Each key is emitted as new once, with its earliest line processed so far. If an earlier line arrives
    out of order, it is appended as a correction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        dedup_keys: Sequence[Column | str],
    ):
        metadata_schema = "received_at TIMESTAMP_NTZ, line_id BIGINT, batch_id BIGINT"
        super().__init__(
            spark, folder, name, f"{metadata_schema}, {schema}, is_new BOOLEAN"
        )
        self._identity = dedup_keys

    def announced(self) -> DataFrame:
        return self.read().filter("is_new").drop("is_new")

    def earliest(self) -> DataFrame:
        """Return the earliest line for each key, regardless of processing order."""
        lines_df = self.read().drop("is_new")
        return (
            lines_df.groupBy(*self._identity)
            .agg(F.min(F.struct("*")).alias("first"))
            .select("first.*")
        )


def track_first_arrivals(lines_df: DataFrame, key_col: str) -> DataFrame:
    """Return an update-mode stream of each key's earliest line so far, with `is_new` set for first-seen keys.

    `dropDuplicates` would keep an arbitrary line from the trigger and shuffle all lines for a key to one task.
    An aggregation selects the earliest line and partially aggregates before the shuffle.
    """
    line_struct = F.struct(
        *_ARRIVAL_ORDER,
        *(name for name in lines_df.columns if name not in (*_ARRIVAL_ORDER, key_col)),
        "_delivered",
    )
    state_df = (
        lines_df.withColumn("_delivered", F.current_timestamp())
        .groupBy(key_col)
        .agg(
            F.min(line_struct).alias("_first"),
            F.min("_delivered").alias("_since"),
            F.max("_delivered").alias("_now"),
        )
    )
    updates_df = state_df.filter("_first._delivered = _now")
    return updates_df.selectExpr(key_col, "_first.*", "_since = _now AS is_new").drop(
        "_delivered"
    )


def first_comments(spark: SparkSession, folder: str) -> FirstSeenLines:
    """Return the log of the first line per comment id. Lines without an id are never treated as duplicates."""
    dedup_keys = [
        "comment_key",
        F.when(F.col("comment_key") == NULL_KEY, F.col("line_id")),
    ]
    return FirstSeenLines(
        spark,
        folder,
        "first_comments",
        "comment_key STRING, reference_name STRING",
        dedup_keys,
    )


def start_first_comments(
    feed: DataFrame, folder: str, interval: TriggerInterval = EVERY_SECOND
) -> StreamingQuery:
    """Append the first line for each comment id, and every line without an id, to `first_comments`."""
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "first_comments")
    lines_df = parse_comment_key_lines(feed)
    has_id = F.col("comment_key") != NULL_KEY
    missing_id_df = lines_df.filter(~has_id).withColumn("is_new", F.lit(True))
    first_seen_df = track_first_arrivals(
        lines_df.filter(has_id), "comment_key"
    ).unionByName(missing_id_df)
    return start_job(
        first_seen_df, folder, first_comments(spark, folder).write, interval, "update"
    )


def passed_comments(spark: SparkSession, folder: str) -> DataFrame:
    return (
        first_comments(spark, folder)
        .earliest()
        .select("line_id", "batch_id", "comment_key", "reference_name")
    )


def stream_first_seen_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by comment id, regardless of how far apart the duplicates arrive."""
    return passed_comments(
        spark,
        run_available_now(
            start_first_comments, read_recorded_feed_stream(spark, data_dir)
        ),
    )


def new_products(spark: SparkSession, folder: str) -> FirstSeenLines:
    """Return the log of the first line for each title that is absent from the stored reviews."""
    return FirstSeenLines(
        spark, folder, "new_products", "reference_name STRING", ["reference_name"]
    )


def start_new_products(
    feed: DataFrame,
    folder: str,
    history: DataFrame,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Append each title that is absent from `history` to `new_products` once.

    A stream-static join would rescan all stored titles on every trigger. Instead, they seed the state in the
    first trigger as rows with a null arrival time, which sort before all other rows.
    """
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "new_products")
    schema = "reference_name STRING"
    known_titles_table = Table(spark, folder, "progress/known_titles", schema)
    known_titles_table.write_once(
        filter_titled_reviews(history).select("reference_name").distinct()
    )
    titles_df = parse_titled_lines(feed).unionByName(
        read_file_stream(spark, known_titles_table.path, schema),
        allowMissingColumns=True,
    )
    new_titles_df = track_first_arrivals(titles_df, "reference_name").filter(
        F.col("received_at").isNotNull()
    )
    return start_job(
        new_titles_df, folder, new_products(spark, folder).write, interval, "update"
    )


def product_debuts(spark: SparkSession, folder: str) -> DataFrame:
    first_seen_df = new_products(spark, folder).earliest()
    return first_seen_df.selectExpr(
        "reference_name", "line_id AS first_line_id", "batch_id AS first_batch_id"
    )


def stream_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear in the feed but not in the stored reviews, with their first line and batch ids."""
    feed = read_recorded_feed_stream(spark, data_dir)
    return product_debuts(
        spark,
        run_available_now(
            start_new_products, feed, history=stored_reviews(spark, data_dir)
        ),
    )
