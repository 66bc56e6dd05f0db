"""Maintain the current title and timestamp of every review by upserting the feed into the stored reviews.

The initial snapshot may be much larger than a trigger's data, so it is never rewritten. The latest document
per ID is stored separately and merged on read. To compact the two, initialize a new store from the
current rows of the old one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.actions import cached, concurrently
from reviewtally.operators.tallies import MALFORMED, parse_review_lines
from reviewtally.sinks.tables import Table, quarantine
from reviewtally.sources.streams import read_recorded_feed_stream
from reviewtally.sources.tables import stored_reviews
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)
from reviewtally.streaming.state import RunningTable

NO_OBJECT_ID = "no_object_id"

_REVIEW_SCHEMA = "object_id STRING, reference_name STRING, time_stamp INT"


def _get_initial_snapshot_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, folder, "start", _REVIEW_SCHEMA)


def _get_latest_per_id(documents: DataFrame) -> DataFrame:
    latest = F.max(F.struct("received_at", "line_id", "reference_name", "time_stamp"))
    return (
        documents.groupBy("object_id")
        .agg(latest.alias("latest"))
        .select("object_id", "latest.*")
    )


def _get_latest_documents_table(spark: SparkSession, folder: str) -> RunningTable:
    schema = f"{_REVIEW_SCHEMA}, received_at TIMESTAMP_NTZ, line_id BIGINT"
    return RunningTable(spark, folder, "latest_documents", schema, _get_latest_per_id)


def parse_and_validate_reviews(feed: DataFrame) -> DataFrame:
    """Parse each line into a review. Only invalid lines get a rejection `reason` and retain their raw text."""
    reason = F.when(~F.col("is_document"), MALFORMED).when(
        F.col("object_id").isNull(), NO_OBJECT_ID
    )
    validated_lines = parse_review_lines(feed).withColumn("reason", reason)
    return validated_lines.withColumn(
        "raw_line", F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    )


def start_review_store(
    feed: DataFrame,
    folder: str,
    history: DataFrame,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Upsert the feed's documents into a store, keeping the last received per ID regardless of processing order.

    The first run writes the reviews in `history` as the initial snapshot.
    """
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "review_store")
    _get_initial_snapshot_table(spark, folder).write_once(history)
    latest_table = _get_latest_documents_table(spark, folder)
    quarantine_table = quarantine(spark, folder)
    is_invalid = F.col("reason").isNotNull()

    def upsert_batch(lines: DataFrame, trigger: int) -> None:
        with cached(lines), concurrently(spark) as submit:
            submit(quarantine_table.write, lines.filter(is_invalid), trigger)
            latest_table.add(lines.filter(~is_invalid), trigger)

    return start_job(parse_and_validate_reviews(feed), folder, upsert_batch, interval)


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store's current rows, each with an `outcome` of inserted, updated or unchanged."""
    values = F.struct("reference_name", "time_stamp")
    snapshot = (
        _get_initial_snapshot_table(spark, folder)
        .read()
        .select("object_id", values.alias("stored"))
    )
    updates = (
        _get_latest_documents_table(spark, folder)
        .read()
        .select("object_id", values.alias("sent"))
    )
    stored = F.col("stored")
    current = F.col("current")
    outcome = (
        F.when(stored.isNull(), "inserted")
        .when(current == stored, "unchanged")
        .otherwise("updated")
    )
    merged = snapshot.join(updates, "object_id", "full").withColumn(
        "current", F.coalesce("sent", "stored")
    )
    return merged.select("object_id", "current.*", outcome.alias("outcome"))


def upsert_feed_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's titles and timestamps into the stored reviews, and return each review with its outcome."""
    folder = run_available_now(
        start_review_store,
        read_recorded_feed_stream(spark, data_dir),
        history=stored_reviews(spark, data_dir),
    )
    return read_store(spark, folder)
