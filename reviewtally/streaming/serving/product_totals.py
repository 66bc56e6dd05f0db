"""Maintain one row per product with its total count, peak second and last-seen second."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.actions import cached, concurrently
from reviewtally.operators.ranking import count_by, leader, outer_join_counts
from reviewtally.operators.tallies import parse_titled_lines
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


def _aggregate_product_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("reference_name").agg(
        F.sum("total_n").alias("total_n"),
        F.sum("n_batches").alias("n_batches"),
        F.max("last_batch_id").alias("last_batch_id"),
        F.max("peak_n").alias("peak_n"),
        leader("peak_batch_id", count="peak_n").alias("peak_batch_id"),
    )


def product_totals(spark: SparkSession, folder: str) -> RunningTable:
    """Return the serving table, which yields exactly one row per title when read."""
    schema = """
        reference_name STRING, total_n BIGINT, n_batches BIGINT, last_batch_id BIGINT,
        peak_n BIGINT, peak_batch_id BIGINT
    """
    return RunningTable(
        spark, folder, "product_totals", schema, _aggregate_product_totals
    )


def start_product_totals(
    feed: DataFrame, folder: str, interval: TriggerInterval = EVERY_SECOND
) -> StreamingQuery:
    """Incrementally update `product_totals`. Lines may arrive out of order.

    Per-second counts are also stored. When a second spans multiple triggers, they determine whether a
    product was already seen in that second and give its combined count for it.
    """
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "product_totals")
    totals_table = product_totals(spark, folder)
    counts_table = RestatedTable(
        spark,
        folder,
        "second_counts",
        "batch_id BIGINT, reference_name STRING, n BIGINT",
    )
    update_columns = {
        "total_n": F.col("n_added"),
        "n_batches": (F.col("n") == F.col("n_added")).cast("long"),
        "last_batch_id": F.col("batch_id"),
        "peak_n": F.col("n"),
        "peak_batch_id": F.col("batch_id"),
    }

    def upsert_batch(lines: DataFrame, trigger: int) -> None:
        with cached(
            count_by(lines, "batch_id", "reference_name")
        ) as new_counts, concurrently(spark) as submit:
            revision, _ = compute_trigger_revision(new_counts, trigger)
            counts = new_counts.withColumn("n_added", F.col("n"))
            if revision:
                counts = outer_join_counts(
                    ["batch_id", "reference_name"],
                    counts,
                    counts_table.before(revision),
                )
                submit(counts_table.restate, counts, revision)
            totals_table.add(
                counts.filter("n_added > 0").withColumns(update_columns), trigger
            )

    return start_job(
        parse_titled_lines(feed).select("batch_id", "reference_name"),
        folder,
        upsert_batch,
        interval,
    )


def stream_product_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the recorded feed and return the final product totals from the serving table."""
    return product_totals(
        spark,
        run_available_now(
            start_product_totals, read_recorded_feed_stream(spark, data_dir)
        ),
    ).read()
