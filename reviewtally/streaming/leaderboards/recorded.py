"""Leaderboard jobs that run over a recorded feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.folders import Steps, scratch_folder, new_work_dir
from reviewtally.functions.clock import epoch_micros
from reviewtally.operators.ranking import count_by
from reviewtally.operators.tallies import BRAND, COMMENT_ID, PRODUCT, CountSpec
from reviewtally.sinks.tables import Table, save
from reviewtally.sources.streams import open_feed, read_recorded_feed_stream
from reviewtally.sources.tables import feed_lines
from reviewtally.streaming.leaderboards.publishing import (
    QUARANTINE,
    Leaderboard,
    start_leaderboard,
)
from reviewtally.streaming.restating import RestatedTable, compute_trigger_revision
from reviewtally.streaming.runner import AVAILABLE_NOW, run_available_now


def _get_published_counts(
    spark: SparkSession, data_dir: str, tally: CountSpec
) -> DataFrame:
    folder = run_available_now(
        start_leaderboard,
        read_recorded_feed_stream(spark, data_dir),
        tally=tally,
        on_bad_line=QUARANTINE,
    )
    return Leaderboard(spark, folder, tally).counts()


def product_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exact product titles by review count for each second of the feed."""
    return _get_published_counts(spark, data_dir, PRODUCT)


def brand_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank laptop brands by review count for each second of the feed."""
    return _get_published_counts(spark, data_dir, BRAND)


def comment_id_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each comment id per second. A count above 1 indicates a duplicate review."""
    return _get_published_counts(spark, data_dir, COMMENT_ID)


def sink_ranking_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the product leaderboard table after an outage, using one batch job over the recorded lines."""
    leaderboard = Leaderboard(spark, new_work_dir(spark, "backfill"), PRODUCT)
    with Steps(spark) as steps:
        counts_df = steps.save(
            count_by(
                PRODUCT.accepted(feed_lines(spark, data_dir)), "batch_id", PRODUCT.key
            )
        )
        revision, n_counts = compute_trigger_revision(counts_df, trigger=0)
        if revision:
            leaderboard.add(counts_df, revision, n_counts)
    return leaderboard.counts()


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the brand ranking once and fan it out to two sinks: the full table and a top-three dashboard table."""
    folder = new_work_dir(spark, "fan_out")
    top_three_table = RestatedTable(
        spark, folder, "podium", "batch_id BIGINT, pos BIGINT, brand STRING, n BIGINT"
    )
    sinks = [
        lambda ranked_df, revision: top_three_table.restate(
            ranked_df.filter("pos <= 3 AND n IS NOT NULL"), revision
        )
    ]
    feed = read_recorded_feed_stream(spark, data_dir)
    query = start_leaderboard(
        feed, folder, BRAND, on_bad_line=QUARANTINE, sinks=sinks, interval=AVAILABLE_NOW
    )
    query.awaitTermination()
    full_df = (
        Leaderboard(spark, folder, BRAND)
        .counts()
        .select(F.lit("full").alias("sink"), *top_three_table.columns)
    )
    return full_df.unionByName(
        top_three_table.read().withColumn("sink", F.lit("podium"))
    )


def resume_leaderboard_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarts of the brand job and return a snapshot of its table after each of three runs.

    The first run processes the feed up to the midpoint of its time range, which may split a batch. The second
    run processes the rest, and the third has no new input.
    """
    folder = new_work_dir(spark, "restart")
    lines_df = feed_lines(spark, data_dir)
    arrival_micros = epoch_micros(F.col("received_at"))
    is_first_half = arrival_micros * 2 < F.lit(
        lines_df.agg(F.min(arrival_micros) + F.max(arrival_micros)).first()[0]
    )
    with scratch_folder(spark, "inbox") as input_dir:
        for run_no, input_df in enumerate(
            [lines_df.filter(is_first_half), lines_df.filter(~is_first_half), None], 1
        ):
            if input_df is not None:
                input_df.write.mode("append").parquet(input_dir)
            feed = open_feed(spark, input_dir)
            query = start_leaderboard(
                feed,
                folder,
                BRAND,
                on_bad_line=QUARANTINE,
                sinks=[],
                interval=AVAILABLE_NOW,
            )
            query.awaitTermination()
            save(
                Leaderboard(spark, folder, BRAND).counts(),
                folder,
                f"runs/run_no={run_no}",
            )
    return Table(
        spark, folder, "runs", "run_no INT, batch_id BIGINT, brand STRING, n BIGINT"
    ).read()
