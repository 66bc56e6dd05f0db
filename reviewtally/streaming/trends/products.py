"""Streaming jobs for trending products: sliding-window top-k, time-decayed scores and heavy hitters.

All three are more stable than a per-second ranking.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.actions import cached, concurrently
from reviewtally.operators.ranking import sum_counts, count_by, top_k
from reviewtally.operators.tallies import parse_titled_lines
from reviewtally.sinks.tables import Table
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

HALF_LIFE_SECONDS = 10

# Weights double this many times within a time block, which still fits in a double without overflow.
_HALF_LIVES_PER_BLOCK = 500

# A sketch with M counters has an error of at most 3.5/M of all lines, so this caps it at 7% of the threshold.
_COUNTERS_PER_HEAVY_TITLE = 50


def window_leaders(spark: SparkSession, folder: str) -> RestatedTable:
    """Return the table of top-ranked titles per window."""
    schema = "window_start BIGINT, window_end BIGINT, pos BIGINT, reference_name STRING, n BIGINT"
    return RestatedTable(spark, folder, "window_leaders", schema, by="window_start")


def sliding_top(
    counts_df: DataFrame, k: int, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Return the top `k` titles of each non-empty sliding window, given counts per second and title."""
    window = F.window(
        F.timestamp_seconds("batch_id"),
        f"{window_seconds} seconds",
        f"{slide_seconds} seconds",
    )
    bounds = {
        "window_start": F.unix_seconds("window.start"),
        "window_end": F.unix_seconds("window.end"),
    }
    return top_k(
        sum_counts(counts_df, window, "reference_name").withColumns(bounds),
        "reference_name",
        k,
        ["window_start"],
    )


def start_sliding_top(
    feed: DataFrame,
    folder: str,
    k: int = 3,
    window_seconds: int = 10,
    slide_seconds: int = 2,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Start a query that maintains `window_leaders` over sliding windows of arrival time.

    Per-second counts are persisted, and each micro-batch re-ranks the windows it affects, regardless of their age.
    """
    spark = feed.sparkSession
    claim_output_folder(
        spark,
        folder,
        "sliding_top",
        k=k,
        window_seconds=window_seconds,
        slide_seconds=slide_seconds,
    )
    top_k_table = window_leaders(spark, folder)
    overlap = window_seconds - 1
    counts_table = RestatedTable(
        spark,
        folder,
        "second_counts",
        "batch_id BIGINT, reference_name STRING, n BIGINT",
    )

    def process_batch(batch_df: DataFrame, trigger_id: int) -> None:
        with cached(
            count_by(batch_df, "batch_id", "reference_name")
        ) as new_counts_df, concurrently(spark) as submit:
            revision, _ = compute_trigger_revision(new_counts_df, trigger_id)
            if revision:
                counts_df = new_counts_df.union(
                    counts_table.before(revision.widened(overlap, overlap))
                )
                submit(
                    counts_table.restate,
                    sum_counts(counts_df, "batch_id", "reference_name"),
                    revision,
                )
                top_k_table.restate(
                    sliding_top(counts_df, k, window_seconds, slide_seconds),
                    revision.widened(overlap),
                )

    return start_job(
        parse_titled_lines(feed).select("batch_id", "reference_name"),
        folder,
        process_batch,
        interval,
    )


def stream_sliding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most reviewed products per ten-second window, sliding every two seconds."""
    return window_leaders(
        spark,
        run_available_now(
            start_sliding_top, read_recorded_feed_stream(spark, data_dir)
        ),
    ).read()


def _decayed_heat_at(batch_id: Column, half_life_seconds: float) -> Column:
    return F.col("heat") * F.pow(
        0.5, (batch_id - F.col("batch_id")) / half_life_seconds
    )


def _get_heat_table(
    spark: SparkSession, folder: str, half_life_seconds: float
) -> RunningTable:
    """Return the state table of scores as of each title's latest batch, so inactive titles never need rewriting."""

    def merge_scores(scores_df: DataFrame) -> DataFrame:
        with_latest_df = scores_df.withColumn(
            "_latest", F.max("batch_id").over(Window.partitionBy("reference_name"))
        )
        return with_latest_df.groupBy("reference_name").agg(
            F.max("batch_id").alias("batch_id"),
            F.sum("n").alias("n"),
            F.sum(_decayed_heat_at(F.col("_latest"), half_life_seconds)).alias("heat"),
        )

    schema = "reference_name STRING, batch_id BIGINT, n BIGINT, heat DOUBLE"
    return RunningTable(spark, folder, "heat", schema, merge_scores)


def start_decayed_scores(
    feed: DataFrame,
    folder: str,
    half_life_seconds: float = HALF_LIFE_SECONDS,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Start a query that maintains an exponentially decayed score per title. Read the scores with `current_heat`."""
    spark = feed.sparkSession
    claim_output_folder(
        spark, folder, "decayed_scores", half_life_seconds=float(half_life_seconds)
    )
    table = _get_heat_table(spark, folder, half_life_seconds)
    block_seconds = math.ceil(_HALF_LIVES_PER_BLOCK * half_life_seconds)

    def process_batch(batch_df: DataFrame, trigger_id: int) -> None:
        # Pre-aggregate by time block so that even a hot key is reduced to a few rows.
        block_start = F.floor(F.col("batch_id") / block_seconds) * block_seconds
        grouped = batch_df.withColumn("heat", F.lit(1.0)).groupBy(
            "reference_name", block_start.alias("start")
        )
        block_score = F.sum(_decayed_heat_at(block_start, half_life_seconds)).alias(
            "heat"
        )
        block_totals_df = grouped.agg(
            F.max("batch_id").alias("batch_id"), F.count("*").alias("n"), block_score
        )
        decayed_score = F.col("heat") * F.pow(
            0.5, (F.col("batch_id") - F.col("start")) / half_life_seconds
        )
        table.add(block_totals_df.withColumn("heat", decayed_score), trigger_id)

    return start_job(
        parse_titled_lines(feed).select("reference_name", "batch_id"),
        folder,
        process_batch,
        interval,
    )


def current_heat(
    spark: SparkSession, folder: str, half_life_seconds: float = HALF_LIFE_SECONDS
) -> DataFrame:
    """Return each title's decayed score as of the latest batch. The half-life must match the streaming job's."""
    scores_df = _get_heat_table(spark, folder, half_life_seconds).read()
    latest_batch_id = F.lit(scores_df.agg(F.max("batch_id")).first()[0]).cast("long")
    decayed_score = _decayed_heat_at(latest_batch_id, half_life_seconds)
    return scores_df.select(
        "reference_name",
        latest_batch_id.alias("as_of_batch_id"),
        "n",
        decayed_score.alias("heat"),
    )


def stream_decayed_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a popularity score per product, decaying each review's weight with a ten-second half-life."""
    return current_heat(
        spark,
        run_available_now(
            start_decayed_scores, read_recorded_feed_stream(spark, data_dir)
        ),
    )


def heavy_products(spark: SparkSession, folder: str) -> Table:
    """Return the table of heavy-hitter titles across all lines so far, with their approximate counts."""
    return Table(
        spark,
        folder,
        "heavy_products",
        "reference_name STRING, approx_n BIGINT, n_total BIGINT",
    )


def start_heavy_products(
    feed: DataFrame,
    folder: str,
    share: float = 0.005,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Start a query that maintains `heavy_products`, the titles with at least `share` of all lines so far.

    The only state is a fixed-size frequent-items sketch. It never underestimates, so there are no
    false negatives.
    """
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "heavy_products")
    table = heavy_products(spark, folder)
    max_heavy_hitters = math.ceil(1 / share)
    # Request twice the maximum number of heavy hitters to allow for overestimated counts.
    n_candidates = F.lit(2 * max_heavy_hitters)
    n_counters = F.lit(_COUNTERS_PER_HEAVY_TITLE * max_heavy_hitters)
    frequent_items = F.call_function(
        "approx_top_k", F.col("reference_name"), n_candidates, n_counters
    )
    summary_df = parse_titled_lines(feed).agg(
        frequent_items.alias("frequent"), F.count("*").alias("n_total")
    )

    def process_batch(batch_df: DataFrame, _trigger_id: int) -> None:
        titles_df = batch_df.select(
            F.inline("frequent").alias("reference_name", "approx_n"), "n_total"
        )
        table.overwrite(titles_df.filter(F.col("approx_n") / F.col("n_total") >= share))

    return start_job(summary_df, folder, process_batch, interval, "complete")


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products make up at least 0.5% of the feed, using memory independent of title cardinality."""
    return heavy_products(
        spark,
        run_available_now(
            start_heavy_products, read_recorded_feed_stream(spark, data_dir)
        ),
    ).read()
