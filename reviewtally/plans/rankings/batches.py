"""Batch versions of the live leaderboard counts and rankings, over historical reviews bucketed by review time."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtally.folders import new_work_dir
from reviewtally.functions.brands import BRANDS
from reviewtally.functions.clock import DAY, HOUR, MINUTE, to_batch_id
from reviewtally.functions.text import as_key, rank_line
from reviewtally.operators.branding import with_brand
from reviewtally.operators.history import assign_review_batches, filter_titled_reviews
from reviewtally.operators.ordering import GroupBounds, first_k_per_group
from reviewtally.operators.ranking import count_by, rank, top_k
from reviewtally.operators.tallies import BRAND, COMMENT_ID, PRODUCT
from reviewtally.sinks.displays import print_batch_previews
from reviewtally.sinks.tables import PartitionedTable, save
from reviewtally.sources.tables import stored_reviews


def product_counts(reviews: DataFrame, batch_seconds: int = DAY) -> DataFrame:
    """Count reviews per batch and exact title. Null titles form their own group."""
    return count_by(
        assign_review_batches(reviews, batch_seconds), "batch_id", "reference_name"
    )


def count_brands_per_batch(reviews: DataFrame, batch_seconds: int = DAY) -> DataFrame:
    """Count reviews per batch and built-in brand, excluding reviews without a title."""
    return count_by(
        with_brand(
            assign_review_batches(filter_titled_reviews(reviews), batch_seconds)
        ),
        "batch_id",
        "brand",
    )


def count_comments_per_batch(reviews: DataFrame, batch_seconds: int = DAY) -> DataFrame:
    """Count reviews per batch and comment id, returning the id as a string key."""
    comment_key = as_key(F.col("comment_id")).alias("comment_key")
    return count_by(
        assign_review_batches(reviews, batch_seconds), "batch_id", "comment_id"
    ).select("batch_id", comment_key, "n")


def backfill_ranking(
    counts: DataFrame, key: str, output_dir: str, bounds: GroupBounds | None = None
) -> DataFrame:
    """Rank the batches in `counts`, overwrite only their partitions, and return the full ranking table."""
    schema = f"batch_id BIGINT, pos BIGINT, {key} STRING, n BIGINT"
    table = PartitionedTable(
        counts.sparkSession, output_dir, f"ranking_by_{key}", schema
    )
    table.replace(rank(counts, key, bounds=bounds))
    return table.read()


def compute_batch_volumes(
    reviews: DataFrame, widths: Sequence[int] = (1, MINUTE, HOUR, DAY)
) -> DataFrame:
    """Count reviews and distinct titles per non-empty batch, for each batch width.

    A title is counted when it has no previous review in the same batch. One lag computation serves
    all widths, whereas a distinct count would shuffle the titles once per width.
    """
    width = F.col("width_seconds")
    batch_id = F.col("batch_id")
    event_time = F.col("time_stamp")
    # No batch crosses an LCM-sized time bucket, and each window partition has at most one row per second.
    title_window = Window.partitionBy(
        "reference_name", to_batch_id(event_time, math.lcm(*widths))
    ).orderBy(event_time)
    is_first_in_batch = F.col("reference_name").isNotNull() & ~batch_id.eqNullSafe(
        to_batch_id(F.col("previous"), width)
    )
    volumes = (
        count_by(reviews.filter(event_time.isNotNull()), "reference_name", event_time)
        .withColumn("previous", F.lag(event_time).over(title_window))
        .withColumn("width_seconds", F.explode(F.lit(list(widths))))
        .withColumn("batch_id", to_batch_id(event_time, width))
        .groupBy(width, batch_id)
        .agg(
            F.sum("n").alias("n_reviews"),
            F.count_if(is_first_in_batch).alias("n_titles"),
        )
    )
    boundary_cols = [
        (batch_id * width).alias("batch_start"),
        ((batch_id + 1) * width).alias("batch_end"),
    ]
    return volumes.select(width, batch_id, *boundary_cols, "n_reviews", "n_titles")


def preview_batch_counts(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the first `k` counts of each batch in key order, with the batch's total key count as `n_keys`."""
    preview = first_k_per_group(counts, [key], ["batch_id"], k).select(
        "batch_id", "pos", key, "n"
    )
    # Count on `n` instead of rows so both join branches share the same aggregation, which then runs once.
    return preview.join(
        counts.groupBy("batch_id").agg(F.count_if(F.col("n") > 0).alias("n_keys")),
        "batch_id",
    )


def count_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per day and product title."""
    return product_counts(stored_reviews(spark, data_dir))


def count_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per day and brand."""
    return count_brands_per_batch(stored_reviews(spark, data_dir))


def count_by_comment_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records per day and comment id."""
    return count_comments_per_batch(stored_reviews(spark, data_dir))


def rank_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full daily product rankings to a table partitioned by batch."""
    counts = product_counts(stored_reviews(spark, data_dir))
    return backfill_ranking(counts, "reference_name", new_work_dir(spark, "rankings"))


def rank_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full daily brand rankings to a table partitioned by batch."""
    counts = count_brands_per_batch(stored_reviews(spark, data_dir))
    return backfill_ranking(
        counts, "brand", new_work_dir(spark, "rankings"), GroupBounds(len(BRANDS))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most reviewed products per hour."""
    counts = product_counts(stored_reviews(spark, data_dir), HOUR)
    return top_k(counts, "reference_name", PRODUCT.preview_rows).select(
        "batch_id", "pos", "reference_name", "n"
    )


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine most reviewed brands per hour, with their formatted console lines."""
    top_ranked = top_k(
        count_brands_per_batch(stored_reviews(spark, data_dir), HOUR),
        "brand",
        BRAND.preview_rows,
    )
    return top_ranked.select(
        "batch_id", "pos", "brand", "n", rank_line("brand").alias("rank_line")
    )


def first_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten comment-id counts per day. Rows are limited in key order, not ranked by count."""
    return preview_batch_counts(
        count_comments_per_batch(stored_reviews(spark, data_dir)),
        "comment_key",
        COMMENT_ID.preview_rows,
    )


def format_rank_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the full daily product rankings as the `(title,n)` lines sent to a viewer."""
    ranking = rank(product_counts(stored_reviews(spark, data_dir)), "reference_name")
    return ranking.select(
        "batch_id", "pos", rank_line("reference_name").alias("rank_line")
    )


def sink_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each day's top three products in the streaming job's format, and return the printed rows."""
    top_ranked = top_k(
        product_counts(stored_reviews(spark, data_dir)),
        "reference_name",
        PRODUCT.preview_rows,
    )
    preview = save(
        top_ranked.select("batch_id", "pos", "reference_name", "n"),
        new_work_dir(spark, "preview"),
        "shown",
    )
    print_batch_previews(preview, "reference_name", PRODUCT.preview_rows)
    return preview


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical volume per second, minute, hour and day to help choose a batch width."""
    return compute_batch_volumes(stored_reviews(spark, data_dir))
