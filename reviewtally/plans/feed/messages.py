"""Format the per-second messages sent to brand leaderboard viewers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.functions.clock import arrival_batch_id
from reviewtally.functions.text import LINE_END, rank_line
from reviewtally.operators.ranking import count_by
from reviewtally.operators.tallies import BRAND
from reviewtally.sources.tables import feed_lines


def build_brand_messages(lines: DataFrame) -> DataFrame:
    """Build one message per second from the first arrival to the last. Empty batches get only the end marker."""
    min_batch_id, max_batch_id = lines.agg(
        F.min(arrival_batch_id()), F.max(arrival_batch_id())
    ).first()
    batch_ids = (
        lines.sparkSession.range(0)
        if min_batch_id is None
        else lines.sparkSession.range(min_batch_id, max_batch_id + 1)
    )
    # The collected list is bounded: a batch has at most one row per built-in brand.
    entries = F.collect_list(
        F.struct(-F.col("n"), "brand", rank_line("brand", LINE_END).alias("line"))
    )
    counts = count_by(BRAND.accepted(lines), "batch_id", "brand")
    rankings = counts.groupBy("batch_id").agg(
        F.array_sort(entries)["line"].alias("lines")
    )
    message = F.concat_ws("", "lines", F.lit(LINE_END)).alias("message")
    return (
        batch_ids.toDF("batch_id")
        .join(rankings, "batch_id", "left")
        .select("batch_id", message)
    )


def format_batch_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each second's brand ranking as the exact message sent to a viewer."""
    return build_brand_messages(feed_lines(spark, data_dir))
