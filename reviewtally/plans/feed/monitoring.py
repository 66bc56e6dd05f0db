"""Feed health metrics and reconciliation against stored reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.folders import checkpointed
from reviewtally.functions.clock import arrival_batch_id
from reviewtally.operators.documents import parse_lines
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ordering import with_preceding_max
from reviewtally.operators.ranking import count_by
from reviewtally.operators.tallies import parse_review_lines, with_time_stamp
from reviewtally.sources.tables import feed_lines, stored_reviews


def compute_feed_health_by_second(lines: DataFrame) -> DataFrame:
    """Compute volume, malformed lines, preceding idle time and out-of-order reviews for each non-empty second.

    An event time later than the line's arrival time is invalid and treated as null.
    """
    batch_id = F.col("batch_id")
    event_time = F.col("stamp")
    parsed = with_time_stamp(parse_lines(lines, ["time_stamp"])).withColumn(
        "batch_id", arrival_batch_id()
    )
    valid_event_time = F.when(
        F.col("time_stamp") <= batch_id, F.col("time_stamp")
    ).alias("stamp")
    counts = checkpointed(count_by(parsed, batch_id, "is_document", valid_event_time))
    max_event_times = counts.groupBy(batch_id).agg(F.max(event_time).alias("newest"))
    history_lookup = Lookup(
        with_preceding_max(
            max_event_times, previous_batch="batch_id", horizon="newest"
        ),
        ["batch_id"],
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        history_lookup.join_to(counts)
        .groupBy(batch_id)
        .agg(
            F.sum("n").alias("n_lines"),
            count_lines_where(~F.col("is_document")).alias("n_malformed"),
            F.coalesce(batch_id - F.max("previous_batch") - 1, F.lit(0)).alias(
                "idle_before"
            ),
            count_lines_where(event_time.isNotNull()).alias("n_stamped"),
            F.min(event_time).alias("oldest_stamp"),
            F.max(event_time).alias("newest_stamp"),
            count_lines_where(event_time < F.col("horizon")).alias("n_out_of_order"),
        )
    )


def reconcile(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the send count and reconciliation status of every document id in the feed or the store."""
    # Wrap the title in a struct to make comparisons null-safe. All sent titles match the stored title
    # if and only if both the min and the max do.
    title = F.struct("reference_name")
    feed_summary = (
        parse_review_lines(lines)
        .filter(F.col("object_id").isNotNull())
        .groupBy("object_id")
        .agg(
            F.count("*").alias("n_sent"),
            F.min(title).alias("smallest"),
            F.max(title).alias("largest"),
        )
    )
    stored_title = F.col("stored")
    n_sent = F.coalesce("n_sent", F.lit(0))
    status = (
        F.when(n_sent == 0, "not_sent")
        .when(stored_title.isNull(), "not_stored")
        .when(
            (F.col("smallest") != stored_title) | (F.col("largest") != stored_title),
            "title_differs",
        )
        .when(n_sent > 1, "sent_repeatedly")
        .otherwise("ok")
    )
    joined = reviews.select("object_id", title.alias("stored")).join(
        feed_summary, "object_id", "full"
    )
    return joined.select("object_id", n_sent.alias("n_sent"), status.alias("finding"))


def feed_batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-second feed volume, idle time, malformed lines and out-of-order reviews."""
    return compute_feed_health_by_second(feed_lines(spark, data_dir))


def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a replayed feed with stored reviews to flag missing, duplicated, modified or unexpected documents."""
    return reconcile(feed_lines(spark, data_dir), stored_reviews(spark, data_dir))
