"""An incrementally updated table of review counts per day and title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally import folders
from reviewtally.actions import cached
from reviewtally.operators.history import assign_review_days
from reviewtally.operators.ordering import repartition_groups
from reviewtally.operators.ranking import count_by, outer_join_counts
from reviewtally.sinks.tables import PartitionedTable
from reviewtally.sources.tables import stored_reviews

_KEY = ["review_day", "reference_name"]


class DailyProductCounts(PartitionedTable):
    """Review count `n` per day and title, partitioned by day. `n_before` is `n` before the partition's last merge."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "review_day DATE, reference_name STRING, n_before BIGINT, n BIGINT"
        super().__init__(
            spark, base_dir, "daily_product_counts", schema, by="review_day"
        )
        self._merged = f"{base_dir}/progress/merged"

    def build(self, reviews: DataFrame) -> None:
        """Fully recompute the partitions for the days present in `reviews`."""
        self._publish(
            count_by(assign_review_days(reviews), *_KEY).withColumn(
                "n_before", F.col("n")
            )
        )

    def merge(self, increment: DataFrame, increment_id: str) -> None:
        """Merge new reviews into the counts, reading and overwriting only the affected partitions.

        An `increment_id` that was already merged is skipped. A failed merge must be retried before the next one.
        """
        marker_path = f"{self._merged}/{increment_id}"
        if folders.exists(self.spark, marker_path):
            return
        with cached(
            count_by(assign_review_days(increment), *_KEY, name="n_added")
        ) as added_counts:
            affected_days = [
                row.review_day
                for row in added_counts.select("review_day").distinct().collect()
            ]
            prior_counts = self.rows_before(increment_id, affected_days).select(
                *_KEY, F.col("n").alias("n_before")
            )
            self._publish(
                outer_join_counts(_KEY, prior_counts, added_counts).withColumn(
                    "n", F.expr("n_before + n_added")
                )
            )
        folders.touch(self.spark, marker_path)

    def _publish(self, counts: DataFrame) -> None:
        self.replace(repartition_groups(counts, ["review_day"], ["reference_name"]))


def merge_daily_product_counts(
    spark: SparkSession, data_dir: str, crawled_since: str = "2024-06-24"
) -> DataFrame:
    """Build the daily counts from older reviews, then merge in those crawled on or after `crawled_since`."""
    reviews = stored_reviews(spark, data_dir)
    is_new = F.coalesce(
        F.col("crawled_at") >= F.lit(crawled_since).cast("timestamp_ntz"), F.lit(False)
    )
    table = DailyProductCounts(spark, folders.new_work_dir(spark, "daily_counts"))
    table.build(reviews.filter(~is_new))
    table.merge(reviews.filter(is_new), "latest_crawl")
    return table.read()
