"""Product ranking history, with compaction of older per-second rankings into per-minute rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally import folders
from reviewtally.functions.clock import MINUTE, to_batch_id
from reviewtally.operators.ranking import sum_counts, count_by, rank
from reviewtally.operators.tallies import PRODUCT
from reviewtally.sinks.tables import PartitionedTable, Table
from reviewtally.sources.tables import feed_lines


class RankingHistory(PartitionedTable):
    """Product rankings partitioned by minute. Each partition holds per-second rankings or one compacted ranking."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._schema = "period_start BIGINT, width_seconds INT, pos BIGINT, reference_name STRING, n BIGINT, minute INT"
        super().__init__(spark, base_dir, "ranking_history", self._schema, by="minute")
        self._progress = f"{base_dir}/progress"

    def publish(self, lines: DataFrame) -> None:
        """Write per-second rankings for `lines`, which must cover whole minutes of the feed."""
        counts = count_by(
            PRODUCT.accepted(lines),
            F.col("batch_id").alias("period_start"),
            PRODUCT.key,
        )
        self.replace(_rank_products_by_period(counts, width_seconds=1))

    def compact(self) -> None:
        """Roll up per-second rankings into one per minute, except the latest minute, without rereading the feed.

        The new rankings are staged before any partition is overwritten, so a retry completes a failed compaction.
        """
        compaction_id = len(folders.list_dir(self.spark, f"{self._progress}/compacted"))
        staging_table = Table(
            self.spark,
            self._own.create(f"{self._progress}/staged/{compaction_id}"),
            "rankings",
            self._schema,
        )
        latest_minute = max(map(int, self.partitions()), default=0)
        per_second_rankings = self.read().filter(
            (F.col("minute") < latest_minute) & (F.col("width_seconds") == 1)
        )
        counts = sum_counts(
            per_second_rankings,
            (F.col("minute").cast("long") * MINUTE).alias("period_start"),
            PRODUCT.key,
        )
        staging_table.write_once(_rank_products_by_period(counts, MINUTE))
        self.replace(staging_table.read())
        folders.touch(self.spark, f"{self._progress}/compacted/{compaction_id}")
        self._own.keep_only()


def _rank_products_by_period(counts: DataFrame, width_seconds: int) -> DataFrame:
    period_cols = {
        "width_seconds": F.lit(width_seconds),
        "minute": to_batch_id(F.col("period_start"), MINUTE).cast("int"),
    }
    return rank(
        folders.checkpointed(counts), PRODUCT.key, within=["period_start"]
    ).withColumns(period_cols)


def compact_ranking_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-second product rankings, then compact every minute except the latest."""
    history = RankingHistory(spark, folders.new_work_dir(spark, "ranking_history"))
    history.publish(feed_lines(spark, data_dir))
    history.compact()
    return history.read().drop("minute")
