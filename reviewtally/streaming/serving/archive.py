"""Archive the raw feed without modifying its lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally import schemas
from reviewtally.functions.clock import arrival_batch_id
from reviewtally.sinks.tables import Table
from reviewtally.sources.streams import read_recorded_feed_stream
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    launch,
)

# Maximum write tasks and files per batch in one trigger. The batch's input partition count also caps them.
_WRITERS_PER_BATCH = 256


def archive(spark: SparkSession, folder: str) -> Table:
    """Return the table of raw lines, partitioned by batch. Its path can be read as a recorded feed."""
    return Table(spark, folder, "archive", f"{schemas.FEED_SCHEMA}, batch_id BIGINT")


def start_archive(
    feed: DataFrame,
    folder: str,
    batch_seconds: int = 1,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Append every line to the `archive` exactly once, including malformed and empty lines."""
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "archive", batch_seconds=batch_seconds)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_keys = {
        "batch_id": arrival_batch_id(batch_seconds),
        "salt": F.spark_partition_id() % _WRITERS_PER_BATCH,
    }
    partitioned_feed = (
        feed.withColumns(partition_keys)
        .repartition(n_partitions, *partition_keys)
        .drop("salt")
    )
    writer = partitioned_feed.writeStream.format("parquet").partitionBy("batch_id")
    return launch(writer.option("path", archive(spark, folder).path), folder, interval)


def compute_archive_volume(archived_lines: DataFrame) -> DataFrame:
    """Count lines, distinct lines and bytes per batch. Lines are compared by SHA-256 hash to avoid shuffling text."""
    size = F.octet_length("raw_line").cast("long")
    hashed_lines = archived_lines.select(
        "batch_id", size.alias("size"), F.sha2("raw_line", 256).alias("digest")
    )
    return hashed_lines.groupBy("batch_id").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("digest").alias("n_distinct_lines"),
        F.sum("size").alias("n_bytes"),
        F.max("size").alias("max_bytes"),
    )


def stream_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed by second so that any job can be replayed, and return the archive's volume metrics."""
    return compute_archive_volume(
        archive(
            spark,
            run_available_now(
                start_archive, read_recorded_feed_stream(spark, data_dir)
            ),
        ).read()
    )
