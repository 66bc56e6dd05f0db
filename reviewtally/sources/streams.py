"""Streaming sources. Every feed has the columns `line_id`, `received_at` and `raw_line`."""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally import folders, schemas
from reviewtally.functions.clock import from_epoch_millis
from reviewtally.functions.exports import review_columns
from reviewtally.sources.tables import table_path

Options = Mapping[str, str]

# Cap the trigger size so a large backlog is not read in one trigger that must be fully reprocessed on failure.
BOUNDED_TRIGGER_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    options: Options | None = None,
) -> DataFrame:
    """Stream a single file, or the existing and new files in a directory, with a bounded trigger size."""
    options = options or {}
    if "maxFilesPerTrigger" not in options:
        options = {**BOUNDED_TRIGGER_OPTIONS, **options}
    if folders.is_file(spark, path):
        # Spark only streams directories and globs, so use a glob that matches just this file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return (
        spark.readStream.format(file_format)
        .options(**options)
        .schema(schema)
        .load(path)
    )


def add_arrival_metadata(lines_df: DataFrame, *split_cols: Column | str) -> DataFrame:
    """Convert a stream of raw `value` lines to the feed schema, using the trigger start time as the arrival time.

    `split_cols` identify the input split that a line belongs to. Line ids increase sequentially from a hash of
    these columns, so a retried trigger assigns the same ids.
    """

    # Spark has no row index for streams or text files. Only the hashes are sent to Python, not the lines.
    @F.arrow_udf("long")
    def assign_line_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offsets: dict[int, int] = {}
        for batch in batches:
            base_ids = batch.to_numpy()
            line_ids = base_ids.copy()
            for base_id, n_rows in zip(*np.unique(base_ids, return_counts=True)):
                line_ids[base_ids == base_id] += offsets.get(base_id, 0) + np.arange(
                    n_rows
                )
                offsets[base_id] = offsets.get(base_id, 0) + n_rows
            yield pa.array(line_ids)

    return lines_df.select(
        assign_line_ids.asNondeterministic()(
            F.shiftrightunsigned(F.xxhash64(*split_cols), 2)
        ).alias("line_id"),
        from_epoch_millis(F.unix_millis(F.current_timestamp())).alias("received_at"),
        F.col("value").cast("string").alias("raw_line"),
    )


def open_feed(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    options: Options | None = None,
) -> DataFrame:
    """Open a feed as a streaming DataFrame.

    `socket` connects to the `host:port` in `source`, and `text` watches a directory of text files; both use
    processing time as the arrival time. Other file formats hold recorded lines with their own ids and arrival times.
    """
    if source_format == "socket":
        host, _, port = source.rpartition(":")
        reader = spark.readStream.format("socket").options(
            host=host, port=port, **(options or {})
        )
        return add_arrival_metadata(
            reader.load(), F.current_timestamp(), F.spark_partition_id()
        )
    if source_format == "text":
        lines_df = read_file_stream(spark, source, "value STRING", "text", options)
        return add_arrival_metadata(
            lines_df, "_metadata.file_path", "_metadata.file_block_start"
        )
    return read_file_stream(
        spark, source, schemas.FEED_SCHEMA, source_format, options
    ).select("line_id", "received_at", "raw_line")


def read_recorded_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed table in `data_dir`. Its files are not necessarily in arrival order."""
    return open_feed(spark, table_path(data_dir, "feed_lines"))


def read_multi_trigger_feed_stream(
    spark: SparkSession, path: str, scratch_dir: str
) -> DataFrame:
    """Stream a recorded feed over at least two triggers, provided it has at least two lines.

    Spark never splits a file across triggers, so a single-file feed is first rewritten in parts to `scratch_dir`.
    """

    def get_file_stats(feed_path: str) -> tuple[int, int, int]:
        """Return the file count, total bytes and line count of the non-empty files."""
        grouped_by_file = (
            spark.read.schema(schemas.FEED_SCHEMA)
            .parquet(feed_path)
            .groupBy("_metadata.file_path", "_metadata.file_size")
        )
        return (
            grouped_by_file.count()
            .agg(F.count("*"), F.sum("file_size"), F.sum("count"))
            .fillna(0)
            .collect()[0]
        )

    n_files, n_bytes, n_lines = get_file_stats(path)
    if n_files == 1 and n_lines > 1:
        writer = spark.read.schema(schemas.FEED_SCHEMA).parquet(path).write
        path = f"{scratch_dir}/lines"
        writer.option("maxRecordsPerFile", math.ceil(n_lines / 2)).parquet(path)
        _, n_bytes, _ = get_file_stats(path)
    max_bytes = min(
        int(BOUNDED_TRIGGER_OPTIONS["maxBytesPerTrigger"]), n_bytes * 2 // 3 + 1
    )
    return open_feed(spark, path, options={"maxBytesPerTrigger": str(max_bytes)})


def read_stored_reviews_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored reviews table in `data_dir`."""
    return read_file_stream(
        spark, table_path(data_dir, "stored_reviews"), schemas.REVIEWS_SCHEMA
    )


def read_dump_stream(
    spark: SparkSession, path: str, options: Options | None = None
) -> DataFrame:
    """Stream an exported collection as typed reviews. A malformed record fails the stream."""
    exported_df = read_file_stream(
        spark,
        path,
        schemas.EXPORTED_REVIEW_SCHEMA,
        "json",
        {"mode": "FAILFAST", **(options or {})},
    )
    return exported_df.select(*review_columns())
