"""Export the collection as JSON lines, import it into a table, and write a copy sorted by time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtally import schemas
from reviewtally.folders import new_work_dir
from reviewtally.functions.exports import review_columns
from reviewtally.operators.lookups import Lookup
from reviewtally.sinks.json_lines import export_reviews
from reviewtally.sinks.tables import save
from reviewtally.sources.tables import read_dump, stored_reviews


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, returning each raw `json_line` with its parsed review columns."""
    lines = spark.read.text(path).select(F.col("value").alias("json_line"))
    parsed = lines.select(
        "json_line",
        F.inline(F.array(F.from_json("json_line", schemas.EXPORTED_REVIEW_SCHEMA))),
    )
    return parsed.select("json_line", *review_columns())


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection in the leaderboard jobs' input format and return the written lines."""
    path = export_reviews(
        stored_reviews(spark, data_dir), new_work_dir(spark, "export")
    )
    output_columns = [
        "object_id",
        "json_line",
        "comment_id",
        "reference_name",
        "time_stamp",
        "body",
    ]
    return read_export(spark, path).select(*output_columns)


def import_dump(spark: SparkSession, dump_path: str, data_dir: str) -> DataFrame:
    """Load a JSON-lines dump into the typed reviews table in `data_dir` and return it with `spec` flattened."""
    return (
        save(read_dump(spark, dump_path), data_dir, "stored_reviews.parquet")
        .select("*", "spec.*")
        .drop("spec")
    )


def write_sorted_copy(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write the reviews globally sorted by review time, nulls last, and return them with their 1-based `pos`.

    The sort is the only pass over full rows. A row's position is derived from its index within its file
    plus the row counts of all preceding files.
    """
    sorted_reviews = save(
        reviews.orderBy(F.asc_nulls_last("time_stamp"), "object_id"),
        output_dir,
        "sorted_reviews",
    )
    indexed = sorted_reviews.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    # Spark names output files part-<task>-<job id>-c<file number within the task>.
    file_sort_keys = [
        F.regexp_extract("_file", r"part-(\d+)-.*[-.]c(\d+)\.", group).cast("int")
        for group in (1, 2)
    ]
    row_offset = F.sum("count").over(Window.orderBy(*file_sort_keys)) - F.col("count")
    file_offsets = Lookup(
        indexed.groupBy("_file").count().select("_file", row_offset.alias("_before")),
        ["_file"],
    )
    return file_offsets.join_to(indexed).select(
        *reviews.columns, (F.col("_before") + F.col("_row") + 1).alias("pos")
    )


def sort_collection_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time-sorted copy used as replay input and return each review's position in it."""
    sorted_reviews = write_sorted_copy(
        stored_reviews(spark, data_dir), new_work_dir(spark, "sorted")
    )
    return sorted_reviews.select("object_id", "time_stamp", "pos")
