"""Parse raw feed lines into typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.functions.clock import arrival_batch_id, from_epoch_millis
from reviewtally.functions.json_values import (
    get_json_type,
    long_of,
    extract_object_id,
    price_of,
    timestamp_of,
)
from reviewtally.operators.documents import (
    explode_document_fields,
    documents,
    parse_lines,
)
from reviewtally.operators.tallies import (
    COMMENT_ID,
    PRODUCT,
    parse_timestamped_lines,
    with_comment_key,
    with_time_stamp,
    with_title,
)
from reviewtally.sources.tables import feed_lines


def extract_job_keys(lines: DataFrame) -> DataFrame:
    """Extract each line's title, comment key and review time. All three are null if it is not a valid document."""
    parsed = parse_lines(lines, ["reference_name", "comment_id", "time_stamp"])
    comment_key = F.when(F.col("is_document"), F.col("comment_key")).alias(
        "comment_key"
    )
    keyed = with_time_stamp(with_comment_key(with_title(parsed)))
    return keyed.select(
        "line_id", "is_document", "reference_name", comment_key, "time_stamp"
    )


def parse_extended_json_fields(lines: DataFrame) -> DataFrame:
    """Parse each document's four extended JSON fields into typed columns. Invalid values become null."""
    return documents(lines, ["_id", "comment_id", "crawled_at", "price"]).select(
        "line_id",
        extract_object_id(F.col("doc._id")).alias("object_id"),
        long_of(F.col("doc.comment_id")).alias("comment_id"),
        timestamp_of(F.col("doc.crawled_at")).alias("crawled_at"),
        price_of(F.col("doc.price")).alias("price"),
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count lines per top-level field name and JSON type, with the first and last batch each pair appears in."""
    fields = explode_document_fields(lines.withColumn("batch_id", arrival_batch_id()))
    return fields.groupBy(
        "field_name", get_json_type(F.col("field")).alias("json_kind")
    ).agg(
        F.count("*").alias("n_lines"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )


def parse_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line into an `is_document` flag and the three keys the jobs use."""
    return extract_job_keys(feed_lines(spark, data_dir))


def decode_extended_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the object id, long, date and decimal wrappers of each feed document into typed columns."""
    return parse_extended_json_fields(feed_lines(spark, data_dir))


def profile_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schemaless feed: observed fields, their types, and when they were first and last seen."""
    return profile_json_fields(feed_lines(spark, data_dir))


def project_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch id and exact title of each line counted in the product leaderboard."""
    return PRODUCT.accepted(feed_lines(spark, data_dir)).select(
        "line_id", "batch_id", PRODUCT.key
    )


def project_comment_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch id and string key of each line included in the comment-id counts."""
    return COMMENT_ID.accepted(feed_lines(spark, data_dir)).select(
        "line_id", "batch_id", COMMENT_ID.key
    )


def project_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a valid review time, given both in epoch seconds and as a UTC timestamp."""
    written_at = from_epoch_millis(F.col("time_stamp").cast("long") * 1_000).alias(
        "written_at"
    )
    return parse_timestamped_lines(feed_lines(spark, data_dir)).select(
        "line_id", "batch_id", "time_stamp", written_at
    )
