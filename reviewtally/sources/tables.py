"""Batch table readers. Each table is stored in the data directory as a `<name>.parquet` file or directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewtally import schemas
from reviewtally.functions.exports import review_columns


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_collection(
    spark: SparkSession,
    path: str | None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a full review collection from any Spark data source. Database connectors do not need a `path`."""
    return (
        spark.read.format(source_format)
        .options(**(options or {}))
        .schema(schemas.REVIEWS_SCHEMA)
        .load(path)
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a full review collection from newline-delimited extended JSON. A malformed record fails the read."""
    exported_df = (
        spark.read.schema(schemas.EXPORTED_REVIEW_SCHEMA)
        .option("mode", "FAILFAST")
        .json(path)
    )
    return exported_df.select(*review_columns())


def stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, table_path(data_dir, "stored_reviews"))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_SCHEMA).parquet(
        table_path(data_dir, "feed_lines")
    )


def brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.BRAND_RULES_SCHEMA).parquet(
        table_path(data_dir, "brand_rules")
    )


def title_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TITLE_LABELS_SCHEMA).parquet(
        table_path(data_dir, "title_labels")
    )
