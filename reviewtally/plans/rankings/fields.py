"""Leaderboard-style counts and rankings for arbitrary review fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewtally.functions.clock import DAY
from reviewtally.functions.text import as_key
from reviewtally.operators.history import assign_review_batches
from reviewtally.operators.ranking import count_by, rank
from reviewtally.sources.tables import stored_reviews


def rank_fields(
    reviews: DataFrame, field_paths: Sequence[str], batch_seconds: int = DAY
) -> DataFrame:
    """Rank the values of several fields per batch in one pass. Each distinct array element counts once per review."""

    def extract_keys(path: str) -> Column:
        if isinstance(reviews.select(path).schema[0].dataType, ArrayType):
            return F.array_distinct(F.transform(path, as_key))
        return F.array(as_key(F.col(path)))

    fields = F.array(
        *(
            F.struct(F.lit(path).alias("field_path"), extract_keys(path).alias("keys"))
            for path in field_paths
        )
    )
    field_values = assign_review_batches(reviews, batch_seconds).select(
        "batch_id", F.inline(fields)
    )
    counts = count_by(
        field_values.withColumn("field_key", F.explode("keys")),
        "field_path",
        "batch_id",
        "field_key",
    )
    return rank(counts, "field_key", within=["field_path", "batch_id"])


def rank_by_document_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rankings of review scores, product colors and tags."""
    return rank_fields(stored_reviews(spark, data_dir), ["score", "spec.color", "tags"])
