"""Estimate brand counts from a sample, as a low-cost way to test the dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.operators.branding import all_brands, with_brand
from reviewtally.operators.history import filter_titled_reviews
from reviewtally.operators.ranking import count_by, outer_join_counts
from reviewtally.sources.tables import stored_reviews


def sample_reviews_by_hash(
    reviews: DataFrame, downsample_factor: int, seed: int = 0
) -> DataFrame:
    """Sample about 1 in `downsample_factor` reviews by id hash, so row order and retries do not affect the result."""
    id_hash = F.shiftrightunsigned(F.xxhash64("object_id", F.lit(seed)), 2)
    return reviews.filter(id_hash < 2**62 // downsample_factor)


def estimate_brand_counts(reviews: DataFrame, downsample_factor: int = 10) -> DataFrame:
    """Return each brand's review count in the sample and the extrapolated total."""
    sample_counts = count_by(
        with_brand(
            sample_reviews_by_hash(filter_titled_reviews(reviews), downsample_factor)
        ),
        "brand",
        name="n_sampled",
    )
    counts = outer_join_counts(
        ["brand"], all_brands(reviews.sparkSession), sample_counts
    )
    return counts.withColumn("approx_n", F.col("n_sampled") * downsample_factor)


def sampled_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all-time brand counts from a deterministic 10% sample."""
    return estimate_brand_counts(stored_reviews(spark, data_dir))
