"""Brand assignment based on product titles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.functions.brands import (
    BRANDS,
    BUILT_IN_BRANDS,
    BrandEntry,
    Matcher,
    anywhere,
    first_matching_entry_no,
    get_brand_label,
)


def with_entry_no(
    df: DataFrame,
    dictionary: Sequence[BrandEntry] = BUILT_IN_BRANDS,
    matcher: Matcher = anywhere,
) -> DataFrame:
    """Add `entry_no`, the position of the first dictionary entry that matches `reference_name`, or null."""
    entry_no = first_matching_entry_no(F.col("_lowered"), dictionary, matcher)
    # The explode blocks predicate pushdown, which would otherwise repeat the lower-casing for every alias.
    exploded = F.explode(F.array(entry_no))
    return (
        df.withColumn("_lowered", F.lower("reference_name"))
        .withColumn("entry_no", exploded)
        .drop("_lowered")
    )


def with_brand(
    df: DataFrame,
    dictionary: Sequence[BrandEntry] = BUILT_IN_BRANDS,
    matcher: Matcher = anywhere,
    name: str = "brand",
) -> DataFrame:
    """Add the brand of `reference_name`: the fallback if no entry matches, and null for a null title."""
    brand = F.when(
        F.col("reference_name").isNotNull(),
        get_brand_label(F.col("entry_no"), dictionary),
    )
    return (
        with_entry_no(df, dictionary, matcher).withColumn(name, brand).drop("entry_no")
    )


def all_brands(spark: SparkSession) -> DataFrame:
    """Return one row for each built-in `brand` and one for the fallback."""
    return spark.range(1).select(F.explode(F.lit(BRANDS)).alias("brand"))


def fill_missing_brands(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return a `(brand, n)` row for every built-in brand in each group, filling missing counts with 0."""
    per_group = counts.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("brand", "n"))).alias("_counts")
    )
    count = F.coalesce(F.try_element_at("_counts", F.col("brand")), F.lit(0))
    return per_group.withColumn("brand", F.explode(F.lit(BRANDS))).select(
        *group_cols, "brand", count.alias("n")
    )
