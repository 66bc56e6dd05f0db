"""Apply the built-in brand dictionary, explain its matches and evaluate its accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.functions.brands import BUILT_IN_BRANDS, as_whole_word, matches_entry
from reviewtally.operators.branding import with_brand
from reviewtally.operators.history import title_counts
from reviewtally.operators.ranking import count_by
from reviewtally.sources.tables import stored_reviews, title_labels


def find_aliases_in_titles(reviews: DataFrame) -> DataFrame:
    """Return one row per distinct title and built-in alias that it contains."""
    aliases = [
        F.struct(
            F.lit(alias).alias("matched_alias"),
            F.lit(entry.label).alias("brand"),
            F.lit(entry_no).alias("entry_no"),
        )
        for entry_no, entry in enumerate(BUILT_IN_BRANDS, 1)
        for alias in entry.aliases
    ]
    matched_aliases = F.filter(
        F.array(*aliases),
        lambda alias: F.col("lowered").contains(alias["matched_alias"]),
    )
    titles = title_counts(reviews).withColumn("lowered", F.lower("reference_name"))
    return titles.select("reference_name", F.inline(matched_aliases), "n_reviews")


def find_brand_conflicts(reviews: DataFrame) -> DataFrame:
    """Count titles and reviews per pair of brands where both match and the earlier entry takes precedence."""
    labels = [
        F.when(matches_entry(F.col("lowered"), entry), entry.label)
        for entry in BUILT_IN_BRANDS
    ]
    return (
        title_counts(reviews)
        .withColumn("lowered", F.lower("reference_name"))
        .withColumn("matched", F.array_compact(F.array(*labels)))
        .withColumn("loser", F.explode(F.slice("matched", 2, len(BUILT_IN_BRANDS))))
        .groupBy(F.get("matched", 0).alias("winner"), "loser")
        .agg(F.count("*").alias("n_titles"), F.sum("n_reviews").alias("n_reviews"))
    )


def find_partial_word_matches(reviews: DataFrame) -> DataFrame:
    """Return the titles whose brand would change if Latin aliases only matched whole words."""
    comparison = with_brand(
        with_brand(title_counts(reviews)),
        matcher=as_whole_word,
        name="whole_word_brand",
    )
    return comparison.filter("brand != whole_word_brand").select(
        "reference_name", "brand", "whole_word_brand", "n_reviews"
    )


def precision_and_recall(labels: DataFrame) -> DataFrame:
    """Compute the dictionary's precision and recall per brand against the ground-truth labels."""
    confusion_matrix = count_by(
        with_brand(labels.dropna(), name="predicted"), "predicted", "checked_brand"
    )
    is_predicted = F.col("predicted") == F.col("brand")
    is_actual = F.col("checked_brand") == F.col("brand")
    conditions = {
        "n_predicted": is_predicted,
        "n_checked": is_actual,
        "n_correct": is_predicted & is_actual,
    }
    return (
        confusion_matrix.withColumn(
            "brand", F.explode(F.array_distinct(F.array("predicted", "checked_brand")))
        )
        .groupBy("brand")
        .agg(
            *(
                F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("brand_precision", F.try_divide("n_correct", "n_predicted"))
        .withColumn("brand_recall", F.try_divide("n_correct", "n_checked"))
    )


def classify_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a brand to every stored review based on its title."""
    return with_brand(stored_reviews(spark, data_dir)).select(
        "object_id", "reference_name", "brand"
    )


def match_brand_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all dictionary aliases found in each title, to explain its assigned brand."""
    return find_aliases_in_titles(stored_reviews(spark, data_dir))


def brand_conflict_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews assigned to one brand over another solely because of dictionary order."""
    return find_brand_conflicts(stored_reviews(spark, data_dir))


def accidental_alias_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose brand comes from a substring match inside another word, such as `hp` in TouchPad."""
    return find_partial_word_matches(stored_reviews(spark, data_dir))


def dictionary_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the built-in dictionary on the manually labelled titles."""
    return precision_and_recall(title_labels(spark, data_dir))
