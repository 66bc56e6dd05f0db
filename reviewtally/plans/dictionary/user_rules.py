"""Apply and audit user-defined brand rules, and restate published counts with them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtally.folders import checkpointed, new_work_dir
from reviewtally.operators.history import (
    daily_brand_counts,
    assign_review_days,
    title_counts,
    filter_titled_reviews,
)
from reviewtally.operators.ranking import sum_counts, count_by, outer_join_counts
from reviewtally.operators.rules import alias_matches, rule_aliases, with_rule_brand
from reviewtally.sinks.tables import Table
from reviewtally.sources.tables import brand_rules, stored_reviews


def alias_usage(reviews: DataFrame, rules: DataFrame) -> DataFrame:
    """For each alias of each rule, count the matching reviews and those where its rule takes precedence."""
    is_top_priority = F.col("priority") == F.min("priority").over(
        Window.partitionBy("reference_name")
    )
    matches = alias_matches(title_counts(reviews), rules).withColumns(
        {
            "n_matched": F.col("n_reviews"),
            "n_won": F.when(is_top_priority, F.col("n_reviews")),
        }
    )
    aliases = rule_aliases(rules)
    usage = outer_join_counts(
        aliases.columns, aliases, matches.select(*aliases.columns, "n_matched", "n_won")
    )
    status = (
        F.when(F.col("n_matched") == 0, "unused")
        .when(F.col("n_won") == 0, "shadowed")
        .otherwise("active")
    )
    return usage.withColumn("finding", status)


def published_brand_counts(spark: SparkSession, base_dir: str) -> Table:
    """Return the table of review counts per day and brand, based on the most recently applied dictionary."""
    return Table(
        spark, base_dir, "daily_brand_counts", "review_day DATE, brand STRING, n BIGINT"
    )


def restate(reviews: DataFrame, rules: DataFrame, base_dir: str) -> DataFrame:
    """Recompute the `published_brand_counts` in `base_dir` using `rules` and return the counts that changed.

    The table has just one row per day and brand, so it is fully overwritten, and only if a count changed.
    """
    key_columns = ["review_day", "brand"]
    table = published_brand_counts(reviews.sparkSession, base_dir)
    daily_title_counts = checkpointed(
        count_by(
            assign_review_days(filter_titled_reviews(reviews)),
            "review_day",
            "reference_name",
        )
    )
    old_counts = table.read().withColumnRenamed("n", "n_old")
    new_counts = sum_counts(
        with_rule_brand(daily_title_counts, rules), *key_columns
    ).withColumnRenamed("n", "n_new")
    comparison = checkpointed(outer_join_counts(key_columns, old_counts, new_counts))
    changed_counts = comparison.filter("n_old != n_new")
    if not changed_counts.isEmpty():
        table.overwrite(comparison.filter("n_new > 0").withColumnRenamed("n_new", "n"))
    return changed_counts


def classify_brand_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored review's brand under the user-defined rules, with the applied rule's priority."""
    titles = stored_reviews(spark, data_dir).select("object_id", "reference_name")
    return with_rule_brand(titles, brand_rules(spark, data_dir)).select(
        "object_id", "brand", "priority"
    )


def brand_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user-defined alias is active, shadowed by an earlier rule, or unused."""
    return alias_usage(stored_reviews(spark, data_dir), brand_rules(spark, data_dir))


def restate_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily counts with the built-in dictionary, restate them with the user's rules, and return the changes."""
    reviews = stored_reviews(spark, data_dir)
    work_dir = new_work_dir(spark, "restatement")
    published_brand_counts(spark, work_dir).overwrite(daily_brand_counts(reviews))
    return restate(reviews, brand_rules(spark, data_dir), work_dir)
