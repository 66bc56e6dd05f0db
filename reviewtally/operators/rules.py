"""Brand matching against a user-supplied dictionary, implemented as a join so that it scales to any size.

Testing every alias against every title would require a cross join. Instead, each alias's prefix is used as
a blocking key, and the alias is tested only against titles that contain that prefix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtally.functions.brands import FALLBACK_BRAND
from reviewtally.operators.history import filter_titled_reviews
from reviewtally.operators.lookups import Lookup

# An alias's blocking key is its longest prefix with one of these lengths.
_PREFIX_LENGTHS = (4, 2, 1)


def rule_aliases(rules: DataFrame) -> DataFrame:
    """Explode each rule into one row per distinct, non-empty, lower-cased `alias_text`."""
    normalised = F.array_distinct(F.transform("aliases", lambda alias: F.lower(alias)))
    return rules.select(
        "priority", F.explode(normalised).alias("alias_text"), "brand"
    ).filter("alias_text != ''")


def alias_matches(titles: DataFrame, rules: DataFrame) -> DataFrame:
    """For distinct titles, return one row per rule and alias that matches as a literal, case-insensitive substring."""
    alias = F.col("alias_text")
    prefix = F.coalesce(
        *(
            F.when(F.length(alias) >= n, F.substring(alias, 1, n))
            for n in _PREFIX_LENGTHS
        )
    )
    aliases = Lookup(rule_aliases(rules).withColumn("_head", prefix), ["_head"])
    lengths = [
        row[0] for row in aliases.rows.select(F.length("_head")).distinct().collect()
    ] or [1]
    ngrams = F.concat(
        *(
            F.regexp_extract_all("_lowered", F.lit(f"(?s)(?=(.{{{n}}}))."))
            for n in lengths
        )
    )
    title_ngrams = titles.withColumn("_lowered", F.lower("reference_name")).withColumn(
        "_head", F.explode(F.array_distinct(ngrams))
    )
    return (
        aliases.join_to(title_ngrams)
        .filter(F.col("_lowered").contains(alias))
        .drop("_lowered", "_head")
    )


def with_rule_brand(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `brand` and `priority` of the first rule that matches `reference_name`.

    Unmatched titles get the fallback brand, and null titles get a null brand. Each distinct title is
    matched once.
    """
    matches = alias_matches(
        filter_titled_reviews(df).select("reference_name").distinct(), rules
    )
    best_matches = matches.groupBy("reference_name").agg(
        F.min_by("brand", "priority").alias("brand"),
        F.min("priority").alias("priority"),
    )
    brand = F.when(
        F.col("reference_name").isNotNull(), F.coalesce("brand", F.lit(FALLBACK_BRAND))
    )
    return (
        Lookup(best_matches, ["reference_name"])
        .join_to(df, "left")
        .withColumn("brand", brand)
    )
