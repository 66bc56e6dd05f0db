"""Link listings that share reviews, such as renamed products and colour or memory variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.folders import checkpointed
from reviewtally.functions.brands import get_brand_label
from reviewtally.operators.branding import with_entry_no
from reviewtally.operators.graph import connected_components, propagate_nearest_labels
from reviewtally.operators.history import title_counts
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ranking import leader
from reviewtally.sources.tables import stored_reviews


def group_titles_by_shared_comment(reviews: DataFrame) -> DataFrame:
    """Return the titles of each comment id that has more than one, with the first in sort order as `hub`.

    Linking every title to the hub gives the same connected components as linking all pairs.
    """
    records = reviews.select("object_id", "comment_id", "reference_name").dropna()
    title_bounds = records.groupBy("comment_id").agg(
        F.min("reference_name").alias("hub"), F.max("reference_name").alias("last")
    )
    shared_ids = Lookup(title_bounds.filter("hub != last").drop("last"), ["comment_id"])
    return shared_ids.join_to(records).drop("object_id").distinct()


def cluster_linked_titles(reviews: DataFrame) -> DataFrame:
    """Return each title with the most reviewed title, size and total review count of its connected component."""
    edges = (
        group_titles_by_shared_comment(reviews)
        .filter("reference_name != hub")
        .select("reference_name", "hub")
    )
    components = connected_components(edges.distinct().toDF("node", "peer")).toDF(
        "reference_name", "family"
    )
    titles = checkpointed(
        title_counts(reviews).join(components, "reference_name", "left")
    )
    family_stats = (
        titles.filter(F.col("family").isNotNull())
        .groupBy("family")
        .agg(
            leader("reference_name", count="n_reviews").alias("family_title"),
            F.count("*").alias("family_size"),
            F.sum("n_reviews").alias("family_reviews"),
        )
    )
    singleton_defaults = {
        "family_title": F.col("reference_name"),
        "family_size": F.lit(1),
        "family_reviews": F.col("n_reviews"),
    }
    enriched = Lookup(family_stats, ["family"]).join_to(titles, "left")
    return enriched.select(
        "reference_name",
        *(
            F.coalesce(name, default).alias(name)
            for name, default in singleton_defaults.items()
        )
    )


def infer_brands_from_links(reviews: DataFrame) -> DataFrame:
    """Infer the brand of each unbranded title from the nearest linked title that matches the dictionary."""
    linked_titles = with_entry_no(group_titles_by_shared_comment(reviews)).select(
        "comment_id", "reference_name", "entry_no"
    )
    nearest_labels = propagate_nearest_labels(
        linked_titles.toDF("link", "node", "label")
    ).withColumnRenamed("node", "reference_name")
    unbranded = with_entry_no(title_counts(reviews)).filter(F.col("entry_no").isNull())
    brand = get_brand_label(F.col("label")).alias("inferred_brand")
    return unbranded.join(nearest_labels, "reference_name", "left").select(
        "reference_name", brand, "hops", "n_reviews"
    )


def product_title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles that share reviews into product families, so that each product is counted once."""
    return cluster_linked_titles(stored_reviews(spark, data_dir))


def spread_brand_over_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate brands to unbranded titles from the listings they share reviews with."""
    return infer_brands_from_links(stored_reviews(spark, data_dir))
