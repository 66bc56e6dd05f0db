"""Discover brands missing from the dictionary by clustering similar unbranded titles.

Titles mostly consist of common words such as sizes, colours and marketing terms, which are identified by
occurring in the titles of many known brands. The remaining words are treated as names, and the first name in
a title (its lead) is assumed to be the manufacturer or series. Names that usually co-occur, such as a
manufacturer's Chinese name, Latin name and series, are merged into one cluster. This requires neither
pairwise title comparisons nor a predefined number of clusters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.folders import checkpointed
from reviewtally.functions.text import normalize_title, extract_terms
from reviewtally.operators.branding import with_entry_no
from reviewtally.operators.graph import connected_components
from reviewtally.operators.history import title_counts
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ranking import count_by, leader
from reviewtally.sources.tables import stored_reviews

# A word is common if at least this many brands use it and none exceeds this share of its branded occurrences.
_COMMON_MIN_BRANDS = 3
_COMMON_TOP_SHARE = 0.6


def _names(occurrences: DataFrame) -> Lookup:
    """Build a lookup of the non-common words in unbranded titles, with their unbranded title count `n_titles`."""
    n_branded = F.when(F.col("entry_no").isNotNull(), F.col("n"))
    is_common = (F.count(n_branded) >= _COMMON_MIN_BRANDS) & (
        F.max(n_branded) <= _COMMON_TOP_SHARE * F.sum(n_branded)
    )
    word_stats = (
        count_by(occurrences, "word", "entry_no")
        .groupBy("word")
        .agg(
            F.sum(F.when(n_branded.isNull(), F.col("n"))).alias("n_titles"),
            is_common.alias("is_common"),
        )
    )
    return Lookup(
        word_stats.filter("n_titles > 0 AND NOT is_common").drop("is_common"), ["word"]
    )


def _extract_title_names(reviews: DataFrame) -> DataFrame:
    """Return each unbranded title with its `names` and `lead` (the first of them, or an empty string if none)."""
    words = extract_terms(normalize_title(F.col("reference_name")))
    titles = checkpointed(
        with_entry_no(title_counts(reviews)).withColumn("words", words)
    )
    occurrences = titles.select(
        "reference_name", "entry_no", F.posexplode("words").alias("place", "word")
    )
    names_by_title = (
        _names(occurrences)
        .join_to(occurrences.filter("entry_no IS NULL"))
        .groupBy("reference_name")
        .agg(
            F.min_by("word", "place").alias("lead"),
            F.collect_list(F.struct("word", "n_titles")).alias("names"),
        )
    )
    unbranded = titles.filter("entry_no IS NULL").select("reference_name", "n_reviews")
    return unbranded.join(names_by_title, "reference_name", "left").fillna({"lead": ""})


def _build_name_edges(titles: DataFrame) -> DataFrame:
    """Build an edge from each name to its most frequent lead, if that lead covers at least half of its titles.

    Each name has at most one outgoing edge, so it cannot bridge two clusters.
    """
    name_pairs = titles.select("lead", F.inline("names")).filter("word != lead")
    cooccurrences = count_by(name_pairs, "word", "n_titles", "lead").filter(
        "n * 2 >= n_titles"
    )
    return cooccurrences.groupBy("word").agg(leader("lead")).toDF("node", "peer")


def cluster_titles(reviews: DataFrame) -> DataFrame:
    """Assign every unbranded title to a cluster, named after the most frequent lead among its titles.

    Titles that contain only common words share a cluster whose name is the empty string.
    """
    titles = checkpointed(_extract_title_names(reviews))
    components = Lookup(
        connected_components(_build_name_edges(titles)).toDF("lead", "cluster"),
        ["lead"],
    )
    clustered = components.join_to(titles.drop("names"), "left").withColumn(
        "cluster", F.coalesce("cluster", "lead")
    )
    cluster_stats = (
        clustered.groupBy("cluster", "lead")
        .agg(F.count("*").alias("n"), F.sum("n_reviews").alias("n_reviews"))
        .groupBy("cluster")
        .agg(
            leader("lead").alias("cluster_name"),
            F.sum("n").alias("cluster_size"),
            F.sum("n_reviews").alias("cluster_reviews"),
        )
    )
    return Lookup(cluster_stats, ["cluster"]).join_to(clustered).drop("cluster", "lead")


def cluster_unbranded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fallback brand's titles by manufacturer or series; large clusters indicate missing brands."""
    return cluster_titles(stored_reviews(spark, data_dir))
