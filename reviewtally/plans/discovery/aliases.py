"""Suggest new aliases for the brand dictionary."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.folders import checkpointed
from reviewtally.functions.text import extract_terms
from reviewtally.operators.branding import with_entry_no
from reviewtally.operators.cover import greedy_cover
from reviewtally.operators.history import title_counts
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ranking import sum_counts
from reviewtally.sources.tables import stored_reviews


def _candidate_terms(reviews: DataFrame) -> DataFrame:
    """Count unbranded reviews by their set of candidate terms, i.e. terms that occur mostly in unbranded reviews."""
    is_unbranded = F.col("entry_no").isNull()
    n_reviews = F.col("n_reviews")
    terms = extract_terms(F.lower("reference_name"))
    title_id = F.monotonically_increasing_id()
    titles = with_entry_no(title_counts(reviews)).withColumns(
        {"title_id": title_id, "terms": terms}
    )
    occurrences = (
        checkpointed(titles.drop("reference_name"))
        .withColumn("term", F.explode("terms"))
        .drop("terms")
    )
    net_counts = occurrences.groupBy("term").agg(
        F.sum(F.when(is_unbranded, n_reviews).otherwise(-n_reviews)).alias("balance")
    )
    candidates = Lookup(net_counts.filter("balance > 0").select("term"), ["term"])
    terms_by_title = (
        candidates.join_to(occurrences.filter(is_unbranded), "left_semi")
        .groupBy("title_id", n_reviews.alias("n"))
        .agg(F.array_sort(F.collect_list("term")).alias("terms"))
    )
    return sum_counts(terms_by_title, "terms")


def propose_aliases(reviews: DataFrame, max_aliases: int = 20) -> DataFrame:
    """Rank terms by greedy set cover: each round selects the term covering the most remaining unbranded reviews."""
    selected = greedy_cover(_candidate_terms(reviews), max_aliases)
    terms = [term for term, _ in selected]
    gains = [gain for _, gain in selected]
    rows = F.arrays_zip(
        F.lit(list(range(1, len(selected) + 1))).cast("array<int>").alias("round_no"),
        F.lit(terms).cast("array<string>").alias("term"),
        F.lit(gains).cast("array<long>").alias("n_gained"),
        F.lit(list(accumulate(gains))).cast("array<long>").alias("n_covered"),
    )
    return reviews.sparkSession.range(1).select(F.inline(rows))


def greedy_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to 20 new aliases that would most reduce the reviews assigned to the fallback brand."""
    return propose_aliases(stored_reviews(spark, data_dir))
