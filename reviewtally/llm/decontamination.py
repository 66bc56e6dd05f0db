"""Benchmark contamination detection, implemented entirely with built-in Spark functions."""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtally.folders import Steps, written
from reviewtally.llm.corpus import DOC_KEY, to_keyed_structs, doc_key_columns
from reviewtally.llm.simhash import index_size, window_fingerprints, join_within_radius
from reviewtally.operators.lookups import salted_join

# Target index size per pass (about 60 MB). Larger benchmarks are searched in multiple passes.
INDEX_ROWS = 1_000_000
# Approximate runtime of a compact-index pass relative to a full-index pass.
COMPACT_PASS_COST = 2


class OverlapConfig(NamedTuple):
    """Match criteria and candidate search settings for benchmark overlap detection.

    A passage matches an item if it contains at least `threshold` of the item's `width`-word shingles, by weight.
    Shingles are weighted by inverse item frequency, so a template shared by all items causes no false positives.

    Windows start at every `stride`th word of a document and at every word of an item, so matches are found at any
    offset. Each item uses the largest of `sizes` that guarantees this, plus the next smaller size to catch edited
    or truncated copies. Every window pair whose SimHashes are within Hamming distance `radius` is a candidate.
    """

    width: int = 5
    threshold: float = 0.75
    sizes: tuple[int, ...] = (1, 3, 5, 7, 11, 15, 23, 31, 47)
    stride: int = 4
    radius: int = 7


def detect_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents that contain an item from `benchmark`, a table of `item_id` and `text`.

    Words are runs of letters and digits, compared case-insensitively. For each row, returns `doc_id`, `contaminated`,
    the number of matched items as `n_items`, and the best match as `item_id` and `similarity` (null and 0 for a clean
    document). Ties go to the smallest id. A complete, unmodified item is always detected.

    Null and empty texts are clean, items without words are ignored, and long texts are not truncated. Duplicate rows
    get the same result, and duplicate items count once. Null ids are allowed in both inputs. Other columns are
    ignored. Empty `docs` yields no rows, and an empty benchmark marks every document clean.
    """
    best_match = F.min(F.struct((-F.col("similarity")).alias("distance"), "item_id"))
    matches = _find_benchmark_matches(docs, benchmark, config).groupBy(DOC_KEY)
    matches = matches.agg(
        F.count("*").alias("n"),
        best_match["item_id"].alias("item_id"),
        F.max("similarity").alias("most"),
    )
    return (
        docs.select(*doc_key_columns(docs), "doc_id")
        .join(written(matches), DOC_KEY, "left")
        .select(
            "doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            "item_id",
            F.coalesce("most", F.lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that `detect_benchmark_overlap` marks as clean, preserving all columns."""
    return (
        to_keyed_structs(docs)
        .join(_find_benchmark_matches(docs, benchmark, config), DOC_KEY, "left_anti")
        .select("row.*")
    )


def _tokenize_words(text: Column) -> Column:
    """Split text into uppercase words. Unlike lowercasing, uppercasing makes `ß` equal to `SS`."""
    return F.regexp_extract_all(
        F.upper(F.coalesce(text.cast("string"), F.lit(""))),
        F.lit(r"[\p{L}\p{M}\p{N}]+"),
        0,
    )


def _shingles(words: Column, width: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        )
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row per matching (document, item) pair, with `item_id` and `similarity`."""
    with Steps(docs.sparkSession) as steps:
        items = (
            benchmark.select("item_id", _tokenize_words(F.col("text")).alias("words"))
            .filter(F.size("words") > 0)
            .distinct()
        )
        items = steps.save(
            items.withColumns(
                {"item": F.monotonically_increasing_id(), "length": F.size("words")}
            )
        )
        tokenized_docs = docs.select(
            *doc_key_columns(docs), _tokenize_words(docs["text"]).alias("words")
        )
        candidates = _find_candidate_passages(tokenized_docs, items, config, steps)
        passages = salted_join(
            candidates, steps.save(_with_shingle_weights(items, config)), ["item"]
        )

        shared_shingles = F.array_intersect(
            F.map_keys("weights"), _shingles(F.col("passage"), F.col("width"))
        )
        shared_weight = F.aggregate(
            shared_shingles,
            F.lit(0).cast("long"),
            lambda acc, shingle: acc + F.col("weights")[shingle],
        )
        scored = passages.select(
            *DOC_KEY,
            "item",
            "item_id",
            (shared_weight / F.col("weight")).alias("similarity"),
        )
        best_scores = scored.groupBy(*DOC_KEY, "item", "item_id").agg(
            F.max("similarity").alias("similarity")
        )
        return written(
            best_scores.filter(F.col("similarity") >= config.threshold).drop("item")
        )


def _with_shingle_weights(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compute each item's per-shingle IDF `weights` and their sum, `weight`. Weights are integers so sums are exact."""
    items_with_width = items.withColumn("width", F.least("length", F.lit(config.width)))
    item_shingles = items_with_width.withColumn(
        "shingle", F.explode(_shingles(F.col("words"), F.col("width")))
    )
    idf = F.ceil(1000 * F.log1p(items.count() / F.count("*")))
    weighted = item_shingles.join(
        item_shingles.groupBy("shingle").agg(idf.alias("weight")), "shingle"
    )
    weights = F.map_from_entries(F.collect_list(F.struct("shingle", "weight")))
    return weighted.groupBy("item", "item_id", "width").agg(
        weights.alias("weights"), F.sum("weight").alias("weight")
    )


def _find_candidate_passages(
    tokenized_docs: DataFrame, items: DataFrame, config: OverlapConfig, steps: Steps
) -> DataFrame:
    """Extract an item-length `passage`, plus margins, around each document window similar to a window of an `item`.

    The index is broadcast, so these passages are the only corpus data shuffled. Each pass is materialized before
    the next starts, because a single plan for all passes would hold every index shard in memory at once.
    """
    default_length = config.sizes[-1] + config.stride - 1
    min_length, max_length = items.agg(F.min("length"), F.max("length")).first()
    stride = max(1, min(config.stride, (min_length or default_length) // 3))

    def get_window_sizes(length: int) -> list[int]:
        return [size for size in config.sizes if size + stride - 1 <= length][-2:]

    if not get_window_sizes(min_length or default_length):
        raise ValueError(f"no window size fits an item of {min_length} words")
    min_size = get_window_sizes(min_length or default_length)[0]
    max_size = get_window_sizes(max_length or default_length)[-1]
    sizes = [size for size in config.sizes if min_size <= size <= max_size]

    length = F.col("length")
    size = F.lit(sizes)[F.col("level")]
    n_valid_sizes = F.size(
        F.filter(F.lit(sizes), lambda window_size: window_size + stride - 1 <= length)
    )
    item_windows = window_fingerprints(
        items.select("item", "length", "words"), sizes, 1
    ).drop("words")
    item_windows = item_windows.filter(
        F.col("level").between(n_valid_sizes - 2, n_valid_sizes - 1)
        & (F.col("start") + size <= length)
    )
    item_windows = steps.save(item_windows.withColumnRenamed("start", "offset"))

    # The margin allows for words inserted into the copied text.
    margin = F.ceil(length * (1 - config.threshold)).cast("int")
    passage_start = F.greatest(F.col("start") - F.col("offset") - margin, F.lit(0))
    passage = F.slice("words", passage_start + 1, length + 2 * margin).alias("passage")

    doc_windows = window_fingerprints(tokenized_docs, sizes, stride)
    n_passes, use_compact_index = plan_passes(item_windows.count(), config.radius)
    pass_results = []
    for pass_idx in range(n_passes):
        shard = item_windows.filter(
            F.pmod(F.xxhash64("item", "offset"), F.lit(n_passes)) == pass_idx
        )
        matches = join_within_radius(
            doc_windows, shard, config.radius, use_compact_index
        )
        pass_results.append(
            steps.save(matches.select(*DOC_KEY, "item", passage).distinct())
        )
    return reduce(lambda a, b: a.unionByName(b), pass_results)


def plan_passes(n_windows: int, radius: int) -> tuple[int, bool]:
    """Return the number of corpus passes needed for the benchmark windows and whether to use a compact index."""
    full_passes, compact_passes = (
        max(1, math.ceil(index_size(n_windows, radius, compact) / INDEX_ROWS))
        for compact in (False, True)
    )
    return (
        (compact_passes, True)
        if compact_passes * COMPACT_PASS_COST < full_passes
        else (full_passes, False)
    )
