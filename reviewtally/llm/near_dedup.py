"""Near-duplicate detection: generate candidates with an LSH forest and verify them on full shingle sets."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtally.folders import Steps, written
from reviewtally.llm.corpus import DOC_KEY, to_keyed_structs, select_keyed_texts
from reviewtally.llm.lsh_forest import LSHForestConfig, find_candidates_and_overflow
from reviewtally.llm.minhash import with_shingles, with_signature
from reviewtally.llm.similarity_join import find_cross_component_edges
from reviewtally.operators.graph import connected_components
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ordering import first_k_per_group


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    lsh_config: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Group documents into connected components, where an edge is a Jaccard similarity of at least `threshold`.

    Each document is represented by its distinct shingles of `shingle_size` words, split on ASCII whitespace with
    A-Z lowercased. Shorter texts produce a single shingle. Edges have no false positives, and none are missed
    between sets that share an LSH branch, even one that overflows. See `LSHForestConfig` for the probability that
    two sets share no branch.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and
    `kept` (whether this is the group's first document).

    A text that is null or has no words forms its own group, and long texts are not truncated. Duplicate rows are
    treated as one document and get the same result. Null ids sort last. Other columns are ignored, and empty input
    produces empty output.
    """
    return _find_duplicate_groups(docs, shingle_size, threshold, lsh_config).drop(
        *DOC_KEY
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    lsh_config: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return one row, with all its columns, for the first document in each `find_near_duplicates` group."""
    duplicate_keys = (
        _find_duplicate_groups(docs, shingle_size, threshold, lsh_config)
        .filter("NOT kept")
        .select(DOC_KEY)
        .distinct()
    )
    unique_docs = first_k_per_group(
        to_keyed_structs(docs), [F.col("row").cast("string")], DOC_KEY, 1
    )
    return unique_docs.join(duplicate_keys, DOC_KEY, "left_anti").select("row.*")


def _find_duplicate_groups(
    docs: DataFrame, shingle_size: int, threshold: float, lsh_config: LSHForestConfig
) -> DataFrame:
    texts = select_keyed_texts(docs)
    doc_struct = F.struct(*DOC_KEY, "doc_id")
    with Steps(docs.sparkSession) as steps:
        signatures = steps.save(
            with_signature(texts, shingle_size, lsh_config.trees * lsh_config.max_depth)
        )
        # Deduplicate identical shingle sets so each is indexed once, however many documents share it.
        unique_sets = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest", "signature")
            .agg(F.min(doc_struct).alias("first"))
        )
        nodes = steps.save(
            unique_sets.withColumn("node", F.monotonically_increasing_id())
        )
        pairs, overflow = map(
            steps.save,
            find_candidates_and_overflow(
                nodes.select("node", "signature"), lsh_config, steps
            ),
        )

        candidate_nodes = Lookup(
            pairs.select(F.explode(F.array("node", "peer")).alias("node")).distinct(),
            ["node"],
            steps.save,
        )
        candidate_docs = Lookup(
            candidate_nodes.join_to(nodes.select("node", "first.doc", "first.variant")),
            DOC_KEY,
            steps.save,
        )
        candidate_texts = (
            candidate_docs.join_to(texts)
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        shingles = steps.save(with_shingles(candidate_texts, shingle_size))
        components = _resolve_components(
            pairs, overflow, shingles, Fraction(str(threshold)), steps
        )

        members = Lookup(components, ["node"], steps.save).join_to(
            nodes.drop("signature"), "left"
        )
        canonical_docs = (
            members.filter("component IS NOT NULL")
            .groupBy("component")
            .agg(F.min("first").alias("leader"))
        )
        members = members.withColumn("component", F.coalesce("component", "node"))
        assignments = signatures.join(
            members.join(steps.save(canonical_docs), "component", "left"),
            "digest",
            "left",
        )
        canonical_doc = F.coalesce("leader", "first", doc_struct)
        result_columns = canonical_doc["doc_id"].alias("component_id"), (
            canonical_doc == doc_struct
        ).alias("kept")
        return written(
            assignments.select(*DOC_KEY, "doc_id", "n_shingles", *result_columns)
        )


def _resolve_components(
    pairs: DataFrame,
    overflow: DataFrame,
    shingles: DataFrame,
    threshold: Fraction,
    steps: Steps,
) -> DataFrame:
    """Return the `component` of each connected `node`.

    Candidate pairs connect most overflow nodes, and an exact similarity join finds the remaining edges.
    """
    components = steps.save(
        connected_components(_verify_candidate_pairs(pairs, shingles, threshold, steps))
    )
    if overflow.isEmpty():
        return components
    component = F.coalesce("component", "node").alias("component")
    overflow_lookup = Lookup(
        overflow.join(components, "node", "left").select("node", component),
        ["node"],
        steps.save,
    )
    missed_edges = find_cross_component_edges(
        steps.save(overflow_lookup.join_to(shingles)), threshold, steps
    )
    if missed_edges.isEmpty():
        return components
    merge_lookup = Lookup(
        connected_components(missed_edges).toDF("component", "merged"),
        ["component"],
        steps.save,
    )
    resolved = merge_lookup.join_to(
        components.union(overflow_lookup.rows).distinct(), "left"
    )
    return resolved.select("node", F.coalesce("merged", "component").alias("component"))


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, threshold: Fraction, steps: Steps
) -> DataFrame:
    """Return enough verified edges to produce the same connected components as verifying all `pairs`.

    Each node's top-voted candidate is verified first, which connects most of a large group to a single hub. Pairs
    that share a hub are already connected and are skipped. All remaining pairs are verified.
    """

    def filter_by_jaccard(candidates: DataFrame) -> DataFrame:
        # Join on `peer` last so Spark can detect and split the skew: a representative set may be in very many pairs.
        joined = candidates.join(shingles, "node").join(
            shingles.toDF("peer", "others"), "peer"
        )
        intersection_size = F.size(F.array_intersect("shingles", "others"))
        total_size = F.size("shingles") + F.size("others")
        numerator = F.lit(threshold.numerator).cast("long")
        denominator = F.lit(threshold.denominator).cast("long")
        return steps.save(
            joined.filter(
                intersection_size * (denominator + numerator) >= total_size * numerator
            ).select("node", "peer")
        )

    top_candidates = pairs.groupBy("node").agg(
        F.max(F.struct("votes", "peer"))["peer"].alias("peer")
    )
    hub_edges = filter_by_jaccard(top_candidates)
    pairs_with_hubs = pairs
    for endpoint in ("node", "peer"):
        pairs_with_hubs = Lookup(
            hub_edges.toDF(endpoint, f"{endpoint}_hub"), [endpoint], save=lambda df: df
        ).join_to(pairs_with_hubs, "left")
    is_connected = (F.col("node_hub") == F.col("peer")) | (
        F.col("node_hub") == F.col("peer_hub")
    )
    return hub_edges.union(
        filter_by_jaccard(
            pairs_with_hubs.filter(~F.coalesce(is_connected, F.lit(False)))
        )
    )
