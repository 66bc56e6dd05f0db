"""Counting by key and ranking by count.

Rankings are sorted by count, descending. Ties are broken by key in code-point order with nulls last, so
results are deterministic regardless of input order.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtally.operators.ordering import (
    GroupBounds,
    first_k_per_group,
    with_row_number,
)

PER_BATCH = ("batch_id",)


def count_by(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Count rows per key, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def sum_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the partial counts `n` per key."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def outer_join_counts(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Combine the count columns of several tables into one row per key, filling missing counts with 0.

    This is a null-safe full outer join, implemented as a single aggregation.
    """
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    count_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )


def ranking_order(key: str, count: str = "n") -> list[Column]:
    return [F.desc(count), F.asc_nulls_last(key)]


def leader(key: str, count: str = "n") -> Column:
    """Return an aggregate expression for the group's top-ranked key. Expects non-null keys."""
    return F.min(F.struct(-F.col(count), key))[key]


def rank(
    counts: DataFrame,
    key: str,
    within: Sequence[str] = PER_BATCH,
    bounds: GroupBounds | None = None,
) -> DataFrame:
    """Add `pos`, the rank of each key within its group."""
    return with_row_number(counts, ranking_order(key), within, bounds)


def top_k(
    counts: DataFrame, key: str, k: int, within: Sequence[str] = PER_BATCH
) -> DataFrame:
    """Return the top `k` rows of each group without ranking the rest."""
    return first_k_per_group(counts, ranking_order(key), within, k)
