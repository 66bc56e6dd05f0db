"""Lookup joins that handle skewed keys and lookup tables of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from reviewtally.folders import checkpointed

BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_VALUE = 16
# Skew is measured per hash bucket instead of per key to keep the statistics small.
_HASH_BUCKETS = 16_384
# Each salted split of a bucket holds at most this many times the rows of an average bucket.
_BUCKETS_PER_SPLIT = 8


class Lookup:
    """A lookup table of scalar columns with one or a few rows per key, materialised by `save`, with a size estimate."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        save: Callable[[DataFrame], DataFrame] = checkpointed,
    ):
        self.rows = save(df)
        self.keys = list(keys)
        var_length_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, StringType | BinaryType)
        ]
        stats = self.rows.agg(
            F.count("*"), *(F.sum(F.octet_length(name)) for name in var_length_cols)
        ).collect()[0]
        self.count = stats[0]
        n_bytes = self.count * len(df.columns) * _BYTES_PER_VALUE + sum(
            size or 0 for size in stats[1:]
        )
        self.is_small = n_bytes <= BROADCAST_BYTES

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table with an `inner`, `left`, `left_semi` or `left_anti` join.

        A small lookup is broadcast. Otherwise rows with skewed keys are salted by a hash of all their
        columns, so duplicate rows should be pre-aggregated or given a unique id first.
        """
        if self.is_small:
            return df.join(F.broadcast(self.rows), self.keys, how)
        return salted_join(df, self.rows, self.keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join like `Lookup.join_to` to a lookup of any size and schema, salting skewed keys to spread them across tasks.

    Detecting skew takes a pass over `df`, unless `counts` provides the row `count` of every potentially skewed key.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS))
    if counts is None:
        counts = df.select(bucket.alias("_slot"), F.lit(1).alias("count"))
    else:
        counts = counts.select(bucket.alias("_slot"), "count")
    skewed_buckets = F.broadcast(_find_skewed_buckets(counts))
    n_splits = F.coalesce("_shares", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        bucketed = side.withColumn("_slot", bucket).join(
            skewed_buckets, "_slot", "left"
        )
        return bucketed.select(*side.columns, salt.alias("_salt"))

    salted = add_salt(df, F.pmod(F.xxhash64(*df.columns), n_splits))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_splits - 1)))
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_skewed_buckets(counts: DataFrame) -> DataFrame:
    """Return the oversized hash buckets and the number of splits each needs."""
    bucket_counts = checkpointed(
        counts.groupBy("_slot").agg(F.sum("count").alias("count"))
    )
    total_rows = bucket_counts.agg(F.sum("count")).collect()[0][0] or 0
    rows_per_split = max(1, total_rows * _BUCKETS_PER_SPLIT // _HASH_BUCKETS)
    return bucket_counts.select(
        "_slot", F.ceil(F.col("count") / rows_per_split).alias("_shares")
    ).filter("_shares > 1")
