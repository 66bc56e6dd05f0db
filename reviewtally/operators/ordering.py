"""Row numbers, running maxima and sums, and lag for groups of any size.

A window function sorts each group in a single task. These operators instead split the rows into evenly sized
range partitions, process each one, and carry only a summary of it into the next. Callers that can bound the
group size can pass `bounds` to use the cheaper window function when it is safe.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtally.folders import checkpointed
from reviewtally.operators.lookups import Lookup

ONE_TASK_ROWS = 250_000

_BATCHES_PER_BLOCK = 65_536

SortOrder = Sequence[Column | str]


class GroupBounds(NamedTuple):
    """Upper bounds on the rows per group and, if known, on the number of groups."""

    rows: int
    groups: int | None = None


def _fits_one_task(bounds: GroupBounds | None) -> bool:
    return bounds is not None and bounds.rows <= ONE_TASK_ROWS


def repartition_groups(
    df: DataFrame,
    within: Sequence[str],
    order: SortOrder,
    bounds: GroupBounds | None = None,
) -> DataFrame:
    """Repartition so that each group spans as few partitions as its size allows, as needed for a partitioned write.

    The partition count is set explicitly. Coalescing by size would give one task many small directories to write.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not _fits_one_task(bounds):
        return df.repartitionByRange(n_partitions, *within, *order)
    return (
        df.repartition(min(n_partitions, bounds.groups or n_partitions), *within)
        if within
        else df
    )


def _range_partition_and_sort(
    df: DataFrame, within: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition and sort, adding the partition id `_range` and a `_row` id that is consecutive within it.

    Partition boundaries are sampled, so the result is checkpointed: every later pass must see the same partitions.
    """
    partitioned = repartition_groups(df, within, order).sortWithinPartitions(
        *within, *order
    )
    return checkpointed(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def with_row_number(
    df: DataFrame,
    order: SortOrder,
    within: Sequence[str] = (),
    bounds: GroupBounds | None = None,
) -> DataFrame:
    """Add `pos`, the 1-based row number within each group. `order` should leave no ties."""
    if _fits_one_task(bounds):
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        return repartition_groups(df, within, order, bounds).withColumn(
            "pos", row_number.cast("long")
        )

    partitioned = _range_partition_and_sort(df, within, order)
    stats = partitioned.groupBy(*within, "_range").agg(
        F.count("*").alias("_size"), F.max("_row").alias("_last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_range")
    )
    offsets = stats.select(
        *within, "_range", (cumulative_count - F.col("_last")).alias("_shift")
    )
    with_offsets = Lookup(offsets, [*within, "_range"]).join_to(partitioned)
    return with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("pos")
    )


def first_k_per_group(
    df: DataFrame, order: SortOrder, within: Sequence[str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their row number as `pos`.

    Below the window group limit threshold, Spark limits each group to `k` rows per task before the shuffle.
    """
    if k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            "pos", F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        )
    else:
        numbered = with_row_number(df, order, within)
    return numbered.filter(F.col("pos") <= k).withColumn(
        "pos", F.col("pos").cast("long")
    )


def with_previous_row(
    df: DataFrame, key: str, order: SortOrder, bounds: GroupBounds | None = None
) -> DataFrame:
    """Add `previous`, a struct of the preceding row with the same non-null `key`."""
    row = F.struct(*df.columns)
    if _fits_one_task(bounds):
        return df.withColumn(
            "previous", F.lag(row).over(Window.partitionBy(key).orderBy(*order))
        )

    partitioned = _range_partition_and_sort(df, [key], order)
    # One row per partition, so the size is bounded by the number of shuffle partitions.
    last_rows = partitioned.groupBy("_range").agg(F.max_by(row, "_row").alias("_end"))
    boundaries = last_rows.select(
        "_range", F.lag("_end").over(Window.orderBy("_range")).alias("_border")
    )
    lag_in_partition = F.lag(row).over(
        Window.partitionBy("_range", key).orderBy("_row")
    )
    lag_across_boundary = F.when(F.col("_border")[key] == F.col(key), F.col("_border"))
    with_boundaries = partitioned.join(F.broadcast(boundaries), "_range")
    return with_boundaries.select(
        *df.columns, F.coalesce(lag_in_partition, lag_across_boundary).alias("previous")
    )


def with_preceding_max(batches: DataFrame, **columns: str) -> DataFrame:
    """Add the maximum of each given column over all earlier batches. Expects one row per `batch_id`.

    Each keyword argument maps an output column name to its source column.
    """
    with_block = batches.withColumn(
        "_block", F.floor(F.col("batch_id") / _BATCHES_PER_BLOCK)
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_maxima = with_block.groupBy("_block").agg(
        *(F.max(source).alias(name) for name, source in columns.items())
    )
    preceding_maxima = block_maxima.withColumns(
        {name: F.max(name).over(preceding_blocks) for name in columns}
    )
    maxima = {
        name: F.greatest(name, F.max(source).over(preceding_rows))
        for name, source in columns.items()
    }
    return (
        with_block.join(preceding_maxima, "_block").withColumns(maxima).drop("_block")
    )


def with_running_sum(
    batches: DataFrame, key: str, name: str, amount: Column | str
) -> DataFrame:
    """Add column `name`, the inclusive running sum of `amount` per `key`. Expects one row per `batch_id` and `key`.

    Sums are computed in blocks of batches, so a key present in every batch for years is still spread across tasks.
    """
    # Wrap the key in a struct to make the join null-safe.
    block_keys = {
        "_key": F.struct(key),
        "_block": F.floor(F.col("batch_id") / _BATCHES_PER_BLOCK),
    }
    with_block = batches.withColumns(block_keys)
    preceding_sum = F.sum("_sum").over(
        Window.partitionBy("_key").orderBy("_block")
    ) - F.col("_sum")
    offsets = (
        with_block.groupBy(*block_keys)
        .agg(F.sum(amount).alias("_sum"))
        .withColumn("_sum", preceding_sum)
    )
    running_sum = F.col("_sum") + F.sum(amount).over(
        Window.partitionBy(*block_keys).orderBy("batch_id")
    )
    return with_block.join(offsets, list(block_keys)).select(
        *batches.columns, running_sum.alias(name)
    )
