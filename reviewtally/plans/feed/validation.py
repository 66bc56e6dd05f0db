"""Two strategies for invalid lines: quarantine them, or fail the batch that contains them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally import schemas
from reviewtally.folders import Steps, new_work_dir
from reviewtally.functions.clock import arrival_batch_id
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.tallies import (
    BRAND,
    COUNT_SPECS,
    CountSpec,
    parse_with_count_keys,
)
from reviewtally.sinks.tables import Table, save
from reviewtally.sources.tables import feed_lines

_BATCH_KEYS = ["job", "batch_id"]


def split_valid_and_rejected_lines(
    lines: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write lines that are valid for every job and rejected lines to separate tables, and return both.

    Both are written in one pass as sibling partitions, overwriting any previous run. Only the brand
    validation is applied, because it is the strictest and so covers all jobs.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    validated = BRAND.check(lines).drop(BRAND.key).withColumn("verdict", status)
    validated.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("verdict").parquet(f"{output_dir}/checked_lines")

    def read_partition(value: str, extra_schema: str) -> DataFrame:
        return Table(
            lines.sparkSession,
            output_dir,
            f"checked_lines/verdict={value}",
            f"{schemas.FEED_SCHEMA}, {extra_schema}",
        ).read()

    return read_partition("accepted", "batch_id BIGINT"), read_partition(
        "rejected", "batch_id BIGINT, reason STRING"
    )


def _explode_lines_by_job(lines: DataFrame) -> DataFrame:
    """Return one row per line and `job` with its `batch_id` and `key`. `bad` holds the line if it is rejected."""

    def build_job_struct(spec: CountSpec) -> Column:
        job = F.lit(spec.name).alias("job")
        key = F.col(spec.key).alias("key")
        return F.struct(job, key, spec.reject_reason().alias("reason"))

    bad_line = F.when(
        F.col("reason").isNotNull(),
        F.struct("received_at", "line_id", "reason", "raw_line"),
    )
    return (
        parse_with_count_keys(lines)
        .withColumn("batch_id", arrival_batch_id())
        .select("*", F.inline(F.array(*map(build_job_struct, COUNT_SPECS))))
        .select("job", "batch_id", "key", bad_line.alias("bad"))
    )


def count_total_and_bad_lines(lines: DataFrame) -> DataFrame:
    """Count total (`n`) and bad (`n_bad`) lines per job, batch and key, keeping the earliest `bad` line."""
    count_exprs = F.count("*").alias("n"), F.count("bad").alias("n_bad")
    # Pre-aggregate by the bad line so the full scan uses hash aggregation, which min() over a struct cannot.
    partial_counts = (
        _explode_lines_by_job(lines)
        .groupBy(*_BATCH_KEYS, "key", "bad")
        .agg(*count_exprs)
    )
    return _aggregate_validation_counts(partial_counts, *_BATCH_KEYS, "key")


def _aggregate_validation_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"), F.min("bad").alias("bad")
    )


def validate_batches(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate each one-second batch for each job and return the results. A single bad line fails the batch.

    Writes a `counts` table for the batches that passed, and a `failures` table with each failed batch's
    first bad line and its rejection reason.
    """
    passed = F.col("n_bad") == 0
    with Steps(lines.sparkSession) as steps:
        counts = steps.save(count_total_and_bad_lines(lines))
        batch_results = save(
            _aggregate_validation_counts(counts, *_BATCH_KEYS), output_dir, "verdicts"
        )
        failures = save(
            batch_results.filter(~passed).select(*_BATCH_KEYS, "n_bad", "bad.*"),
            output_dir,
            "failures",
        )
        failed_batches = Lookup(failures.select(*_BATCH_KEYS), _BATCH_KEYS, steps.save)
        save(
            failed_batches.join_to(
                counts.select(*_BATCH_KEYS, "key", "n"), "left_anti"
            ),
            output_dir,
            "counts",
        )
    first_bad_line_id = F.col("bad.line_id").alias("first_bad_line_id")
    return batch_results.select(
        *_BATCH_KEYS,
        F.col("n").alias("n_lines"),
        "n_bad",
        first_bad_line_id,
        passed.alias("passed"),
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and rejected lines, and return the rejected ones with their raw text and reason."""
    _, rejected_lines = split_valid_and_rejected_lines(
        feed_lines(spark, data_dir), new_work_dir(spark, "quarantine")
    )
    return rejected_lines.select("line_id", "batch_id", "reason", "raw_line")


def strict_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches each leaderboard job would drop if one bad line failed its whole batch."""
    return validate_batches(
        feed_lines(spark, data_dir), new_work_dir(spark, "validation")
    )
