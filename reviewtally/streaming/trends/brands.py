"""Brand trends in the live feed: running totals and lift relative to historical reviews."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.actions import cached
from reviewtally.functions.brands import BRANDS
from reviewtally.operators.branding import fill_missing_brands, with_brand
from reviewtally.operators.history import filter_titled_reviews
from reviewtally.operators.ordering import (
    GroupBounds,
    repartition_groups,
    with_row_number,
    with_running_sum,
)
from reviewtally.operators.ranking import sum_counts, count_by, ranking_order
from reviewtally.operators.tallies import BRAND
from reviewtally.sources.streams import read_recorded_feed_stream
from reviewtally.sources.tables import stored_reviews
from reviewtally.streaming.restating import RestatedTable, compute_trigger_revision
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)

_COUNTS_SCHEMA = "batch_id BIGINT, brand STRING, n BIGINT"


def standings(spark: SparkSession, folder: str) -> RestatedTable:
    """Return the table of line count, running total and rank by that total, per second and brand."""
    return RestatedTable(
        spark, folder, "standings", f"{_COUNTS_SCHEMA}, total_n BIGINT, pos BIGINT"
    )


def compute_cumulative_brand_rankings(
    counts: DataFrame, n_batches: int | None = None
) -> DataFrame:
    """Compute the running total and rank after each batch for every brand seen so far, from per-batch counts."""
    totals = with_running_sum(
        fill_missing_brands(counts, ["batch_id"]), "brand", "total_n", "n"
    ).filter("total_n > 0")
    return with_row_number(
        totals,
        ranking_order("brand", "total_n"),
        ["batch_id"],
        GroupBounds(len(BRANDS), n_batches),
    )


def start_running_totals(
    feed: DataFrame, folder: str, interval: TriggerInterval = EVERY_SECOND
) -> StreamingQuery:
    """Incrementally update `standings`.

    To handle out-of-order lines, each trigger starts from the last totals before its earliest line and
    restates all subsequent batches.
    """
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "running_totals")
    table = standings(spark, folder)

    def process_batch(lines: DataFrame, trigger: int) -> None:
        with cached(count_by(lines, "batch_id", "brand")) as new_counts:
            revision, _ = compute_trigger_revision(new_counts, trigger)
            if revision:
                existing_rows, revision = table.reopen_onwards(revision)
                count_or_opening_total = (
                    F.when(revision.covers(), F.col("n"))
                    .otherwise(F.col("total_n"))
                    .alias("n")
                )
                counts = sum_counts(
                    new_counts.union(
                        existing_rows.select(
                            "batch_id", "brand", count_or_opening_total
                        )
                    ),
                    "batch_id",
                    "brand",
                )
                table.restate(
                    compute_cumulative_brand_rankings(counts, revision.n_batches + 1),
                    revision,
                )

    return start_job(
        BRAND.accepted(feed).select("batch_id", "brand"),
        folder,
        process_batch,
        interval,
    )


def stream_running_brand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative brand ranking after each second of the recorded feed."""
    return standings(
        spark,
        run_available_now(
            start_running_totals, read_recorded_feed_stream(spark, data_dir)
        ),
    ).read()


def brand_lifts(spark: SparkSession, folder: str) -> RestatedTable:
    """Return the table of live share, historical share and lift (their ratio), per second and brand."""
    schema = f"{_COUNTS_SCHEMA}, live_share DOUBLE, stored_share DOUBLE, lift DOUBLE"
    return RestatedTable(spark, folder, "lifts", schema)


def start_brand_lifts(
    feed: DataFrame,
    folder: str,
    history: DataFrame,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Incrementally update `brand_lifts`. `history` is read once to compute each brand's historical share."""
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "brand_lifts")
    table = brand_lifts(spark, folder)
    historical_counts = dict(
        count_by(with_brand(filter_titled_reviews(history)), "brand").collect()
    )
    historical_shares = [
        (
            historical_counts[brand] / sum(historical_counts.values())
            if brand in historical_counts
            else 0.0
        )
        for brand in BRANDS
    ]
    share_columns = {
        "live_share": F.col("n") / F.sum("n").over(Window.partitionBy("batch_id")),
        "stored_share": F.map_from_arrays(F.lit(BRANDS), F.lit(historical_shares))[
            F.col("brand")
        ],
    }

    def process_batch(lines: DataFrame, trigger: int) -> None:
        with cached(count_by(lines, "batch_id", "brand")) as new_counts:
            revision, _ = compute_trigger_revision(new_counts, trigger)
            if revision:
                counts = sum_counts(
                    new_counts.union(
                        table.before(revision).select(*new_counts.columns)
                    ),
                    "batch_id",
                    "brand",
                )
                bounds = GroupBounds(len(BRANDS), revision.n_batches)
                shares = repartition_groups(
                    counts, ["batch_id"], ["brand"], bounds
                ).withColumns(share_columns)
                table.restate(
                    shares.withColumn(
                        "lift", F.try_divide("live_share", "stored_share")
                    ),
                    revision,
                )

    return start_job(
        BRAND.accepted(feed).select("batch_id", "brand"),
        folder,
        process_batch,
        interval,
    )


def stream_brand_share_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's share per second with its historical share. Lift above 1 means above-average interest."""
    folder = run_available_now(
        start_brand_lifts,
        read_recorded_feed_stream(spark, data_dir),
        history=stored_reviews(spark, data_dir),
    )
    return brand_lifts(spark, folder).read()
