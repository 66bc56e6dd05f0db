"""Recover reviews from a product leaderboard's quarantine table."""

from pyspark.sql import DataFrame, SparkSession

from reviewtally.folders import checkpointed
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ranking import rank, outer_join_counts
from reviewtally.operators.salvage import recover_titles
from reviewtally.operators.tallies import PRODUCT
from reviewtally.sinks.tables import quarantine, save
from reviewtally.sources.streams import read_recorded_feed_stream
from reviewtally.streaming.leaderboards.publishing import (
    QUARANTINE,
    Leaderboard,
    start_leaderboard,
)
from reviewtally.streaming.runner import run_available_now


def recover_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the product rankings in `folder` using titles recovered from quarantined lines.

    Writes `recovered_titles`, `corrected_rankings` (affected batches only) and `still_quarantined` (unrecoverable
    lines). Recovery is idempotent and only reads the streaming job's tables, so the job can keep running.
    Returns the rankings for all batches, corrected or not.
    """
    quarantined_df = quarantine(spark, folder).read()
    published_df = Leaderboard(spark, folder, PRODUCT).counts()
    published_df = published_df.selectExpr(
        "batch_id", "pos", PRODUCT.key, "n", "0L AS n_recovered"
    )
    recovered_df = save(recover_titles(quarantined_df), folder, "recovered_titles")
    save(
        quarantined_df.join(recovered_df, "line_id", "left_anti"),
        folder,
        "still_quarantined",
    )

    affected_batches = Lookup(recovered_df.select("batch_id").distinct(), ["batch_id"])
    increments_df = recovered_df.selectExpr(
        "batch_id", PRODUCT.key, "1L AS n", "1L AS n_recovered"
    )
    counts_df = outer_join_counts(
        ["batch_id", PRODUCT.key],
        increments_df,
        affected_batches.join_to(published_df, "left_semi").drop("pos"),
    )
    corrected_df = save(
        rank(checkpointed(counts_df), PRODUCT.key), folder, "corrected_rankings"
    )
    return affected_batches.join_to(published_df, "left_anti").unionByName(corrected_df)


def recover_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product rankings, corrected with reviews recovered from truncated or array-wrapped lines."""
    feed = read_recorded_feed_stream(spark, data_dir)
    return recover_quarantine(
        spark,
        run_available_now(
            start_leaderboard, feed, tally=PRODUCT, on_bad_line=QUARANTINE, sinks=[]
        ),
    )
