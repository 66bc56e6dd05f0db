"""Track changes to the top of the product ranking from one second to the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.actions import cached, concurrently
from reviewtally.operators.ordering import with_preceding_max
from reviewtally.operators.ranking import sum_counts, count_by, top_k
from reviewtally.operators.tallies import parse_titled_lines
from reviewtally.sinks.tables import TriggerLog
from reviewtally.sources.streams import read_recorded_feed_stream
from reviewtally.streaming.restating import (
    RestatedTable,
    Revision,
    compute_trigger_revision,
)
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    run_available_now,
    start_job,
)
from reviewtally.streaming.state import TriggerState

_COUNTS_SCHEMA = "batch_id BIGINT, reference_name STRING, n BIGINT"
_CHANGES_SCHEMA = "batch_id BIGINT, reference_name STRING, old_pos BIGINT, new_pos BIGINT, movement STRING"


def board_changes(top_k_df: DataFrame) -> DataFrame:
    """Return the titles whose rank differs between each batch's top k and that of the previous available batch."""
    ranked_titles = F.array_sort(F.collect_list(F.struct("pos", "reference_name")))[
        "reference_name"
    ]
    leaderboards_df = top_k_df.groupBy("batch_id").agg(
        F.struct("batch_id", ranked_titles.alias("titles")).alias("board")
    )
    old_titles = F.coalesce("earlier.titles", F.array())
    new_titles = F.col("board.titles")
    title = F.col("reference_name")
    old_pos = F.col("old_pos")
    new_pos = F.col("new_pos")
    movement = (
        F.when(old_pos.isNull(), "entered")
        .when(new_pos.isNull(), "left")
        .when(new_pos < old_pos, "up")
        .otherwise("down")
    )
    return (
        with_preceding_max(leaderboards_df, earlier="board")
        .withColumn("reference_name", F.explode(F.array_union(new_titles, old_titles)))
        .withColumn("old_pos", F.nullifzero(F.array_position(old_titles, title)))
        .withColumn("new_pos", F.nullifzero(F.array_position(new_titles, title)))
        .filter(~old_pos.eqNullSafe(new_pos))
        .select(
            "batch_id",
            "reference_name",
            "old_pos",
            "new_pos",
            movement.alias("movement"),
        )
    )


def all_changes(spark: SparkSession, folder: str) -> RestatedTable:
    """Return the table of per-second rank changes, reflecting all lines processed so far."""
    return RestatedTable(spark, folder, "changes", _CHANGES_SCHEMA)


def sent_changes(spark: SparkSession, folder: str) -> TriggerLog:
    """Return the append-only changelog that viewers apply. Each closed batch's changes are written once."""
    return TriggerLog(spark, folder, "sent_changes", _CHANGES_SCHEMA)


def start_board_changes(
    feed: DataFrame, folder: str, k: int = 3, interval: TriggerInterval = EVERY_SECOND
) -> StreamingQuery:
    """Publish changes to the top `k` titles. A one-second batch closes once a later batch has a line.

    Late lines still count toward their original batch, and `all_changes` is restated. Viewers cannot retract
    a change, so `sent_changes` is always computed against the last emitted leaderboard.
    """
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "board_changes", k=k)
    changes_table = all_changes(spark, folder)
    changelog = sent_changes(spark, folder)
    counts_table = RestatedTable(spark, folder, "second_counts", _COUNTS_SCHEMA)
    leaderboard_state = TriggerState(
        spark, folder, "last_board", f"{_COUNTS_SCHEMA}, pos BIGINT"
    )
    batch_id = F.col("batch_id")

    def emit_changes(top_k_df: DataFrame, revision: Revision) -> None:
        last_emitted_df = leaderboard_state.received(revision.trigger)
        is_pending = F.coalesce(
            batch_id > F.lit(last_emitted_df.agg(F.max(batch_id)).first()[0]),
            F.lit(True),
        )
        leaderboards_df = last_emitted_df.unionByName(
            top_k_df.filter(is_pending & (batch_id < revision.last))
        )
        changelog.write(
            board_changes(leaderboards_df).filter(is_pending), revision.trigger
        )
        leaderboard_state.pass_on(
            leaderboards_df.filter(
                batch_id == F.lit(leaderboards_df.agg(F.max(batch_id)).first()[0])
            ),
            revision.trigger,
        )

    def process_trigger(lines_df: DataFrame, trigger: int) -> None:
        with cached(count_by(lines_df, "batch_id", "reference_name")) as new_counts_df:
            revision, _ = compute_trigger_revision(new_counts_df, trigger)
            if not revision:
                leaderboard_state.pass_on(leaderboard_state.received(trigger), trigger)
                return
            existing_df, extended_revision = counts_table.reopen_onwards(revision)
            counts_df = sum_counts(
                new_counts_df.union(existing_df), "batch_id", "reference_name"
            )
            with cached(
                top_k(counts_df, "reference_name", k)
            ) as top_k_df, concurrently(spark) as submit:
                submit(counts_table.restate, counts_df, revision)
                submit(
                    changes_table.restate, board_changes(top_k_df), extended_revision
                )
                emit_changes(top_k_df, extended_revision)

    return start_job(
        parse_titled_lines(feed).select("batch_id", "reference_name"),
        folder,
        process_trigger,
        interval,
    )


def stream_top_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries, exits and rank changes in the top three products, so viewers do not need full rankings."""
    return all_changes(
        spark,
        run_available_now(
            start_board_changes, read_recorded_feed_stream(spark, data_dir)
        ),
    ).read()
