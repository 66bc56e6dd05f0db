"""Maintain document counts per product title. A retitled document is retracted from its old title and added to the new."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally import folders
from reviewtally.actions import cached, concurrently
from reviewtally.functions.clock import arrival_batch_id
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ordering import (
    GroupBounds,
    with_previous_row,
    with_running_sum,
)
from reviewtally.operators.ranking import count_by, outer_join_counts
from reviewtally.sinks.tables import Table, TriggerLog, quarantine
from reviewtally.sources.streams import read_recorded_feed_stream
from reviewtally.sources.tables import stored_reviews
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
from reviewtally.streaming.serving.review_store import parse_and_validate_reviews
from reviewtally.streaming.state import RunningTable

_TITLE_COLUMN = "reference_name"
_DOCUMENT_SCHEMA = "object_id STRING, reference_name STRING"
_NET_CHANGE_EXPR = "n_added - n_retracted"


def title_totals(spark: SparkSession, folder: str) -> RunningTable:
    """Return the table of current document counts per title. Titles with a zero count are omitted."""

    def merge_totals(totals: DataFrame) -> DataFrame:
        return outer_join_counts([_TITLE_COLUMN], totals).filter("total_n != 0")

    return RunningTable(
        spark,
        folder,
        "title_totals",
        "reference_name STRING, total_n BIGINT",
        merge_totals,
    )


def changelog(spark: SparkSession, folder: str) -> RestatedTable:
    """Return the table of additions, retractions and running totals per second and title."""
    schema = "batch_id BIGINT, reference_name STRING, n_added BIGINT, n_retracted BIGINT, total_n BIGINT"
    return RestatedTable(spark, folder, "changelog", schema)


def start_product_changelog(
    feed: DataFrame,
    folder: str,
    history: DataFrame,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Incrementally update `title_totals` and `changelog`, using the reviews in `history` as the initial snapshot.

    To handle out-of-order lines, each trigger computes its documents' title changes with and without the new lines
    and applies the delta. Looking up those documents scans all IDs, so use a long interval for a large store.
    """
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "product_changelog")
    totals_table = title_totals(spark, folder)
    changelog_table = changelog(spark, folder)
    quarantine_table = quarantine(spark, folder)
    metadata_schema = (
        "batch_id BIGINT, received_at TIMESTAMP_NTZ, line_id BIGINT, delivery INT"
    )
    snapshot_table = Table(spark, folder, "start", _DOCUMENT_SCHEMA)
    update_log = TriggerLog(
        spark, folder, "sent", f"{_DOCUMENT_SCHEMA}, {metadata_schema}"
    )
    if not folders.exists(spark, f"{folder}/progress/started"):
        snapshot_table.overwrite(history)
        totals_table.add(
            count_by(snapshot_table.read(), _TITLE_COLUMN, name="total_n"), 0
        )
        folders.touch(spark, f"{folder}/progress/started")

    def process_batch(lines: DataFrame, trigger: int) -> None:
        with folders.Steps(spark) as steps, cached(lines), concurrently(
            spark
        ) as submit:
            submit(quarantine_table.write, lines.filter("reason IS NOT NULL"), trigger)
            new_rows = steps.save(
                _get_latest_per_second(lines.filter("reason IS NULL"), "object_id")
            )
            id_lookup = Lookup(
                new_rows.select("object_id").distinct(), ["object_id"], steps.save
            )
            prior_updates = (
                update_log.read().filter(F.col("delivery") < trigger).drop("delivery")
            )
            existing_rows = steps.save(
                id_lookup.join_to(
                    prior_updates.unionByName(
                        snapshot_table.read(), allowMissingColumns=True
                    ),
                    "left_semi",
                )
            )
            submit(
                update_log.write,
                new_rows.withColumn("delivery", F.lit(trigger)),
                trigger,
            )

            delta = steps.save(_compute_changelog_delta(existing_rows, new_rows))
            totals_table.add(
                delta.withColumn("total_n", F.expr(_NET_CHANGE_EXPR)), trigger + 1
            )
            revision, _ = compute_trigger_revision(delta, trigger)
            if revision:
                existing_changes, revision = changelog_table.reopen_onwards(revision)
                merged_changes = outer_join_counts(
                    ["batch_id", _TITLE_COLUMN],
                    delta,
                    existing_changes.filter(revision.covers()).drop("total_n"),
                )
                changelog_table.restate(
                    _with_running_totals(
                        merged_changes.filter("n_added + n_retracted > 0"),
                        totals_table.read(),
                        revision,
                    ),
                    revision,
                )

    return start_job(
        parse_and_validate_reviews(feed).withColumn("batch_id", arrival_batch_id()),
        folder,
        process_batch,
        interval,
    )


def _get_latest_per_second(lines: DataFrame, key_column: str) -> DataFrame:
    latest = F.max(F.struct("received_at", "line_id", _TITLE_COLUMN)).alias("last")
    return (
        lines.groupBy(key_column, "batch_id")
        .agg(latest)
        .select(key_column, "batch_id", "last.*")
    )


def _compute_changelog_delta(
    existing_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return how `new_rows` change the additions and retractions per second and title. Snapshot rows sort first."""
    signed_rows = existing_rows.withColumn(
        "sign", F.explode(F.lit([-1, 1]))
    ).unionByName(new_rows.withColumn("sign", F.lit(1)))
    states = _get_latest_per_second(
        signed_rows.withColumn("version", F.struct("object_id", "sign")), "version"
    )
    transitions = with_previous_row(
        states,
        "version",
        ["batch_id"],
        GroupBounds(existing_rows.count() + new_rows.count()),
    )
    has_previous = F.col("previous").isNotNull()
    sign = F.col("version.sign")
    is_unchanged = has_previous & F.col("previous")[_TITLE_COLUMN].eqNullSafe(
        F.col(_TITLE_COLUMN)
    )
    changes = transitions.filter(F.col("batch_id").isNotNull() & ~is_unchanged)
    additions = changes.select("batch_id", _TITLE_COLUMN, sign.alias("n_added"))
    retractions = changes.filter(has_previous).select(
        "batch_id", f"previous.{_TITLE_COLUMN}", sign.alias("n_retracted")
    )
    return outer_join_counts(
        ["batch_id", _TITLE_COLUMN], additions, retractions
    ).filter("n_added != 0 OR n_retracted != 0")


def _with_running_totals(
    changes: DataFrame, final_totals: DataFrame, revision: Revision
) -> DataFrame:
    """Add a running `total_n` to all changes from a revision onward, deriving opening totals from `final_totals`."""
    net_changes = changes.withColumn("amount", F.expr(_NET_CHANGE_EXPR))
    closing_totals = outer_join_counts(
        [_TITLE_COLUMN],
        final_totals,
        net_changes.selectExpr(_TITLE_COLUMN, "amount", "1 AS n_changes"),
    ).filter("n_changes > 0")
    opening_totals = closing_totals.selectExpr(
        f"{revision.first - 1}L AS batch_id",
        _TITLE_COLUMN,
        "total_n - amount AS amount",
    )
    return with_running_sum(
        net_changes.unionByName(opening_totals, allowMissingColumns=True),
        _TITLE_COLUMN,
        "total_n",
        "amount",
    )


def product_count_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-second changes the feed makes to the stored product totals, counting each document once."""
    folder = run_available_now(
        start_product_changelog,
        read_recorded_feed_stream(spark, data_dir),
        history=stored_reviews(spark, data_dir),
    )
    return changelog(spark, folder).read()
