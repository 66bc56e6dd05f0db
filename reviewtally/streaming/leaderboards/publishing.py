"""The leaderboard output table and the streaming job that maintains it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewtally.actions import cached, concurrently
from reviewtally.functions.text import rank_line
from reviewtally.operators.ordering import GroupBounds, repartition_groups
from reviewtally.operators.ranking import sum_counts, rank
from reviewtally.operators.tallies import (
    CountSpec,
    counts_with_rejects,
    extract_rejects,
)
from reviewtally.sinks.displays import print_batch_previews
from reviewtally.sinks.tables import quarantine
from reviewtally.streaming.restating import RestatedTable, Revision
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    TriggerInterval,
    claim_output_folder,
    start_job,
)

FAIL = "fail"
QUARANTINE = "quarantine"
BAD_LINE_POLICIES = (FAIL, QUARANTINE)

# Callback that receives the complete rankings for a range of batches.
Sink = Callable[[DataFrame, Revision], None]


class BadLineError(ValueError):
    """Raised when a line cannot be counted and the bad line policy is `FAIL`."""


class Leaderboard(RestatedTable):
    """Table of per-batch counts for one `CountSpec`.

    A ranked spec adds `pos` and the `rank_line` that viewers display. If the spec sets `line_end`, each batch
    ends with a marker row with a null count, so concatenating its lines in order gives the exact viewer message.
    """

    def __init__(self, spark: SparkSession, folder: str, tally: CountSpec):
        counts_schema = f"{tally.key} STRING, n BIGINT"
        row_schema = (
            f"pos BIGINT, {counts_schema}, rank_line STRING"
            if tally.ranked
            else counts_schema
        )
        super().__init__(
            spark, folder, f"{tally.name}_counts", f"batch_id BIGINT, {row_schema}"
        )
        self._tally = tally

    def counts(self) -> DataFrame:
        """Return the published rows, excluding end markers."""
        return self.read().filter(F.col("n").isNotNull())

    def add(
        self,
        new_counts_df: DataFrame,
        revision: Revision,
        max_new_rows: int,
        sinks: Sequence[Sink] = (),
    ) -> None:
        """Merge a trigger's counts by batch and key (at most `max_new_rows` rows) and publish their batch range.

        Batches with data from earlier triggers are republished with their updated totals. The output is
        computed once, then written to the table and to each sink in order.
        """
        columns = ["batch_id", self._tally.key, "n"]
        existing_df, bounds = self.reopen(revision, max_new_rows)
        counts_df = new_counts_df.select(*columns)
        if bounds.rows > max_new_rows:
            counts_df = sum_counts(
                counts_df.union(existing_df.filter("n IS NOT NULL").select(*columns)),
                *columns[:2],
            )
        with cached(self.arrange(counts_df, bounds)) as output_df:
            for sink in (self.restate, *sinks):
                sink(output_df, revision)

    def arrange(
        self, counts_df: DataFrame, bounds: GroupBounds | None = None
    ) -> DataFrame:
        """Build the output rows from the complete counts for a set of batches."""
        tally = self._tally
        if tally.most_keys:
            bounds = GroupBounds(tally.most_keys, bounds.groups if bounds else None)
        if not tally.ranked:
            return repartition_groups(counts_df, ["batch_id"], [tally.key], bounds)
        ranked_df = rank(counts_df, tally.key, bounds=bounds)
        formatted_df = ranked_df.withColumn(
            "rank_line", rank_line(tally.key, tally.line_end)
        )
        return (
            self._with_end_markers(formatted_df) if tally.line_end else formatted_df
        ).select(*self.columns)

    def _with_end_markers(self, ranked_df: DataFrame) -> DataFrame:
        """Append an end marker to each batch by exploding its last row, which keeps the batch in one task and file."""
        key_col = self._tally.key
        row = F.struct(*self.columns)
        null_cols = [F.lit(None).alias(key_col), F.lit(None).alias("n")]
        marker = F.struct(
            "batch_id",
            F.expr("pos + 1 AS pos"),
            *null_cols,
            F.lit(self._tally.line_end).alias("rank_line"),
        )
        is_last = F.col("pos") == F.max("pos").over(Window.partitionBy("batch_id"))
        rows = F.when(is_last, F.array(row, marker)).otherwise(F.array(row))
        return ranked_df.select(rows.alias("rows")).select(F.inline("rows"))


def make_console_sink(tally: CountSpec) -> Sink:
    """Create a sink that prints the first rows of each batch."""
    return lambda df, revision: print_batch_previews(
        df, tally.key, tally.preview_rows, revision.n_batches
    )


def start_leaderboard(
    feed: DataFrame,
    folder: str,
    tally: CountSpec,
    batch_seconds: int = 1,
    on_bad_line: str = FAIL,
    sinks: Sequence[Sink] | None = None,
    interval: TriggerInterval = EVERY_SECOND,
) -> StreamingQuery:
    """Count feed lines by `tally` in arrival-time batches and publish each batch to a `Leaderboard`.

    Each published batch is also passed to `sinks`, which default to a console preview. Depending on `on_bad_line`,
    a bad line is either quarantined or fails the job before any output from its trigger is published.
    """
    if on_bad_line not in BAD_LINE_POLICIES:
        raise ValueError(
            f"on_bad_line must be one of {BAD_LINE_POLICIES}, not {on_bad_line!r}"
        )
    if batch_seconds < 1:
        raise ValueError(f"batch_seconds must be at least 1, not {batch_seconds}")
    spark = feed.sparkSession
    claim_output_folder(
        spark, folder, "leaderboard", by=tally.name, batch_seconds=batch_seconds
    )
    leaderboard = Leaderboard(spark, folder, tally)
    quarantine_table = quarantine(spark, folder)
    output_sinks = [make_console_sink(tally)] if sinks is None else sinks
    is_bad = F.col("bad").isNotNull()
    valid_batch_id = F.when(~is_bad, F.col("batch_id"))
    summary_aggs = [
        F.min(valid_batch_id),
        F.max(valid_batch_id),
        F.count(valid_batch_id),
        F.count("bad"),
    ]

    def process_trigger(lines_df: DataFrame, trigger: int) -> None:
        with cached(
            counts_with_rejects(lines_df, tally.key)
        ) as counts_df, concurrently(spark) as submit:
            first_batch_id, last_batch_id, n_counts, n_bad = counts_df.agg(
                *summary_aggs
            ).collect()[0]
            if n_bad:
                bad_lines_df = extract_rejects(counts_df)
                if on_bad_line == FAIL:
                    bad_row = bad_lines_df.orderBy("received_at", "line_id").first()
                    raise BadLineError(
                        f"{bad_row.reason}: line {bad_row.line_id}, batch {bad_row.batch_id}: {bad_row.raw_line!r}"
                    )
                submit(quarantine_table.write, bad_lines_df, trigger)
            if n_counts:
                leaderboard.add(
                    counts_df.filter(~is_bad),
                    Revision(trigger, first_batch_id, last_batch_id),
                    n_counts,
                    output_sinks,
                )

    return start_job(
        tally.check(feed, batch_seconds), folder, process_trigger, interval
    )
