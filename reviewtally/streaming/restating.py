"""Tables keyed by batch that handle out-of-order data by restating the batches each trigger affects."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import itemgetter, or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally import folders
from reviewtally.operators.ordering import GroupBounds
from reviewtally.sinks.tables import Table

_MAX_BATCH_ID = 2**62
_RECENT_PARTS = 32


class Revision(NamedTuple):
    """The inclusive range of batches, `first` to `last`, that a trigger reads and rewrites."""

    trigger: int
    first: int
    last: int

    def widened(self, before: int = 0, after: int = 0) -> "Revision":
        return self._replace(first=self.first - before, last=self.last + after)

    def covers(self, column: str = "batch_id") -> Column:
        return F.col(column).between(self.first, self.last)

    @property
    def n_batches(self) -> int:
        return self.last - self.first + 1


def compute_trigger_revision(
    new_rows: DataFrame, trigger: int
) -> tuple[Revision | None, int]:
    """Return the `batch_id` range of a trigger's rows (None if there are none) and the row count."""
    first, last, n_rows = new_rows.agg(
        F.min("batch_id"), F.max("batch_id"), F.count("*")
    ).collect()[0]
    return Revision(trigger, first, last) if n_rows else None, n_rows


class RestatedTable(Table):
    """A table where each trigger writes one range of batches, of any length, to a single partition directory.

    Where ranges overlap, the later trigger takes precedence. Retries are idempotent: a retried trigger rereads the
    same earlier rows and overwrites only its own partition. A trigger's cost scales with its range, which is small
    when the feed is roughly in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        by: str = "batch_id",
    ):
        super().__init__(spark, folder, name, schema)
        self._schema, self._by = schema, by
        self._own = folders.StateDirManager(spark)
        # Cache the recent partitions and the highest batch ID of the older ones to avoid most directory listings.
        self._recent: list[Revision] = []
        self._older_reach = _MAX_BATCH_ID

    def restate(self, df: DataFrame, revision: Revision) -> None:
        """Overwrite all batches in the revision's range with the rows of `df` in that range."""
        folder = self._own.create(self._folder(revision))
        self._write(df.filter(revision.covers(self._by)), folder)
        folders.touch(self.spark, f"{folder}/_complete")
        prior_parts = self._parts_before(revision)
        # The previous trigger can no longer be retried, so the partitions it superseded are safe to delete.
        superseded = [
            part
            for part in prior_parts[:-1]
            if prior_parts[-1].first <= part.first and part.last <= prior_parts[-1].last
        ]
        self._own.remove(*map(self._folder, superseded))
        self._remember(
            [*(part for part in prior_parts if part not in superseded), revision]
        )

    def before(self, revision: Revision) -> DataFrame:
        """Return the rows in the revision's range as they were before its trigger."""
        return self._visible(self._parts_before(revision), revision)

    def reopen(
        self, revision: Revision, n_new_rows: int
    ) -> tuple[DataFrame, GroupBounds]:
        """Return the revision's existing rows and the batch size bounds after adding `n_new_rows` rows."""
        existing_rows = self.before(revision)
        n_existing_rows = 0 if existing_rows is self._no_rows else existing_rows.count()
        return existing_rows, GroupBounds(
            n_new_rows + n_existing_rows, revision.n_batches
        )

    def reopen_onwards(self, revision: Revision) -> tuple[DataFrame, Revision]:
        """Return the rows needed to recompute cumulative results, and the revision extended over all later batches.

        These are the existing rows in the extended range, plus those of the last non-empty batch preceding it.
        """
        parts = self._parts_before(revision)
        revision = revision._replace(
            last=max([revision.last, *(part.last for part in parts)])
        )
        for lookback in (2, 16, 4_096, _MAX_BATCH_ID):
            preceding_rows = self.before(
                revision._replace(
                    first=revision.first - lookback, last=revision.first - 1
                )
            )
            if (
                preceding_rows is not self._no_rows
                and (
                    previous_batch_id := preceding_rows.agg(F.max(self._by)).collect()[
                        0
                    ][0]
                )
                is not None
            ):
                return self.before(revision._replace(first=previous_batch_id)), revision
        return self.before(revision), revision

    def read(self) -> DataFrame:
        parts = self._parts()
        if parts and not folders.exists(
            self.spark, f"{self._folder(parts[-1])}/_complete"
        ):
            parts.pop()
        return self._visible(
            parts, Revision(_MAX_BATCH_ID, -_MAX_BATCH_ID, _MAX_BATCH_ID)
        )

    def _folder(self, part: Revision) -> str:
        return f"{self.path}/part={_revision_dir_name(part)}"

    def _parts(self) -> list[Revision]:
        names = (
            name
            for name in folders.list_dir(self.spark, self.path)
            if name.startswith("part=")
        )
        return sorted(
            Revision(*map(int, name.removeprefix("part=").split("_"))) for name in names
        )

    def _parts_before(self, revision: Revision) -> list[Revision]:
        """Return earlier triggers' partitions in order, including at least all that overlap or follow the range."""
        parts = self._recent
        if revision.first <= self._older_reach:
            parts, self._older_reach = self._parts(), -_MAX_BATCH_ID
            self._remember(parts)
        return [part for part in parts if part.trigger < revision.trigger]

    def _remember(self, parts: list[Revision]) -> None:
        evicted, self._recent = parts[:-_RECENT_PARTS], parts[-_RECENT_PARTS:]
        self._older_reach = max([self._older_reach, *(part.last for part in evicted)])
        self._own.disown(*map(self._folder, evicted))

    def _visible(self, parts: Sequence[Revision], requested: Revision) -> DataFrame:
        resolved = list(_resolve_latest_revisions(parts, requested))
        if not resolved:
            return self._no_rows
        reader = self.spark.read.schema(f"{self._schema}, part STRING").option(
            "basePath", self.path
        )
        df = reader.parquet(*{self._folder(part) for part, _, _ in resolved})
        batch_ranges = [
            {"name": _revision_dir_name(part), "first": first, "last": last}
            for part, first, last in resolved
        ]

        def in_range(name, first, last) -> Column:
            return (df["part"] == name) & df[self._by].between(first, last)

        if len(batch_ranges) <= _RECENT_PARTS:
            return df.filter(
                reduce(or_, (in_range(**batch_range) for batch_range in batch_ranges))
            ).select(*self.columns)
        ranges_df = self.spark.createDataFrame(pa.Table.from_pylist(batch_ranges))
        return df.join(
            ranges_df,
            in_range(ranges_df["name"], ranges_df["first"], ranges_df["last"]),
            "semi",
        ).select(*self.columns)


def _revision_dir_name(part: Revision) -> str:
    return "_".join(map(str, part))


def _resolve_latest_revisions(
    parts: Sequence[Revision], requested: Revision
) -> Iterator[tuple[Revision, int, int]]:
    """Yield `(part, first, last)` for each requested subrange, where `part` is the latest partition covering it."""
    gaps = [(requested.first, requested.last)]
    for part in reversed(parts):
        overlap = slice(
            bisect_left(gaps, part.first, key=itemgetter(1)),
            bisect_right(gaps, part.last, key=itemgetter(0)),
        )
        if overlapping_gaps := gaps[overlap]:
            yield from (
                (part, max(first, part.first), min(last, part.last))
                for first, last in overlapping_gaps
            )
            remaining_gaps = (overlapping_gaps[0][0], part.first - 1), (
                part.last + 1,
                overlapping_gaps[-1][1],
            )
            gaps[overlap] = [
                (first, last) for first, last in remaining_gaps if first <= last
            ]
