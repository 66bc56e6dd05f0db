"""State persisted between triggers, for jobs that cannot use Spark's built-in state store.

A streaming aggregation writes to one sink and cannot rank, and a custom stateful function processes all rows of
a key in one task. Jobs that need more store their state as Parquet, with the trigger ID in the path,
so a retried trigger rereads the same state and overwrites its own output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewtally import folders
from reviewtally.sinks.tables import Table

_FAN_IN = 16


class TriggerState(Table):
    """State written by each trigger and read by the next."""

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: str):
        super().__init__(spark, f"{folder}/progress", name, schema)
        self._own = folders.StateDirManager(spark)

    def received(self, trigger: int) -> DataFrame:
        return self._read(self._left_by(trigger - 1)) if trigger else self._no_rows

    def pass_on(self, df: DataFrame, trigger: int) -> None:
        self._write(df, self._own.create(self._left_by(trigger)))
        self._own.keep_only(self._left_by(trigger), self._left_by(trigger - 1))

    def _left_by(self, trigger: int) -> str:
        return f"{self.path}/{trigger}"


class RunningTable(Table):
    """A table updated incrementally by each trigger, such as running totals or the latest row per key.

    `combine` aggregates rows to one per key, and must be associative and commutative.
    Rewriting the whole table every second would get more expensive as it grows, so a trigger writes only its own
    partition. Every 16 partitions at the same level are compacted into one, and `read` merges the few that remain.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder, name, schema)
        self._combine = combine
        self._own = folders.StateDirManager(spark)

    def add(self, df: DataFrame, trigger: int) -> None:
        parts_before = self._parts(trigger)
        parts_after = self._parts(trigger + 1)
        parts_to_compact = [part for part in parts_before if part not in parts_after]
        rows_to_combine = df.select(*self.columns).unionByName(
            self._read(*parts_to_compact)
        )
        self._write(self._combine(rows_to_combine), self._own.create(parts_after[-1]))
        folders.touch(self.spark, f"{parts_after[-1]}/_complete")
        if parts_to_compact:
            # Retain the compaction inputs until the next compaction, for active readers and retries of this trigger.
            self._own.keep_only(*parts_before, *parts_after)

    def read(self) -> DataFrame:
        triggers_desc = sorted(
            map(int, folders.list_dir(self.spark, self.path)), reverse=True
        )
        completed_triggers = (
            trigger
            for trigger in triggers_desc
            if folders.exists(self.spark, f"{self.path}/{trigger}/_complete")
        )
        parts = self._parts(next(completed_triggers, -1) + 1)
        df = self._read(*parts)
        return self._combine(df).select(*self.columns) if len(parts) > 1 else df

    def _parts(self, n_triggers: int) -> list[str]:
        """Return partition paths for the first `n_triggers` triggers, oldest first, each named by its last trigger."""
        parts, triggers_per_part = [], 1
        while n_triggers:
            if n_triggers % (triggers_per_part * _FAN_IN) == 0:
                triggers_per_part *= _FAN_IN
            else:
                parts.append(f"{self.path}/{n_triggers - 1}")
                n_triggers -= triggers_per_part
        return parts[::-1]
