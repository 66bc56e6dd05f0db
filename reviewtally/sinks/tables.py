"""Parquet tables with idempotent writes.

Each job stores its tables in named subdirectories of a base directory. Rewriting a table overwrites
that table, or some of its partitions, and leaves the rest of the directory untouched.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally import folders, schemas

_SMALL_PARTITION_COUNT = 32


def save(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Overwrite the table `name` with `df` and return a DataFrame that reads it back."""
    path = f"{base_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Table:
    """A named Parquet table with an explicit schema. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str, schema: str):
        self.spark = spark
        self.path = f"{base_dir}/{name}"
        self._no_rows = (
            spark.range(0)
            .select(F.inline(F.lit(None).cast(f"ARRAY<STRUCT<{schema}>>")))
            .limit(0)
        )
        self.columns = self._no_rows.columns

    def read(self) -> DataFrame:
        return (
            self._read(self.path)
            if folders.exists(self.spark, self.path)
            else self._no_rows
        )

    def overwrite(self, df: DataFrame) -> None:
        self._write(df, self.path)

    def write_once(self, df: DataFrame) -> None:
        """Write the table unless a previous run left a completion marker."""
        if not folders.exists(self.spark, f"{self.path}/_complete"):
            self.overwrite(df)
            folders.touch(self.spark, f"{self.path}/_complete")

    def _read(self, *paths: str, **options: str) -> DataFrame:
        if not paths:
            return self._no_rows
        reader = self.spark.read.schema(self._no_rows.schema).options(**options)
        return reader.parquet(*paths).select(*self.columns)

    def _write(self, df: DataFrame, path: str) -> None:
        df.select(*self.columns).write.mode("overwrite").parquet(path)


class TriggerLog(Table):
    """A table for streaming appends. A retried trigger overwrites its own partition, so rows appear exactly once."""

    def write(self, df: DataFrame, trigger_id: int) -> None:
        self._write(df, f"{self.path}/trigger={trigger_id}")


def quarantine(spark: SparkSession, base_dir: str) -> TriggerLog:
    """Return a streaming job's quarantine table, which holds rejected lines with their raw text and reason."""
    return TriggerLog(
        spark, base_dir, "quarantine", f"{schemas.FEED_SCHEMA}, reason STRING"
    )


class PartitionedTable(Table):
    """A table partitioned by day or another period, updated by overwriting whole partitions."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        schema: str,
        by: str = "batch_id",
    ):
        super().__init__(spark, base_dir, name, schema)
        self._by = by
        self._copies = f"{base_dir}/progress/{name}"
        self._own = folders.StateDirManager(spark)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        writer = df.select(*self.columns).write.partitionBy(self._by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self._by}="
        names = folders.list_dir(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def rows_before(
        self, update_id: int | str, partitions: Iterable[object]
    ) -> DataFrame:
        """Return a snapshot of the given partitions from before an incremental update.

        The first call for `update_id` writes the snapshot. If the update is interrupted and retried, it
        reads the same snapshot, regardless of how many partitions were already overwritten.
        """
        snapshot_dir = self._own.create(f"{self._copies}/{update_id}")
        self._own.keep_only(snapshot_dir)
        data_path = f"{snapshot_dir}/rows"
        marker_path = f"{snapshot_dir}/complete"
        if not folders.exists(self.spark, marker_path):
            partition_paths = self._folders_of(partitions)
            if partition_paths:
                self._write(self._read(*partition_paths, basePath=self.path), data_path)
            folders.touch(self.spark, marker_path)
        return (
            self._read(data_path)
            if folders.exists(self.spark, data_path)
            else self._no_rows
        )

    def _folders_of(self, partitions: Iterable[object]) -> list[str]:
        """Return the existing paths for `partitions`. Small sets are checked directly to avoid a full listing."""
        paths = {str(value): f"{self.path}/{self._by}={value}" for value in partitions}
        if len(paths) <= _SMALL_PARTITION_COUNT:
            return [path for path in paths.values() if folders.exists(self.spark, path)]
        return [paths[value] for value in self.partitions() if value in paths]
