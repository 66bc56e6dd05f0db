"""Helpers for Hadoop-compatible file systems and the cluster's shared working directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder of its own.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewtally-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, for jobs without an output directory."""
    return f"{get_shared_dir(spark)}/reviewtally/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory for intermediate data and delete it on exit."""
    dir_manager = StateDirManager(spark)
    try:
        yield dir_manager.create(new_work_dir(spark, purpose))
    finally:
        dir_manager.keep_only()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so the planner sees the actual size. Use this for iterative joins.

    `checkpointed` retains the plan's size estimate, and a join's estimate is the product of its inputs' estimates.
    The number of digits would triple on every iteration, until planning took longer than execution.
    """
    return _write_checkpoint(rows, new_work_dir(rows.sparkSession, "step"))


def _write_checkpoint(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Materialize `rows` as Parquet and clean up shuffle files that would otherwise remain until garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**options).mode("append").parquet(path)
    finally:
        # With concurrent writes, only the one that changed the setting restores it.
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Steps:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._own = StateDirManager(spark)
        self._tables: dict[str, DataFrame] = {}

    def save(self, rows: DataFrame, **options: str) -> DataFrame:
        """Like `written`, but the table is deleted on exit. `options` are passed to the Parquet writer."""
        path = self._own.create(new_work_dir(rows.sparkSession, "step"))
        self._tables[path] = _write_checkpoint(rows, path, **options)
        return self._tables[path]

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Save `rows` as the next iteration of a table and release `previous_df`."""
        saved_df = self.save(rows)
        self.release(previous_df)
        return saved_df

    def release(self, *tables: DataFrame) -> None:
        """Delete saved tables early. They must not be read afterwards."""
        self._tables = {
            path: df
            for path, df in self._tables.items()
            if all(df is not t for t in tables)
        }
        self._own.keep_only(*self._tables)

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *exc_info) -> None:
        self._own.keep_only()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


class StateDirManager:
    """Manages state directories for long-running jobs. Only deletes directories that this instance created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def create(self, path: str) -> str:
        """Create and track a directory. A pre-existing directory is reused as is and never deleted."""
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._created.add(path)
        return path

    def remove(self, *paths: str) -> None:
        """Delete the given directories, skipping any that are not tracked."""
        for path in self._created.intersection(paths):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._created.remove(path)

    def keep_only(self, *paths: str) -> None:
        """Delete all tracked directories except `paths`."""
        self.remove(*self._created.difference(paths))

    def disown(self, *paths: str) -> None:
        """Stop tracking the given directories so they are never deleted."""
        self._created.difference_update(paths)
