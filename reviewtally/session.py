"""SparkSession setup with the recommended configuration for these jobs.

The jobs produce the same results in any session and leave its configuration unchanged.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = 2**21

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression doubles the planning time of a trigger.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state on disk, because ids that never expire would exhaust the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the `spark-submit` setting applies."""
    builder = SparkSession.builder.appName("reviewtally").config(
        map={**_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about `ARROW_BATCH_BYTES` for actions inside the block. Rows are never split.

    With long strings, a default batch holds up to 64 MB. It is copied several times off-heap,
    and the executor retains much of that memory afterwards.
    """
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_value)
