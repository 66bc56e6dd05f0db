"""Helpers to start, drain and stop streaming jobs."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewtally import folders

# The time between triggers, or AVAILABLE_NOW to process all available data and then stop.
TriggerInterval = str | None
EVERY_SECOND = "1 second"
AVAILABLE_NOW = None

_POLL_SECONDS = 0.05


class FolderInUseError(ValueError):
    """Raised when an output folder contains the checkpoint of a different job."""


def claim_output_folder(
    spark: SparkSession, folder: str, job: str, **settings: object
) -> None:
    """Reserve a folder for one job and the settings that affect its output, or raise if it has another owner.

    A different job would resume from this job's checkpoint and silently skip the lines already processed.
    """
    job_signature = ",".join(
        [job, *(f"{name}={value}" for name, value in settings.items())]
    )
    owners = folders.list_dir(spark, f"{folder}/progress/job")
    if not owners:
        folders.touch(spark, f"{folder}/progress/job/{job_signature}")
    elif owners != [job_signature]:
        raise FolderInUseError(
            f"{folder} belongs to the job '{owners[0]}', so '{job_signature}' needs another folder"
        )


def launch(
    writer: DataStreamWriter, folder: str, interval: TriggerInterval
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the job's folder."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{folder}/progress/stream"
    ).start()


def start_job(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: TriggerInterval,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch(df, trigger)` per trigger. A failure may cause the last call to rerun."""
    return launch(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        folder,
        interval,
    )


def run_available_now(
    start: Callable[..., StreamingQuery], stream: DataFrame, **job_kwargs
) -> str:
    """Run a job over all data currently available in a stream, and return the new work folder it wrote to."""
    folder = folders.new_work_dir(
        stream.sparkSession, start.__name__.removeprefix("start_")
    )
    start(stream, folder, interval=AVAILABLE_NOW, **job_kwargs).awaitTermination()
    return folder


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 60) -> None:
    """Wait for the active trigger to finish, then stop the query. A trigger that times out is rerun on restart."""

    def get_last_completed_trigger() -> int | None:
        progress = query.lastProgress
        return None if progress is None else progress["batchId"]

    deadline = time.monotonic() + timeout_seconds
    initial_trigger = get_last_completed_trigger()
    while (
        query.status["isTriggerActive"]
        and get_last_completed_trigger() == initial_trigger
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()
