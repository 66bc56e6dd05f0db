"""Console and viewer sinks. Large results are streamed through the driver one partition at a time."""

from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import itemgetter
from typing import TextIO

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reviewtally.functions.text import rank_line
from reviewtally.operators.ordering import first_k_per_group

_MAX_COLLECT_ROWS = 10_000


def print_batch_previews(
    counts: DataFrame, key: str, k: int, max_batches: int | None = None
) -> None:
    """Print the top `k` rows of each batch, or the first `k` in key order if `counts` is unranked."""
    if "pos" not in counts.columns:
        counts = first_k_per_group(counts, [key], ["batch_id"], k)
    preview = counts.filter((F.col("pos") <= k) & F.col("n").isNotNull())
    lines = preview.select("batch_id", "pos", rank_line(key).alias("text"))
    sorted_rows = _iter_sorted_rows(
        lines, ["batch_id", "pos"], max_batches and max_batches * k
    )
    for batch_id, batch in groupby(sorted_rows, itemgetter("batch_id")):
        print(f"batch {batch_id}", *(line.text for line in batch), sep="\n")


def send_messages(
    messages: DataFrame, connection: TextIO, max_messages: int | None = None
) -> None:
    """Write each `message` to an open connection or file, ordered by `message_no`."""
    for row in _iter_sorted_rows(
        messages.select("message_no", "message"), ["message_no"], max_messages
    ):
        connection.write(row.message)
    connection.flush()


def _iter_sorted_rows(
    df: DataFrame, sort_cols: Sequence[str], max_rows: int | None
) -> Iterable[Row]:
    """Return sorted rows. Small micro-batches are sorted on the driver to avoid a distributed sort's three jobs."""
    if max_rows is not None and max_rows <= _MAX_COLLECT_ROWS:
        return sorted(df.collect(), key=itemgetter(*sort_cols))
    return df.orderBy(*sort_cols).toLocalIterator()
