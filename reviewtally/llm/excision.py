"""Utilities for removing byte ranges from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtally.llm.arrays import changes, lengths_to_offsets, offsets_to_range_ids
from reviewtally.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from reviewtally.llm.texts import select_batch_columns

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_DOCS_PER_BATCH = 512


def merge_marks_into_spans(marks: DataFrame, reach: int = 0) -> DataFrame:
    """Merge `(DOC_KEY, start, end, weight)` marks into sorted, disjoint, non-adjacent `spans` per document.

    A position is marked if the weights covering it sum to more than 0, so a mark of weight -1 cancels one of
    weight 1. Spans cover every marked position and the `reach` positions that follow it.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _DOCS_PER_BATCH):
                chunk = batch.slice(offset, _DOCS_PER_BATCH)
                yield pa.record_batch(
                    {
                        **select_batch_columns(chunk, DOC_KEY),
                        "spans": _sweep_marks(chunk["marks"], reach),
                    }
                )

    marks_by_doc = marks.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct("start", "end", "weight")).alias("marks")
    )
    return marks_by_doc.mapInArrow(
        merge_partition, f"{DOC_KEY_SCHEMA}, spans {_SPANS_TYPE}"
    )


def _sweep_marks(marks: pa.ListArray, reach: int) -> pa.ListArray:
    """Merge all documents' marks in one sweep-line pass, giving each document its own range of 2 ** 32 positions."""
    start, end, weight = (field.to_numpy() for field in marks.flatten().flatten())
    doc_offset = (
        offsets_to_range_ids(lengths_to_offsets(marks.value_lengths().to_numpy())) << 32
    )
    endpoints = np.concatenate((doc_offset + start, doc_offset + end))
    order = np.argsort(endpoints)
    endpoints = endpoints[order]
    coverage = np.cumsum(np.concatenate((weight, -weight))[order])
    marked = np.flatnonzero((coverage[:-1] > 0) & changes(endpoints)[1:])
    starts = endpoints[marked]
    ends = endpoints[marked + 1] + reach
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(len(marks) + 1)).astype(np.int32), spans
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join each document's `spans`, defaulting to an empty array."""
    return docs.join(spans, DOC_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )


def total_span_bytes(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans` from a binary column."""

    def extract_gap(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.length(text))
        # Strings are concatenated byte for byte, even if they are not valid UTF-8.
        return F.substring(text, start + 1, end - start).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), ""
    ).cast("binary")
