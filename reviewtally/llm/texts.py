"""Utilities for processing texts within a task as small batches backed by a contiguous byte array."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewtally.llm.arrays import changes, lengths_to_offsets, range_hashes


def slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `n_bytes` of `column` each to bound task memory. Rows are never split."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        boundaries = [*np.flatnonzero(changes(starts // n_bytes)).tolist(), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per consecutive range of `values`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def select_batch_columns(
    batch: pa.RecordBatch | pa.Table,
    names: Iterable[str],
    rows: np.ndarray | None = None,
) -> dict:
    """Return the named columns of a batch as a dict, optionally taking only the given row indices."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows) for name in names
    }


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


class Words(NamedTuple):
    """Byte ranges of whitespace-delimited words. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and the dictionary index of each occurrence."""
        encoded = binary_array(
            self.data[~is_space(self.data)], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


class Texts(NamedTuple):
    """Texts concatenated into one byte array. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a binary or string column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(65) < 26
        return self._replace(data=self.data | (is_upper.view(np.uint8) << 5))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self, also_before: np.ndarray | None = None) -> Words:
        """Split on whitespace and, optionally, before each position in `also_before`."""
        is_word_byte = ~is_space(self.data)
        is_boundary = np.append(changes(is_word_byte), True)
        is_boundary[self.offsets] = True
        if also_before is not None:
            is_boundary[also_before] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        return Words(
            self.data,
            starts,
            np.flatnonzero(is_word_byte & is_boundary[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )
