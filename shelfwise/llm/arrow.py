"""Small helpers for Arrow-batched tasks: matrices from list columns, whole groups from sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task works on at a time; a longer text is taken alone.
SLICE_BYTES = 2 << 20


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists all have one length, as a two-dimensional array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def small_slices(batches: Iterator[pa.RecordBatch], column: int, field: str | None = None, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in ``column``, or in that field of it, take about ``most_bytes`` in each slice."""
    for batch in batches:
        texts = batch.column(column) if field is None else pc.struct_field(batch.column(column), [field])
        ends, start = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no key is cut between two tables.

    Only the last key of each batch is held back, so memory stays at one batch plus one group.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if table.num_rows:
            keys = table.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1], side="left"))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut)
    if held is not None and held.num_rows:
        yield held


def each_group(table: pa.Table, key: str) -> Iterator[pa.Table]:
    """The rows of every key that has at least two, from a table sorted by ``key``."""
    keys = table.column(key).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    return (table.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b - a > 1)
