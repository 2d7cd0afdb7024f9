"""Reading Arrow batches of whole texts inside tasks."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def runs_of_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole groups, over batches sorted by integer keys, with the
    row at which each group begins and the number of rows."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        values = np.stack([held.column(key).to_numpy() for key in keys])
        ends = np.flatnonzero((np.diff(values, axis=1) != 0).any(axis=0)) + 1
        if len(ends):
            # The last group may go on in the next batch.
            yield held.slice(0, ends[-1]), [0, *ends.tolist()]
            held = held.slice(ends[-1])
    if held is not None and len(held):
        yield held, [0, len(held)]


def groups_of(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Runs of rows with equal integer keys, over batches sorted by them."""
    for table, bounds in runs_of_groups(batches, keys):
        for begin, end in zip(bounds, bounds[1:]):
            yield table.slice(begin, end - begin)


def returns_memory(task: Callable) -> Callable:
    """A task on batches that gives freed memory back to the system at its end.

    Python workers outlive their tasks, so what an allocator keeps for later
    would be lacking in the stages that follow."""
    @functools.wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim:
            trim(0)

    return run
