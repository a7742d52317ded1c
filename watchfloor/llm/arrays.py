"""Moving between Arrow batches and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices that hold about ``size`` bytes of a non-null column. No row is ever cut."""
    for batch in batches:
        for stretch in split_by_bytes(batch[column], size):
            yield batch[stretch]
    # The worker process lives on, and may be idle while later stages need the executor's memory.
    pa.default_memory_pool().release_unused()


def split_by_bytes(values: pa.Array, size: int) -> list[slice]:
    """Consecutive stretches of non-null strings or binaries, of about ``size`` bytes each."""
    starts = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    firsts = np.flatnonzero(is_run_start(starts // size)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*firsts, len(values)])]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all non-null strings or binaries in one array, and the bounds of each value in it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in one array, and the bounds of each list in it."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def unflatten_bytes(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The strings or binaries between neighbouring bounds of a byte array, without copying it."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def unflatten_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The lists between neighbouring bounds of an array."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the stretches with these starts and lengths, one stretch after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    first = np.ones(len(columns[0]), bool)
    first[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return first


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the SplitMix64 finaliser."""
    mixed = numbers ^ (numbers >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
