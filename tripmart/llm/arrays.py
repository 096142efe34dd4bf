"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one range after the other."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which all `keys` stay the same."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each item, from 0, within its stretch of equal keys."""
    return np.arange(len(keys)) - np.repeat(*find_runs(keys))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed `limit` in size by less than one item."""
    starts, _ = find_runs(offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def chunk_texts(batches: Iterable[pa.Array], limit: int) -> Iterator[pa.Array]:
    """The same texts in pieces of about `limit` bytes, with nulls as empty texts."""
    for batch in batches:
        texts = batch.fill_null("")
        yield from (
            texts[piece]
            for piece in chunk_slices(to_numpy(pc.binary_length(texts)) + 1, limit)
        )
        # Workers are reused, and Arrow's allocator would keep each one's peak for good.
        pa.default_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All items of a column of lists, and the length of each list."""
    return to_numpy(pc.list_flatten(column)), to_numpy(
        pc.list_value_length(column).fill_null(0)
    )


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary or string column without nulls, and the length of each value."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)
