"""Ragged array utilities for vectorized processing of text batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 30 times as much memory as the input text.
_CHUNK_BYTES = 2 * 2**20


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a few megabytes each to bound task memory usage.

    Releases unused Arrow memory after each slice; a reused worker would otherwise retain it.
    """
    for chunk in iter_slices(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
        yield chunk
        pa.default_memory_pool().release_unused()


def iter_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices of about ``target_size`` each, without splitting any item."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
