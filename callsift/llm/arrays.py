"""NumPy and Arrow helpers shared by the worker-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given consecutive group sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``; empty segments sum to 0."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_indices])
    sums = np.zeros(len(offsets) - 1, nonempty_sums.dtype)
    sums[nonempty_indices] = nonempty_sums
    return sums


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning each key's index and a mask of the keys found."""
    if not len(sorted_values):
        return np.zeros(keys.shape, np.intp), np.zeros(keys.shape, bool)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices; fast for low-cardinality input."""
    encoded = pc.dictionary_encode(pa.array(values))
    unique_values = encoded.dictionary.to_numpy()
    order = np.argsort(unique_values)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return unique_values[order], ranks[encoded.indices.to_numpy()]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array, reinterpreting uint64 hashes as Spark's signed longs."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), signed)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array, which must have no nulls."""
    return np.asarray(pc.list_flatten(lists)), sizes_to_offsets(
        np.asarray(pc.list_value_length(lists))
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment delimited by ``offsets`` into one Arrow binary value."""
    byte_offsets = (offsets * values.strides[0]).astype(np.int32)
    data = pa.py_buffer(values)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(byte_offsets), data]
    )


def from_binary_array(
    binaries: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Concatenate binary values, which must be non-null, into a flat array of ``dtype``."""
    chunked = (
        pa.chunked_array([binaries]) if isinstance(binaries, pa.Array) else binaries
    )
    combined = chunked.cast(pa.large_binary()).combine_chunks()
    single_list = pa.LargeListArray.from_arrays([0, len(combined)], combined)
    return np.frombuffer(
        pc.binary_join(single_list, pa.scalar(b"", combined.type))[0].as_buffer(), dtype
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into slices that exceed ``target_size`` by less than their last row's size."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return np.asarray(pc.binary_length(texts).fill_null(0))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` of ``text``, never splitting a row."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), chunk_bytes):
            yield batch[row_slice]
    release_memory()


def iter_buffered_tables(
    batches: Iterable[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.Table]:
    """Buffer rows into tables of about ``pool_bytes``, regardless of input batch size."""
    buffer, buffered_bytes = [], 0
    for chunk in iter_chunks(batches, min(pool_bytes, CHUNK_BYTES)):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= pool_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def release_memory() -> None:
    """Release unused Arrow memory to the OS; reused workers would otherwise retain it."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()
