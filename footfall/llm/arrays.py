"""NumPy and Arrow utilities for use inside Spark tasks.

A *ragged* array is a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays need roughly a dozen bytes per byte of text, so tasks process it in chunks.
_CHUNK_BYTES = 1 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to unsigned 64-bit hashes using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]``, avoiding NumPy's 64-bit copy of the indices."""
    return pa.array(values).take(indices).to_numpy(zero_copy_only=False)


def reduce_rows(
    ufunc: np.ufunc, flat: np.ndarray, offsets: np.ndarray, fill_value=0
) -> np.ndarray:
    """Reduce each row of a ragged array, returning ``fill_value`` for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    reduced = np.full(len(is_nonempty), fill_value, flat.dtype)
    reduced[is_nonempty] = ufunc.reduceat(flat, offsets[:-1][is_nonempty])
    return reduced


def hash_rows(flat: np.ndarray, offsets: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each row of a ragged integer array."""
    lengths = np.diff(offsets)
    salts = splitmix64(np.arange(lengths.max(initial=0)) + (seed << 40))
    return reduce_rows(
        np.add, splitmix64(flat.astype(np.uint64) ^ salts[ranges(0, lengths)]), offsets
    )


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values in ``keys``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def to_list_column(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)


def to_binary_column(flat: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary column containing each row's bytes."""
    byte_offsets = (offsets * flat.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements and offsets of a numeric list column, treating nulls as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(), lengths_to_offsets(lengths)


def rechunk_batches(batches: Batches, chunk_bytes: int = _CHUNK_BYTES) -> Batches:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        release_memory()
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in itertools.pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS and switch Arrow to the system allocator.

    Spark reuses Python workers across stages. If Arrow and NumPy used separate allocators, each
    worker would retain the sum of their peak allocations.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
