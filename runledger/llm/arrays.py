"""NumPy and Arrow helpers for processing a batch of texts as one contiguous buffer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of ``True``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat ``dtype`` array and row offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array and row offsets into a binary column. Inverse of :func:`unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def iter_chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items spanning at most ``chunk_size``. An oversized item gets its own slice.

    Unused Arrow memory is released between slices; the pool would otherwise retain it for the worker's lifetime.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, end)
        pa.default_memory_pool().release_unused()
        start = end


def iter_text_chunks(texts: pa.Array, chunk_size: int = 2**21) -> Iterator[pa.Array]:
    """Yield a column in chunks of about ``chunk_size`` bytes to keep scratch memory independent of batch size."""
    for chunk_slice in iter_chunk_slices(unpack_binary(texts)[1], chunk_size):
        yield texts[chunk_slice]
