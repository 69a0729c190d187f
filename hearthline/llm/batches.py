"""Convert Arrow batches to and from flat NumPy arrays, and slice them to bound task memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# Minimum size counted per row, which also caps the number of rows in a slice.
MIN_ROW_BYTES = 128


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from ``data`` and ``offsets``. Offsets are in elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(lengths)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def slice_by_size(
    values: pa.Array, sizes: pa.Array, max_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of ``values`` whose ``sizes`` sum to at most ``max_size``. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(
        np.maximum(np.asarray(sizes.fill_null(0)), MIN_ROW_BYTES)
    )
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield values[start:end]
        start = end


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text batches into slices of at most ``max_bytes``. Individual texts are never split, even if larger."""
    for texts in batches:
        yield from slice_by_size(texts, pc.binary_length(texts), max_bytes)


def iter_text_blocks(
    batches: Iterable[pa.Array], target_bytes: int
) -> Iterator[list[pa.Array]]:
    """Slice text batches and group the slices into blocks of roughly ``target_bytes``."""
    block, block_bytes = [], 0
    for texts in iter_text_slices(batches):
        block.append(texts)
        block_bytes += texts.nbytes
        if block_bytes >= target_bytes:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block
