"""NumPy helpers for processing individual Arrow batches within a task."""

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group id and index within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets for an array of non-null strings."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sliding_integer_view(data: np.ndarray, width: int) -> np.ndarray:
    """View each sliding window of ``width`` bytes as a little-endian unsigned integer."""
    return np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=1)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values, or the rows of a byte matrix, as integer ids in order of first appearance."""
    if values.ndim == 1:
        column = pa.array(values)
    else:
        buffers = [None, pa.py_buffer(np.ascontiguousarray(values).ravel())]
        column = pa.Array.from_buffers(pa.binary(values.shape[1]), len(values), buffers)
    return column.dictionary_encode().indices.to_numpy()


def min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each value. Group ids must be contiguous and start at 0."""
    group_mins = np.full(len(values), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. ``roots`` maps each item to its set's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
