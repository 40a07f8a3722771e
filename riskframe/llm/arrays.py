"""Utilities for ragged arrays, stored as a flat NumPy array of values plus the length of each list."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes. The mapping is bijective."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def cut(
    lengths: np.ndarray, size: int, stride: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split non-empty lists into chunks of at most ``size``; return each chunk's list index, flat offset and length.

    Chunks start every ``stride`` elements and do not overlap by default.
    """
    stride = stride or size
    chunk_counts = np.where(
        lengths > 0, 1 + -(-np.maximum(lengths - size, 0) // stride), 0
    )
    parents = get_parent_indices(chunk_counts)
    local_starts = concat_ranges(0, chunk_counts) * stride
    return (
        parents,
        lengths_to_offsets(lengths)[parents] + local_starts,
        np.minimum(size, lengths[parents] - local_starts),
    )


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    totals = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], axis=0
    )
    return totals


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Both ``starts`` and ``stops`` must be sorted in ascending order."""
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= stops[:-1]
    return starts[is_new_span], stops[np.roll(is_new_span, -1)]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of a numeric Arrow list array."""
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()).astype(
        np.int64
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
