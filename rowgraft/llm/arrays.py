"""Helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def offsets_from_lengths(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers. Empty segments sum to 0, and unsigned sums wrap on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 finalizer. Distinct inputs give distinct hashes."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def to_list_array(values: np.ndarray | pa.Array, offsets: ArrayLike) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values, offsets_from_lengths(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def to_token_id_array(sequences: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert Python lists of token ids to an Arrow list array."""
    offsets = offsets_from_lengths(list(map(len, sequences)))
    return to_list_array(
        np.fromiter(chain.from_iterable(sequences), np.int32, offsets[-1]), offsets
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Encode segments as an Arrow binary array, which Spark transfers much faster than lists."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[column.offset :][
        : len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
