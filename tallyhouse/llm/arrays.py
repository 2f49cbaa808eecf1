"""NumPy hashing and indexing utilities used inside executor tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix64(left * _GOLDEN_RATIO_64 + right)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    segment_indices = np.repeat(np.arange(len(lengths)), lengths)
    return segment_indices, np.arange(offsets[-1]) - offsets[segment_indices]


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``hashes``.

    ``np.sort`` is several times faster than ``argsort``, so the indices are packed into the low bits before
    sorting. A second pass fixes the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, in hash order, and the inverse indices, as in ``np.unique``."""
    order = argsort_hashes(hashes)
    is_first = run_start_mask(hashes[order])
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 that starts at each byte offset of ``data``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of ``data``, which must have eight bytes of padding after the last range."""
    chunks = sliding_uint64_view(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    long_spans = np.flatnonzero(lengths > 8)
    span_indices, chunk_indices = expand_lengths((lengths[long_spans] - 1) >> 3)
    span_indices = long_spans[span_indices]
    offsets = (chunk_indices + 1) << 3
    tail_chunks = chunks[starts[span_indices] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[span_indices] - offsets, mode="clip"
    )
    np.add.at(
        hashes, span_indices, combine_hashes(offsets.view(np.uint64), tail_chunks)
    )
    return combine_hashes(hashes, lengths.astype(np.uint64))


def hash_windows(
    hashes: np.ndarray, length: int, current_length: int = 1
) -> np.ndarray:
    """Hash each sliding window of ``length`` items, given the hashes of windows of ``current_length`` items.

    Windows that extend past the end wrap around; callers should ignore them.
    """
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        current_length += step
    return hashes


def find_minimizer_runs(
    ranks: np.ndarray, is_window_start: np.ndarray, n_candidates: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows by minimizer: the leftmost minimum rank in their first ``n_candidates`` positions.

    Returns the first window, last window and minimizer position of each run.
    Identical windows have identical ranks, so they select the same minimizer wherever they occur.
    """
    index_mask = np.uint64((1 << 32) - 1)
    minimizers = ranks & ~index_mask | np.arange(len(ranks), dtype=np.uint64)
    current_length = 1
    while current_length < n_candidates:
        step = min(current_length, n_candidates - current_length)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        current_length += step
    minimizers, is_window_start = (
        minimizers[: len(is_window_start)],
        is_window_start[: len(minimizers)],
    )
    run_starts = np.flatnonzero(
        run_start_mask(minimizers) | run_start_mask(is_window_start)
    )
    is_valid = is_window_start[run_starts]
    first_windows = run_starts[is_valid]
    last_windows = np.append(run_starts, len(is_window_start))[1:][is_valid] - 1
    return (
        first_windows,
        last_windows,
        (minimizers[first_windows] & index_mask).view(np.int64),
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary array; the inverse of :func:`to_binary_array`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
