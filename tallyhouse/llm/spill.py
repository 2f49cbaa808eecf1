"""Arrays and a priority queue that spill to a task's local disk.

The backing files are anonymous, so they are removed when the task ends and nothing outside the task depends on them.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from typing import BinaryIO

import numpy as np

# Limits on the blocks a queue buffers in memory before spilling, and on the runs it keeps on disk before merging.
BUFFERED_BLOCKS = 16
MAX_DISK_RUNS = 64

SortedRun = tuple[np.ndarray, np.ndarray]


def allocate_disk_array(length: int, dtype: type) -> np.ndarray:
    """Allocate a zero-filled array backed by a memory-mapped temporary file."""
    with _create_spill_file() as file:
        file.truncate(length * np.dtype(dtype).itemsize)
        return _mmap_array(file, dtype)


class DiskArrayBuilder:
    """Builder for a disk-backed array (see :func:`allocate_disk_array`) whose length is not known in advance."""

    def __init__(self, dtype: type) -> None:
        self._dtype = dtype
        self._file = _create_spill_file()

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._file.write(np.ascontiguousarray(values, self._dtype))

    def finish(self) -> np.ndarray:
        """Close the file and return the appended values as a memory-mapped array."""
        with self._file as file:
            return _mmap_array(file, self._dtype)


class DiskPriorityQueue:
    """An external-memory priority queue of distinct 64-bit keys with 64-bit values, pushed and popped in blocks.

    Items are stored as sorted runs. New runs are buffered in memory, then merged into one on-disk run once the
    buffer is full.
    """

    def __init__(self, block: int) -> None:
        self._block = block
        self._on_disk: list[SortedRun] = []
        self._in_memory: list[SortedRun] = []
        self._buffered = 0

    def __bool__(self) -> bool:
        return bool(self._on_disk or self._in_memory)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add items, which must already be sorted by key."""
        if not len(keys):
            return
        self._in_memory.append((keys, values))
        self._buffered += len(keys)
        if self._buffered > BUFFERED_BLOCKS * self._block:
            self._on_disk.append(self._merge(self._in_memory))
            self._buffered = 0
        if len(self._on_disk) > MAX_DISK_RUNS:
            self._on_disk.sort(key=lambda run: -len(run[0]))
            self._on_disk[MAX_DISK_RUNS // 2 :] = [
                self._merge(self._on_disk[MAX_DISK_RUNS // 2 :])
            ]

    def pop(self) -> SortedRun:
        """Remove and return roughly one block of the smallest items, sorted by key."""
        return self._take(self._on_disk, self._in_memory)

    def _take(self, *run_groups: list[SortedRun]) -> SortedRun:
        runs = [run for group in run_groups for run in group]
        stride = max(1, self._block // (4 * len(runs)))
        sampled_keys = np.sort(
            np.concatenate(
                [keys[stride - 1 : self._block : stride] for keys, _ in runs]
            )
        )
        pivot_rank = self._block // stride
        pivot = (
            sampled_keys[pivot_rank - 1]
            if len(sampled_keys) >= pivot_rank
            else np.iinfo(np.int64).max
        )
        heads = []
        for group in run_groups:
            splits = [np.searchsorted(keys, pivot, "right") for keys, _ in group]
            heads += [
                (keys[:split], values[:split])
                for (keys, values), split in zip(group, splits)
            ]
            group[:] = [
                (keys[split:], values[split:])
                for (keys, values), split in zip(group, splits)
                if split < len(keys)
            ]
        keys, values = map(np.concatenate, zip(*heads))
        order = np.argsort(keys, kind="stable")
        return keys[order], values[order]

    def _merge(self, runs: list[SortedRun]) -> SortedRun:
        """Merge ``runs`` into a single on-disk run, emptying the input list."""
        keys = DiskArrayBuilder(np.int64)
        values = DiskArrayBuilder(np.int64)
        while runs:
            batch = self._take(runs)
            keys.append(batch[0])
            values.append(batch[1])
        return keys.finish(), values.finish()


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def _mmap_array(file: BinaryIO, dtype: type) -> np.ndarray:
    file.flush()
    is_empty = not os.fstat(file.fileno()).st_size
    return (
        np.zeros(0, dtype)
        if is_empty
        else np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)
    )
