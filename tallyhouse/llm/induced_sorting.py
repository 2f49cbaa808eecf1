"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with priority queues in place of buckets and LCP values induced
during the sort, following Bingmann, Fischer and Osipov (2013). An *LMS* (leftmost S-type) suffix is smaller than both
its neighbours in the text. Once the LMS suffixes are sorted, by recursing on a text about a third as long, one
ascending and one descending pass place all other suffixes: popping a suffix from the queue pushes the one that starts
just before it. Queues, text and results are on disk; only a few blocks are held in memory, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import run_start_mask
from tallyhouse.llm.spill import (
    DiskPriorityQueue,
    DiskArrayBuilder,
    allocate_disk_array,
)

BLOCK_SIZE = 1 << 15
MAX_SYMBOLS = 1 << 30
MAX_LCP = (1 << 15) - 2

# Queue keys are packed as (bucket << 32 | rank), and values as (position << 16 | LCP).
_RANK_MASK = (1 << 32) - 1
_LCP_MASK = (1 << 16) - 1


class SymbolSequence(NamedTuple):
    """A sequence of symbols less than ``alphabet``, with LCP values capped at ``limit`` (0 disables them)."""

    symbols: np.ndarray
    alphabet: int
    limit: int
    block: int = BLOCK_SIZE

    def blocks(self, length: int) -> Iterator[slice]:
        """Yield slices of at most one block each that together cover ``length`` items."""
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, max_length: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP of each pair of suffixes by direct comparison, capped at ``max_length`` symbols."""
        max_length = np.minimum(max_length, len(self.symbols) - np.maximum(left, right))
        lcp, active = np.zeros(len(left), np.int64), np.flatnonzero(max_length > 0)
        n_compared = 0
        while len(active):
            offsets = np.arange(
                n_compared,
                n_compared + max(1, min(n_compared, self.block // len(active))),
            )[:, None]
            left_symbols, right_symbols = (
                self.symbols.take(starts[active] + offsets, mode="clip")
                for starts in (left, right)
            )
            is_match = (
                np.logical_and.accumulate(left_symbols == right_symbols)
                if len(offsets) > 1
                else left_symbols == right_symbols
            )
            lcp[active] += is_match.sum(axis=0)
            n_compared += len(offsets)
            active = active[is_match[-1] & (max_length[active] > n_compared)]
        return np.minimum(lcp, max_length)


def build_suffix_array(text: SymbolSequence) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, which holds each suffix's LCP with the previous one in sorted order."""
    length = len(text.symbols)
    if length >= MAX_SYMBOLS or text.limit > MAX_LCP:
        raise ValueError(
            f"a shard has under {MAX_SYMBOLS} symbols, and prefixes count up to {MAX_LCP}"
        )
    suffix_array = allocate_disk_array(length, np.int32)
    lcp_array = allocate_disk_array(length + 1, np.int16)
    if length:
        stop = length
        for positions, lcp, _ in _induce_suffix_order(text, _sort_lms_suffixes(text)):
            suffix_array[stop - len(positions) : stop] = positions[::-1]
            lcp_array[stop - len(positions) + 1 : stop + 1] = lcp[::-1]
            stop -= len(positions)
    return suffix_array, lcp_array[:length]


def _find_lms_positions(text: SymbolSequence) -> np.ndarray:
    """Return the LMS positions in text order, followed by the text length as a sentinel."""
    symbols = text.symbols
    builder = DiskArrayBuilder(np.int32)
    run_starts = np.zeros(0, np.int64)
    is_descent = np.zeros(0, bool)
    for block in text.blocks(len(symbols) - 1):
        new_starts = (
            block.start + 1 + np.flatnonzero(symbols[1:][block] != symbols[block])
        )
        run_starts = np.append(run_starts[-1:], new_starts)
        is_descent = np.append(
            is_descent[-1:], symbols[new_starts] < symbols[new_starts - 1]
        )
        builder.append(run_starts[:-1][is_descent[:-1] & ~is_descent[1:]])
    builder.append(np.array([len(symbols)]))
    return builder.finish()


def _name_lms_substrings(
    text: SymbolSequence, lms_positions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Name each LMS substring by its dense rank in sorted order. Return the names and the number of distinct names."""
    n_lms = len(lms_positions) - 1
    index_by_position = allocate_disk_array(len(text.symbols) // 2 + 1, np.int32)
    names = allocate_disk_array(n_lms, np.int32)
    for block in text.blocks(n_lms):
        index_by_position[lms_positions[block] >> 1] = np.arange(
            block.start, block.stop
        )

    n_names, prev_index = 0, n_lms - 1
    for positions, _, is_induced in _induce_suffix_order(
        text._replace(limit=0), ((lms_positions[b], 0) for b in text.blocks(n_lms))
    ):
        positions = positions[
            is_induced
            & (text.symbols.take(positions - 1, mode="clip") > text.symbols[positions])
        ]
        if len(positions):
            indices = np.append(prev_index, index_by_position[positions >> 1])
            starts = lms_positions[indices].astype(np.int64)
            lengths = lms_positions[indices + 1] - starts + 1
            compare_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            descending_ranks = n_names + np.cumsum(
                text.common_prefix(starts[:-1], positions, compare_lengths)
                < lengths[1:]
            )
            names[indices[1:]] = descending_ranks
            n_names = int(descending_ranks[-1])
            prev_index = indices[-1]
    np.subtract(n_names, names, out=names)
    return names, n_names


def _sort_lms_suffixes(text: SymbolSequence) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of LMS suffixes in ascending order, with each suffix's LCP with the previous one."""
    lms_positions = _find_lms_positions(text)
    names, n_names = _name_lms_substrings(text, lms_positions)
    if n_names < len(names):
        order, reduced_lcp = build_suffix_array(
            SymbolSequence(names, n_names, text.limit // 2 + 1, text.block)
        )
    else:
        order = allocate_disk_array(len(names), np.int32)
        reduced_lcp = allocate_disk_array(len(names), np.int16)
        for block in text.blocks(len(names)):
            order[names[block]] = np.arange(block.start, block.stop)
    for block in text.blocks(len(names)):
        indices = order[block].astype(np.int64)
        prev_indices = np.append(
            order[block.start - 1] if block.start else len(names), indices[:-1]
        )
        starts = lms_positions[indices]
        left = lms_positions[prev_indices + reduced_lcp[block]]
        right = lms_positions[indices + reduced_lcp[block]]
        known_lcp = np.minimum(right - starts, text.limit)
        yield starts, known_lcp + text.common_prefix(
            left, right, text.limit - known_lcp
        )


def _induce_suffix_order(
    text: SymbolSequence, lms_blocks: Iterable[tuple]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run both induction passes and yield all suffixes in descending order, in the format of :meth:`_InductionPass.run`."""
    builders = DiskArrayBuilder(np.int32), DiskArrayBuilder(np.int16)
    for positions, lcp, is_induced in _InductionPass(text, ascending=True).run(
        lms_blocks
    ):
        builders[0].append(positions[is_induced])
        builders[1].append(lcp[is_induced])
    builders[1].append(np.zeros(1))
    positions, lcp = (builder.finish()[::-1] for builder in builders)
    return _InductionPass(text, ascending=False).run(
        (positions[block], lcp[block]) for block in text.blocks(len(positions))
    )


class _InductionPass:
    """A single induced-sorting pass over the suffixes, starting from sorted seeds.

    Each symbol has an even bucket for induced suffixes, ordered by the rank of the suffix that induced them,
    followed by an odd bucket for seeds.
    """

    def __init__(self, text: SymbolSequence, ascending: bool) -> None:
        self.text, self.ascending = text, ascending
        self.queue = DiskPriorityQueue(text.block)
        # Rank 0 is reserved for "no suffix", and rank 1 for the empty suffix.
        self.rank = 2
        self.last_inducer = allocate_disk_array(
            text.alphabet if text.limit else 0, np.int64
        )
        self.last_bucket, self.last_position = -2, 0
        # Monotonic stack of the ranks whose LCP is smaller than all later ones, and their LCP values.
        self.low_ranks = np.array([1])
        self.low_prefixes = np.array([-1], np.int16)

    def run(
        self, seeds: Iterable[tuple]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of suffix positions, each suffix's LCP with the previous one, and whether it was induced."""
        self._seed(seeds)
        while self.queue:
            buckets, positions, lcp, target_buckets, merged_indices = self._next_front()
            inducers = np.flatnonzero(target_buckets >= buckets)
            keys = np.sort(target_buckets[inducers] << 32 | inducers)
            values = (positions[keys & _RANK_MASK] - 1) << 16
            if self.text.limit:
                values |= self._induce_prefixes(
                    buckets, positions, lcp, merged_indices, keys
                )
            self.queue.push(
                keys[len(merged_indices) :] + self.rank, values[len(merged_indices) :]
            )
            self.rank += len(positions)
            yield positions, lcp, buckets & 1 == 0

    def _seed(self, seeds: Iterable[tuple]) -> None:
        n_seeds = 0
        for positions, lcp in seeds:
            positions = positions.astype(np.int64)
            keys = (self._bucket(positions) + 1) << 32 | np.arange(len(positions))
            values = positions << 16 | lcp
            if (keys[1:] < keys[:-1]).any():
                keys.sort()
                values = values[keys & _RANK_MASK]
            self.queue.push(keys + n_seeds, values)
            n_seeds += len(positions)
        if self.ascending:
            last_suffix = np.array([len(self.text.symbols) - 1])
            self.queue.push(self._bucket(last_suffix) << 32 | 1, last_suffix << 16)
            if self.text.limit:
                self.last_inducer[self.text.symbols[-1]] = 1

    def _bucket(self, positions: np.ndarray) -> np.ndarray:
        """Return the even bucket of each suffix, or -1 for positions before the start of the text."""
        buckets = np.left_shift(self.text.symbols.take(positions), 1, dtype=np.int64)
        if not self.ascending:
            np.subtract(2 * (self.text.alphabet - 1), buckets, out=buckets)
        buckets[positions < 0] = -1
        return buckets

    def _next_front(self) -> tuple[np.ndarray, ...]:
        """Pop a block from the queue and merge in the suffixes it induces within its own bucket range.

        Returns buckets, positions, LCP values, the buckets of the preceding suffixes, and the indices of
        the merged suffixes, whose LCP values are still 0.
        """
        keys, values = self.queue.pop()
        while True:
            buckets, positions = keys >> 32, values >> 16
            target_buckets = self._bucket(positions - 1)
            induced = self._induced_within(buckets, positions, target_buckets)
            if induced is not None:
                break
            half = len(keys) // 2
            self.queue.push(keys[half:], values[half:])
            keys, values = keys[:half], values[:half]
        lcp = (values & _LCP_MASK).astype(np.int16)
        if not len(induced):
            return buckets, positions, lcp, target_buckets, induced
        induced_buckets = self._bucket(induced)
        merged_indices = np.searchsorted(buckets, induced_buckets, "right") + np.arange(
            len(induced)
        )
        order = np.argsort(np.append(buckets, induced_buckets), kind="stable")
        induced_arrays = (
            induced_buckets,
            induced,
            np.zeros(len(induced), np.int16),
            self._bucket(induced - 1),
        )
        return (
            *(
                np.append(*pair)[order]
                for pair in zip(
                    (buckets, positions, lcp, target_buckets), induced_arrays
                )
            ),
            merged_indices,
        )

    def _induced_within(
        self, buckets: np.ndarray, positions: np.ndarray, target_buckets: np.ndarray
    ) -> np.ndarray | None:
        """Return the sorted suffixes a block induces before its last bucket, or None if they exceed the memory budget."""
        max_bucket = buckets[-1]
        roots = np.flatnonzero(
            (target_buckets >= buckets) & (target_buckets < max_bucket)
        )
        if not len(roots):
            return roots
        sort_keys = [buckets[roots] << 32 | roots]
        parents = [np.arange(len(roots))]
        induced = []
        inducers = parents[0]
        positions = positions[roots] - 1
        buckets = target_buckets[roots]
        n_nodes = len(roots)
        while len(positions):
            sort_keys.append(buckets << 32 | _RANK_MASK)
            parents.append(inducers)
            induced.append(positions)
            target_buckets = self._bucket(positions - 1)
            active = np.flatnonzero(
                (target_buckets >= buckets) & (target_buckets < max_bucket)
            )
            inducers = n_nodes + active
            n_nodes = n_nodes + len(positions)
            positions = positions[active] - 1
            buckets = target_buckets[active]
            if n_nodes > 8 * self.text.block:
                return None
        # Suffixes sort by bucket and then by inducer order, so compare whole inducer chains by pointer doubling.
        sort_keys = np.concatenate(sort_keys)
        parents = np.concatenate(parents)
        for _ in range(len(induced).bit_length()):
            ranks = np.unique(sort_keys, return_inverse=True)[1]
            sort_keys = ranks << 32 | ranks[parents]
            parents = parents[parents]
        return np.concatenate(induced)[np.argsort(sort_keys[len(roots) :])]

    def _induce_prefixes(
        self,
        buckets: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray,
        merged_indices: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Fill in a block's LCP values in place, and return the LCP values of the suffixes it induces.

        The LCP of two adjacent suffixes in a bucket is one more than the minimum LCP between their inducers.
        """
        limit = self.text.limit
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        boundaries = bucket_starts[
            buckets[bucket_starts]
            == np.where(bucket_starts, buckets[bucket_starts - 1], self.last_bucket) + 1
        ]
        prev_positions = np.where(
            boundaries, positions[boundaries - 1], self.last_position
        )
        lcp[boundaries] = self.text.common_prefix(
            prev_positions, positions[boundaries], limit
        )

        symbols = keys >> 33
        range_ends = keys & _RANK_MASK
        symbol_starts = np.flatnonzero(run_start_mask(symbols))
        range_starts = np.roll(range_ends, 1) + 1
        range_starts[symbol_starts] = 0
        prior_minima = np.full(len(keys), limit - 1, np.int16)
        stack_indices = np.searchsorted(
            self.low_ranks, self.last_inducer[symbols[symbol_starts]], "right"
        )
        prior_minima[symbol_starts] = np.minimum(
            np.append(self.low_prefixes, limit)[stack_indices], limit - 1
        )

        # Suffixes merged into the block depend on each other, so iterate to a fixed point. Their LCP values grow
        # from 0 by at least one per step, so any value still below the step number is final.
        pending = np.arange(len(merged_indices))
        for step in range(1, limit + 1):
            new_lcp = 1 + np.minimum(
                prior_minima[pending],
                _range_minima(lcp, range_starts[pending], range_ends[pending]),
            )
            if np.array_equal(new_lcp, lcp[merged_indices[pending]]):
                break
            lcp[merged_indices[pending]] = new_lcp
            pending = pending[new_lcp >= step]

        self.last_inducer[symbols[symbol_starts - 1]] = (
            self.rank + range_ends[symbol_starts - 1]
        )
        self.last_bucket, self.last_position = buckets[-1], positions[-1]
        self._remember(lcp)
        return 1 + np.minimum(
            prior_minima, _range_minima(lcp, range_starts, range_ends)
        )

    def _remember(self, lcp: np.ndarray) -> None:
        reverse_minima = np.minimum.accumulate(lcp[::-1])
        minima_indices = np.flatnonzero(run_start_mask(reverse_minima))[::-1]
        keep_mask = self.low_prefixes < reverse_minima[-1]
        self.low_ranks = np.append(
            self.low_ranks[keep_mask], self.rank + len(lcp) - 1 - minima_indices
        )
        self.low_prefixes = np.append(
            self.low_prefixes[keep_mask], reverse_minima[minima_indices]
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table. Both ``starts`` and ``ends`` are inclusive."""
    # Compute floor(log2(length)) by extracting the float64 exponent.
    levels = ((ends - starts + 1.0).view(np.int64) >> 52) - 1023
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level, (prev_row, next_row) in enumerate(pairwise(table)):
        np.minimum(
            prev_row[: -(1 << level)],
            prev_row[1 << level :],
            out=next_row[: -(1 << level)],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )
