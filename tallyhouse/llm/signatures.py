"""Prefix filtering with token combinations: any two sufficiently similar sets share at least one signature.

Based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa (2016). A set's tokens are sorted by ascending frequency and
grouped into frequency classes. Class 1 tokens are signatures on their own; in class k, signatures are combinations
of k tokens, which are far more selective. To limit the number of combinations, each class is hash-partitioned into
cells, and only tokens in the same cell are combined. The prefix is extended until any set that shares none of its
signatures must be missing more tokens than the similarity threshold allows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import run_start_mask, combine_hashes, expand_lengths

# A set of n tokens has between n / 16 and n / 8 cells per class. Sets too small for one cell use single tokens only.
TOKENS_PER_CELL = 8


class TokenSets(NamedTuple):
    """A batch of sets: their sizes and their shared tokens (those also found in another set), in global token order.

    ``offsets`` delimits each set's tokens, and ``classes`` gives each token's frequency class: 1, 2 or 3.
    """

    sizes: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    classes: np.ndarray


def min_required_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum overlap each set needs for a match, which is also the minimum size of a matching set."""
    return -(-sizes * percent // 100)


def compute_prefix_signatures(
    sets: TokenSets, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and size bound of each signature.

    The size bound is the size of the largest set that can match when this is the first signature they share.
    """
    # Matching sets must use the same cells, so also emit signatures at the scale of the smallest possible match.
    max_exponent, min_exponent = (
        np.frexp(sizes)[1] - 1
        for sizes in (sets.sizes, min_required_overlap(sets.sizes, percent))
    )
    set_indices, exponent_offsets = expand_lengths(max_exponent - min_exponent + 1)
    scales = 1 << (min_exponent[set_indices] + exponent_offsets)
    sizes = sets.sizes[set_indices]
    n_shared = np.diff(sets.offsets)[set_indices]

    segment_ids, positions = expand_lengths(n_shared)
    token_indices = sets.offsets[set_indices][segment_ids] + positions
    tokens = sets.tokens[token_indices]
    n_cells = (scales // TOKENS_PER_CELL)[segment_ids]
    classes = np.where(n_cells > 0, sets.classes[token_indices], 1)

    # ``cell_members`` indexes the combinable tokens, grouped by cell; ``cell_ranks`` is each token's rank in its cell.
    cell_members = np.flatnonzero(classes > 1)
    cell_keys = (
        (tokens[cell_members] >> 1).view(np.int64) % n_cells[cell_members] << 2
        | classes[cell_members]
        | segment_ids[cell_members] << 32
    )
    order = np.argsort(cell_keys, kind="stable")
    cell_members = cell_members[order]
    cell_starts = np.flatnonzero(run_start_mask(cell_keys[order]))
    cell_ranks, member_positions = np.zeros((2, len(tokens)), np.int64)
    cell_ranks[cell_members], member_positions[cell_members] = expand_lengths(
        np.diff(cell_starts, append=len(cell_members))
    )[1], np.arange(len(cell_members))

    # Each token that completes a signature adds one to the tokens another set must be missing to share none so far.
    ends_signature = cell_ranks >= classes - 1
    n_prior_ends = np.cumsum(ends_signature) - ends_signature
    min_missing = (
        (sizes - n_shared)[segment_ids]
        + n_prior_ends
        - n_prior_ends[np.arange(len(tokens)) - positions]
    )
    last_indices = np.flatnonzero(
        ends_signature
        & (min_missing <= (sizes - min_required_overlap(sizes, percent))[segment_ids])
    )

    hashes = combine_hashes(
        tokens[last_indices], scales[segment_ids[last_indices]].view(np.uint64)
    )
    first_indices = last_indices
    for width in (2, 3):
        extend_mask = classes[last_indices] >= width
        parents, lookback = expand_lengths(
            np.where(extend_mask, cell_ranks[first_indices], 1)
        )
        last_indices = last_indices[parents]
        hashes = hashes[parents]
        first_indices = first_indices[parents]
        extend_mask = extend_mask[parents]
        first_indices[extend_mask] = cell_members[
            member_positions[first_indices[extend_mask]] - 1 - lookback[extend_mask]
        ]
        hashes[extend_mask] = combine_hashes(
            hashes[extend_mask], tokens[first_indices[extend_mask]]
        )

    set_size = sizes[segment_ids[last_indices]]
    return (
        set_indices[segment_ids[last_indices]],
        hashes,
        (set_size - min_missing[last_indices]) * (100 + percent) // percent - set_size,
    )
