"""Candidate pair verification for set similarity joins: a cheap filter that prunes most pairs, then exact Jaccard."""

from __future__ import annotations

import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.llm.arrays import distinct, from_binary_array
from tallyhouse.llm.texts import parse_arrow_schema
from tallyhouse.plans.sizing import get_core_count

SKETCH_WORDS = 8
MAX_TOKENS_PER_TILE = 1 << 20
MAX_PAIRS_PER_TILE = 1 << 18

_EDGE_SCHEMA = "left BIGINT, right BIGINT, jaccard DOUBLE"


def build_parity_sketches(
    tokens: np.ndarray, set_indices: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Build one sketch per set: a parity bitmap of its shared ``tokens``, followed by its unshared token count."""
    sketches = np.zeros((len(sizes), SKETCH_WORDS + 1), np.uint64)
    np.bitwise_xor.at(
        sketches, (set_indices, (tokens >> 6) % SKETCH_WORDS), 1 << (tokens & 63)
    )
    sketches[:, -1] = sizes - np.bincount(set_indices, minlength=len(sizes))
    return pa.ListArray.from_arrays(
        np.arange(len(sizes) + 1) * sketches.shape[1], sketches.view(np.int64).ravel()
    )


def passes_parity_filter(percent: int) -> Column:
    """Check whether the sets with ``sketch`` and ``other_sketch`` can reach ``percent`` Jaccard similarity.

    Each differing parity bit implies at least one token in the symmetric difference.
    """
    hamming_distance = " + ".join(
        f"bit_count(sketch[{word}] ^ other_sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    min_difference = (
        f"{hamming_distance} + sketch[{SKETCH_WORDS}] + other_sketch[{SKETCH_WORDS}]"
    )
    return expr(
        f"({min_difference}) * {100 + percent} <= (size + other_size) * {100 - percent}"
    )


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs with at least ``percent`` Jaccard similarity, along with their ``jaccard`` score.

    ``pairs`` (left, right, sizes) should be materialized, and refers to nodes of ``sets`` (node, size, tokens).
    Pairs are partitioned into the tiles of a square grid. Each set is shuffled once to every tile that needs it,
    regardless of how many pairs reference it there.
    """
    n_pairs, pair_tokens = pairs.selectExpr(
        "count(*)", "coalesce(sum(sizes), 0)"
    ).first()
    total_tokens = sets.selectExpr("coalesce(sum(size), 0)").first()[0]
    size_by_tokens = min(
        2 * total_tokens / MAX_TOKENS_PER_TILE,
        math.sqrt(pair_tokens / MAX_TOKENS_PER_TILE),
    )
    grid_size = math.ceil(
        max(
            size_by_tokens,
            math.sqrt(n_pairs / MAX_PAIRS_PER_TILE),
            math.sqrt(2 * get_core_count(pairs.sparkSession)),
        )
    )

    tiled_pairs = pairs.selectExpr(
        "left",
        "right",
        f"pmod(hash(left), {grid_size}L) * {grid_size} + pmod(hash(right), {grid_size}) AS tile",
    )
    tile_nodes = tiled_pairs.selectExpr(
        "tile AS destination", "explode(array(left, right)) AS node"
    ).distinct()
    replicated_sets = tile_nodes.join(sets.select("node", "size", "tokens"), "node")
    schema = parse_arrow_schema(_EDGE_SCHEMA)

    def verify_tile(tile_pairs: pa.Table, tile_sets: pa.Table) -> pa.Table:
        intersection, union = _compute_overlap_sizes(
            tile_pairs := tile_pairs.sort_by("left"), tile_sets.sort_by("node")
        )
        edges = pa.table(
            [tile_pairs["left"], tile_pairs["right"], intersection / union],
            schema=schema,
        )
        return edges.filter(100 * intersection >= percent * union)

    return (
        tiled_pairs.groupBy("tile")
        .cogroup(replicated_sets.groupBy("destination"))
        .applyInArrow(verify_tile, _EDGE_SCHEMA)
    )


def _compute_overlap_sizes(
    pairs: pa.Table, sets: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's intersection and union size. Expects pairs sorted by ``left`` and sets by ``node``."""
    tokens, offsets = from_binary_array(sets["tokens"], np.uint64)
    codes = np.split(distinct(tokens)[1], offsets[1:-1])
    left_indices, right_indices = (
        np.searchsorted(sets["node"].to_numpy(), pairs[side].to_numpy())
        for side in ("left", "right")
    )
    in_left = np.zeros(len(tokens), bool)
    intersections = []
    for left, group in groupby(
        zip(left_indices.tolist(), right_indices.tolist()), itemgetter(0)
    ):
        in_left[codes[left]] = True
        intersections += [np.count_nonzero(in_left[codes[right]]) for _, right in group]
        in_left[codes[left]] = False
    sizes = sets["size"].to_numpy()
    return (
        np.array(intersections),
        sizes[left_indices] + sizes[right_indices] - intersections,
    )
