"""Detect benchmark items in documents, using SimHash for candidate search and weighted shingles for verification.

Every item-sized window of a document gets a 64-bit SimHash of its words. Item fingerprints are indexed by four
16-bit blocks (multi-index hashing: Norouzi, Punjani and Fleet, 2012). Two fingerprints within the Hamming radius
differ by at most a quarter of it in some block, so no pair is missed. Each hit aligns the item with the document, and
the similarity is the fraction of the item's shingle weight found in the aligned window. Shingles are weighted by
inverse item frequency, so a template shared by many items does not mark a document as contaminated.

Words are lowercased runs of letters and digits, or single characters in scripts without spaces; punctuation, markup
and case do not affect matching. A complete item is always detected, as is any contiguous four fifths of one. Edited
items are detected if some window stays within the radius. An item shorter than a shingle is treated as a single
shingle and matched exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import lengths_to_offsets, find_segment_indices, hash_windows
from tallyhouse.llm.pieces import select_keyed_texts
from tallyhouse.llm.steps import (
    ScratchSpace,
    store,
    aggregate_for_join,
    exclude_documents,
)
from tallyhouse.llm.texts import (
    Columns,
    TokenizedTexts,
    split_folded_words,
    folding_table,
    map_arrow_partitions,
    slice_batches,
)
from tallyhouse.plans.sizing import spread

# Each item is indexed at the two largest window sizes that fit it, so items of all lengths share a few scans.
# Each size is odd (to avoid tied votes), at least 25% larger than the previous one, and fits in a one-byte counter.
WINDOW_WORDS = (1, 3, 5, 7, 9, 13, 17, 23, 29, 37, 47, 59, 75, 95, 119, 149, 187, 235)

MAX_INDEX_WORDS = 100_000
SCAN_BATCH_BYTES = 1 << 18

_N_BLOCKS = 4
_BYTE_ONES = np.uint64(0x0101010101010101)
_MATCHES_SCHEMA = "doc STRUCT<doc_id: BIGINT, variant: INT>, item_id BIGINT, similarity DOUBLE, first_word BIGINT"


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: SimHash Hamming radius for candidates, and weighted shingle overlap for verification."""

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Return one row per row of ``docs`` and item of ``benchmark`` (``item_id``, ``text``) that it contains.

    The columns are ``doc`` (the key), ``doc_id``, ``item_id``, and the ``similarity`` and ``first_word`` of the best
    window, with ties going to the earliest. IDs are only passed through. Duplicate items count once, and items with
    no words never match. Each task indexes about ``index_words`` item words; a larger benchmark takes several scans.
    """
    letters = folding_table("LMN")
    with ScratchSpace() as scratch:
        items = scratch.store(
            _build_weighted_items(benchmark, letters, matching.shingle_words, scratch)
        )
        n_scans = max(
            1,
            math.ceil(
                (items.agg(F.sum(F.size("words"))).first()[0] or 0) / index_words
            ),
        )
        texts = select_keyed_texts(spread(docs))
        match_dfs = []
        for scan_index in range(n_scans):
            item_shard = items.filter(
                pmod(xxhash64("item"), n_scans) == scan_index
            ).toArrow()
            match_dfs.append(
                store(
                    map_arrow_partitions(
                        texts,
                        partial(_scan_for_matches, item_shard, letters, matching),
                        _MATCHES_SCHEMA,
                    )
                )
            )
    return reduce(DataFrame.union, match_dfs).select(
        "doc", "doc.doc_id", "item_id", "similarity", "first_word"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged."""
    return exclude_documents(docs, find_benchmark_items(docs, benchmark, matching))


class SlidingSimHash:
    """Sliding-window SimHash over a sequence of hashes; each bit is a majority vote within the window."""

    def __init__(self, hashes: np.ndarray) -> None:
        # Prefix sums for all 64 bits, packed eight per uint64. Carries cancel when two sums are subtracted.
        self._counts = np.zeros((8, len(hashes) + 1), np.uint64)
        for bit, counts in enumerate(self._counts):
            np.cumsum(hashes >> bit & _BYTE_ONES, out=counts[1:])

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of each window of ``size`` hashes. ``size`` must be at most 255."""
        fingerprints = np.zeros(max(self._counts.shape[1] - size, 0), np.uint64)
        for bit, counts in enumerate(self._counts):
            votes = counts[size:] - counts[:-size]
            votes += _BYTE_ONES * (127 - size // 2)
            votes &= _BYTE_ONES << 7
            fingerprints |= votes >> (7 - bit)
        return fingerprints


class HammingIndex:
    """Multi-index hash table that finds all fingerprints within a Hamming radius of each query."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(1 << 16, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _N_BLOCKS]
        for block in self._blocks(fingerprints):
            neighbor_keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(neighbor_keys, minlength=1 << 16)
            entries = np.argsort(neighbor_keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    bucket_sizes > 0,
                    lengths_to_offsets(bucket_sizes).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. Pairs may be duplicated."""
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for block, (occupied, offsets, entries) in zip(
            self._blocks(queries), self._tables
        ):
            query_indices = np.flatnonzero(occupied.take(block))
            keys = block[query_indices]
            slots = offsets.take(keys)
            stops = offsets[1:].take(keys)
            while len(query_indices):
                candidates = entries.take(slots)
                in_radius = (
                    np.bitwise_count(
                        queries.take(query_indices)
                        ^ self._fingerprints.take(candidates)
                    )
                    <= self._radius
                )
                pairs.append((query_indices[in_radius], candidates[in_radius]))
                remaining = np.flatnonzero(slots + 1 < stops)
                query_indices = query_indices[remaining]
                slots = slots[remaining] + 1
                stops = stops[remaining]
        return tuple(map(np.concatenate, zip(*pairs)))

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T


def _build_weighted_items(
    benchmark: DataFrame, letters: np.ndarray, shingle_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each item's word hashes and its distinct shingles, weighted by inverse item frequency."""

    def compute_shingles(words: np.ndarray) -> np.ndarray:
        size = min(len(words), shingle_words)
        return np.unique(
            hash_windows(words, size).view(np.int64)[: len(words) - size + 1]
        )

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, texts in slice_batches(batches):
            words = split_folded_words(texts, letters)
            item_hashes = [
                words.hashes[start:stop] for start, stop in pairwise(words.offsets)
            ]
            yield [
                rows["item_id"],
                [item.view(np.int64) for item in item_hashes],
                [compute_shingles(item) for item in item_hashes],
            ]

    schema = "item_id BIGINT, words ARRAY<BIGINT>, shingles ARRAY<BIGINT>"
    items = map_arrow_partitions(
        benchmark.select("item_id", "text").distinct(), hash_items, schema
    )
    items = scratch.store(items.withColumn("item", monotonically_increasing_id()))
    item_shingles = items.select("item", explode("shingles").alias("shingle"))
    weighted = item_shingles.join(
        aggregate_for_join(item_shingles, ["shingle"], weight=1 / count("*")), "shingle"
    ).groupBy("item")
    weighted = weighted.agg(
        sort_array(collect_list(struct("shingle", "weight"))).alias("pairs")
    )
    return items.join(weighted, "item").selectExpr(
        "item", "item_id", "words", "pairs.shingle", "pairs.weight"
    )


class _ItemIndex:
    """Index over a shard of :func:`_build_weighted_items`: one Hamming index per window size, short items by shingle."""

    def __init__(self, items: pa.Table, matching: MatchConfig) -> None:
        self._matching = matching
        self._words = [row.values.to_numpy() for row in items["words"]]
        self._weights = [
            dict(zip(*pair))
            for pair in zip(items["shingle"].to_pylist(), items["weight"].to_pylist())
        ]
        windows = defaultdict(list)
        short_items = defaultdict(lambda: defaultdict(list))
        for item_index, words in enumerate(self._words):
            if len(words) < matching.shingle_words:
                (shingle,) = self._weights[item_index]
                short_items[len(words)][shingle].append(item_index)
                continue
            simhash = SlidingSimHash(words.view(np.uint64))
            for size in [size for size in WINDOW_WORDS if size <= len(words)][-2:]:
                window_hashes = simhash.of_size(size)
                windows[size].append(
                    (
                        window_hashes,
                        np.full(len(window_hashes), item_index),
                        np.arange(len(window_hashes)),
                    )
                )
        self._short = {
            size: (np.sort(list(items_by_shingle)), items_by_shingle)
            for size, items_by_shingle in short_items.items()
        }
        self._by_size = {}
        for size, entries in windows.items():
            fingerprints, item_indices, offsets = map(np.concatenate, zip(*entries))
            self._by_size[size] = (
                HammingIndex(fingerprints, matching.radius),
                item_indices,
                offsets,
            )

    def matches(
        self, words: TokenizedTexts
    ) -> dict[tuple[int, int], tuple[float, int]]:
        """Map each (text, item) pair that meets the threshold to its best similarity and that window's start."""
        candidates = self._alignments(words)
        best_matches = self._short_matches(words)
        shingles = hash_windows(words.hashes, self._matching.shingle_words).view(
            np.int64
        )
        for text_index, item_index, item_start in candidates.T.tolist():
            best_similarity = best_matches.get((text_index, item_index), (0.0, 0))[0]
            if best_similarity == 1:
                continue
            start = max(item_start, words.offsets[text_index])
            stop = min(
                item_start + len(self._words[item_index]), words.offsets[text_index + 1]
            )
            window = shingles[
                start : max(start, stop - self._matching.shingle_words + 1)
            ]
            weights = self._weights[item_index]
            overlap = weights.keys() & window.tolist()
            similarity = (
                math.fsum(map(weights.get, overlap)) / math.fsum(weights.values())
                if overlap
                else 0.0
            )
            if (
                similarity > best_similarity
                and similarity >= self._matching.min_similarity
            ):
                best_matches[text_index, item_index] = (
                    similarity,
                    start - words.offsets[text_index],
                )
        return best_matches

    def _short_matches(
        self, words: TokenizedTexts
    ) -> dict[tuple[int, int], tuple[float, int]]:
        """Like :meth:`matches`, but find the first exact occurrence of each item shorter than a shingle."""
        best_matches = {}
        for size, (shingles, items_by_shingle) in self._short.items():
            windows = hash_windows(words.hashes, size).view(np.int64)
            is_indexed = (
                shingles.take(np.searchsorted(shingles, windows), mode="clip")
                == windows
            )
            positions = np.flatnonzero(is_indexed & (words.remaining() >= size))
            hits, first_indices = np.unique(
                [find_segment_indices(positions, words.offsets), windows[positions]],
                axis=1,
                return_index=True,
            )
            for (text_index, shingle), position in zip(
                hits.T.tolist(), positions[first_indices]
            ):
                best_matches.update(
                    {
                        (text_index, item_index): (
                            1.0,
                            position - words.offsets[text_index],
                        )
                        for item_index in items_by_shingle[shingle]
                    }
                )
        return best_matches

    def _alignments(self, words: TokenizedTexts) -> np.ndarray:
        """Return the distinct (text, item, item start position) candidates for all windows within the radius."""
        simhash = SlidingSimHash(words.hashes)
        candidates = [np.zeros((3, 0), np.int64)]
        for size, (index, item_indices, offsets) in self._by_size.items():
            positions, entries = index.search(simhash.of_size(size))
            text_indices = find_segment_indices(positions, words.offsets)
            in_bounds = positions + size <= words.offsets[text_indices + 1]
            candidates.append(
                np.array(
                    [text_indices, item_indices[entries], positions - offsets[entries]]
                )[:, in_bounds]
            )
        return np.unique(np.concatenate(candidates, axis=1), axis=1)


def _scan_for_matches(
    items: pa.Table,
    letters: np.ndarray,
    matching: MatchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    index = _ItemIndex(items, matching)
    for rows, texts in slice_batches(batches, SCAN_BATCH_BYTES):
        if matches := index.matches(split_folded_words(texts, letters)):
            (text_indices, item_indices), (similarities, starts) = map(
                list, zip(*matches)
            ), map(list, zip(*matches.values()))
            yield [
                rows["doc"].take(text_indices),
                items["item_id"].take(item_indices).combine_chunks(),
                similarities,
                starts,
            ]
