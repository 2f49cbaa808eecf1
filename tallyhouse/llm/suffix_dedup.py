"""Exact substring deduplication with sharded suffix arrays: remove every long byte string that occurs more than once.

Texts are split into overlapping pieces (see ``pieces``) and partitioned by anchor, so all occurrences of a
substring land in the same shard. Pieces with a unique anchor are filtered out, and identical pieces are collapsed
into one row with a count. Anchors whose first occurrences are adjacent share a shard, where their pieces are merged
again. Each task builds its shard's suffix array on disk (see ``induced_sorting``). A substring is repeated if the
adjacent suffixes that start with it represent at least two occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    run_start_mask,
    combine_hashes,
    find_minimizer_runs,
    sliding_uint64_view,
    lengths_to_offsets,
    find_segment_indices,
    hash_spans,
)
from tallyhouse.llm.induced_sorting import (
    BLOCK_SIZE,
    MAX_LCP,
    MAX_SYMBOLS,
    SymbolSequence,
    build_suffix_array,
)
from tallyhouse.llm.pieces import (
    OCCURRENCE_SCHEMA,
    select_keyed_texts,
    assign_piece_ids,
    build_occurrences,
    remove_spans,
    attach_piece_text,
)
from tallyhouse.llm.spans import merge_spans, shift_spans
from tallyhouse.llm.spill import DiskArrayBuilder
from tallyhouse.llm.steps import ScratchSpace, store, aggregate_for_join
from tallyhouse.llm.texts import (
    Columns,
    concat_text_bytes,
    map_arrow_partitions,
    slice_batches,
)
from tallyhouse.plans.sizing import MAX_TASKS, get_core_count, spread

SHARD_BYTES = 4 << 20
MAX_GROUP_SIZE = 1024
SPLIT_FANOUT = 8
SCAN_BYTES = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    shard_bytes: int = SHARD_BYTES,
    max_group: int = MAX_GROUP_SIZE,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at another position, in the same row or another.

    Returns ``doc_id``, ``text``, ``removed`` (maximal byte spans) and ``kept`` (the remaining bytes, which may end
    mid-character) for every row. Ids are ignored, so duplicated text is removed from every row that contains it.

    The other parameters only affect performance. An anchor with more than ``max_group`` distinct pieces is split
    across shards. Memory per task is a few hundred bytes times ``block``, regardless of shard size.
    """
    if not 8 <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be from 8 to {MAX_LCP}")
    anchor_bytes = max(8, min_bytes // 8)
    with ScratchSpace() as scratch:
        with ScratchSpace() as anchor_scratch:
            anchored_pieces = anchor_scratch.store(
                _extract_anchored_pieces(docs, min_bytes, anchor_bytes)
            )
            shared_anchors = (
                aggregate_for_join(
                    anchored_pieces, ["anchor"], n=count("*"), home=F.min("occurrence")
                )
                .filter("n > 1")
                .drop("n")
            )
            candidates = anchor_scratch.store(
                anchored_pieces.join(shared_anchors, "anchor")
            )
            occurrences = scratch.store(assign_piece_ids(candidates, copies=count("*")))
        pieces = attach_piece_text(
            occurrences.filter("occurrence = piece"),
            docs,
            "piece",
            "anchor",
            "home",
            "lead",
            "copies",
        )
        finder = _RepeatFinder(min_bytes, shard_bytes, max_group, block, scratch)
        repeats = finder.repeats(pieces, min_bytes - anchor_bytes + 1)
        spans_to_remove = store(
            occurrences.join(repeats, "piece").select("doc", "start", "spans")
        )
    return remove_spans(docs, spans_to_remove)


def _extract_anchored_pieces(
    docs: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return piece occurrences with ``anchor`` (the anchor's hash) and ``lead`` (its byte offset in the piece)."""

    def extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in slice_batches(batches):
            data, offsets = concat_text_bytes(texts)
            is_window_start = _mark_window_starts(
                np.diff(offsets), np.maximum(np.diff(offsets) - min_bytes, 0), True
            )
            runs = []
            for start in range(0, len(is_window_start), SCAN_BYTES):
                byte_ngrams = sliding_uint64_view(
                    data[start : start + SCAN_BYTES + min_bytes]
                ).copy()
                anchor_suffixes = byte_ngrams[anchor_bytes - 8 :]
                ranks = combine_hashes(
                    byte_ngrams[: len(anchor_suffixes)], anchor_suffixes
                )
                chunk_mask = is_window_start[start : start + SCAN_BYTES]
                runs.append(
                    start
                    + np.array(
                        find_minimizer_runs(
                            ranks, chunk_mask, min_bytes - anchor_bytes + 1
                        )
                    )
                )
            first_windows, last_windows, anchors = np.concatenate(runs, axis=1)
            # Merge pieces that were split at a scan chunk boundary.
            is_run_start = np.diff(anchors, prepend=-1) != 0
            is_run_end = np.diff(anchors, append=-1) != 0
            first_windows = first_windows[is_run_start]
            last_windows = last_windows[is_run_end]
            anchors = anchors[is_run_start]
            hashes = hash_spans(
                data, anchors, np.full(len(anchors), anchor_bytes)
            ).view(np.int64)
            yield [
                *build_occurrences(
                    batch["doc"], data, offsets, first_windows, last_windows + min_bytes
                ),
                hashes,
                anchors - first_windows,
            ]

    occurrences = map_arrow_partitions(
        select_keyed_texts(spread(docs)),
        extract_occurrences,
        f"{OCCURRENCE_SCHEMA}, anchor BIGINT, lead INT",
    )
    return occurrences.withColumn("occurrence", monotonically_increasing_id())


def _mark_window_starts(
    sizes: np.ndarray, n_windows: np.ndarray, fill_values: np.ndarray | bool
) -> np.ndarray:
    """Build a per-byte array over consecutive items: each item's fill value in its first ``n_windows`` bytes, else 0."""
    values = np.zeros((len(sizes), 2), np.asarray(fill_values).dtype)
    values[:, 0] = fill_values
    return np.repeat(
        values.ravel(), np.column_stack([n_windows, sizes - n_windows]).ravel()
    )


class _RepeatFinder:
    """Finds repeated spans in distinct pieces, given the columns piece, anchor, home, lead, copies and text."""

    def __init__(
        self,
        min_bytes: int,
        shard_bytes: int,
        max_group: int,
        block: int,
        scratch: ScratchSpace,
    ) -> None:
        self.min_bytes = min_bytes
        self.shard_bytes = shard_bytes
        self.max_group = max_group
        self.block = block
        self.scratch = scratch

    def repeats(self, pieces: DataFrame, max_windows: int) -> DataFrame:
        """Return the repeated ``spans`` of each ``piece`` that has any. Assumes at most ``max_windows`` windows per piece."""
        with ScratchSpace() as scratch:
            pieces = scratch.store(pieces.withColumn("size", F.length("text")))
            skewed_anchors = scratch.store(
                pieces.groupBy("anchor").count().filter(col("count") > self.max_group)
            )
            if max_windows == 1 or skewed_anchors.isEmpty():
                spans = self._sort_shards(pieces)
            else:
                spans = self._divide(
                    pieces.join(skewed_anchors, "anchor", "left_semi"),
                    max_windows,
                    scratch,
                )
                spans = spans.union(
                    self._sort_shards(
                        pieces.join(skewed_anchors, "anchor", "left_anti")
                    )
                )
            merged_spans = merge_spans(collect_list(struct("start", "stop")))
            return self.scratch.store(
                spans.groupBy("piece").agg(merged_spans.alias("spans"))
            )

    def _sort_shards(self, pieces: DataFrame) -> DataFrame:
        total_bytes = pieces.agg(F.sum("size")).first()[0] or 0
        n_shards = max(
            get_core_count(pieces.sparkSession),
            min(total_bytes // self.shard_bytes, MAX_TASKS),
            4 * total_bytes // MAX_SYMBOLS,
        )
        shards = pieces.repartitionByRange(n_shards, "home").sortWithinPartitions(
            "piece"
        )
        find_repeats = partial(
            _find_shard_repeats, min_bytes=self.min_bytes, block=self.block
        )
        return map_arrow_partitions(
            shards.select("piece", "copies", "text"),
            find_repeats,
            "piece BIGINT, start INT, stop INT",
        )

    def _divide(
        self, pieces: DataFrame, max_windows: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Split the pieces of skewed anchors into subpieces with longer, more selective anchors, and search those.

        Windows that start at a similar distance before the anchor overlap in most of their bytes, and that
        overlap becomes their new anchor. With one window per subpiece, each anchor has a single distinct subpiece.
        """
        band_width = -(-max_windows // SPLIT_FANOUT)
        last_window = col("size") - self.min_bytes
        bands = F.sequence(
            ((col("lead") - last_window) / band_width).cast("int"),
            (col("lead") / band_width).cast("int"),
        )
        overlap_start = col("lead") - col("band") * band_width
        band_first = greatest(overlap_start - band_width + 1, lit(0))
        band_last = least(overlap_start, last_window)
        subpieces = pieces.withColumn("band", explode(bands)).select(
            col("piece").alias("whole"),
            band_first.alias("offset"),
            "copies",
            xxhash64(
                "band",
                substring("text", overlap_start + 1, self.min_bytes - band_width + 1),
            ).alias("anchor"),
            (overlap_start - band_first).alias("lead"),
            substring(
                "text", band_first + 1, band_last - band_first + self.min_bytes
            ).alias("text"),
        )
        shared_anchors = scratch.store(
            subpieces.groupBy("anchor")
            .agg(F.sum("copies").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        subpieces = subpieces.join(shared_anchors, "anchor", "left_semi").withColumns(
            {
                "digest": unhex(sha2("text", 256)),
                "occurrence": monotonically_increasing_id(),
            }
        )
        subpieces = scratch.store(subpieces)
        distinct_subpieces = subpieces.groupBy("anchor", "lead", "text").agg(
            F.min("occurrence").alias("piece"),
            col("anchor").alias("home"),
            F.sum("copies").alias("copies"),
        )
        piece_ids = subpieces.groupBy("digest").agg(F.min("occurrence").alias("piece"))
        subpiece_spans = subpieces.join(
            piece_ids.join(self.repeats(distinct_subpieces, band_width), "piece"),
            "digest",
        )
        return subpiece_spans.select(
            col("whole").alias("piece"),
            inline(shift_spans(col("spans"), col("offset"))),
        )


def _concatenate_pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> list[np.ndarray]:
    """Concatenate a partition's pieces, writing the overlap between consecutive pieces only once.

    Returns the bytes; the occurrence count (capped at 2) of the window starting at each byte, or 0 if there is none;
    the piece ids; and the piece offsets.
    """
    builders = (
        DiskArrayBuilder(np.uint8),
        DiskArrayBuilder(np.uint8),
        DiskArrayBuilder(np.int64),
        DiskArrayBuilder(np.int64),
    )
    length = 0
    overlap = min_bytes - 1
    for batch, texts in slice_batches(batches):
        adjacent_pairs = pairwise([*texts, b""])
        segments = [
            text[:-overlap] if next_text.startswith(text[-overlap:]) else text
            for text, next_text in adjacent_pairs
        ]
        offsets = length + lengths_to_offsets([len(segment) for segment in segments])
        n_windows = np.array([len(text) - overlap for text in texts])
        counts = _mark_window_starts(
            np.diff(offsets), n_windows, np.minimum(batch["copies"], 2).astype(np.uint8)
        )
        for builder, values in zip(
            builders,
            (
                np.frombuffer(b"".join(segments), np.uint8),
                counts,
                batch["piece"],
                offsets[:-1],
            ),
        ):
            builder.append(values)
        length = offsets[-1]
    return [builder.finish() for builder in builders]


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], min_bytes: int, block: int
) -> Iterator[Columns]:
    """Build the suffix array of a partition's pieces and yield the repeated spans of each piece."""
    symbols, counts, piece_ids, offsets = _concatenate_pieces(batches, min_bytes)
    length = len(symbols)
    sequence = SymbolSequence(symbols, 256, min_bytes, block)
    suffix_array, lcp = build_suffix_array(sequence)
    window_starts = np.zeros(0, np.int32)
    window_group_ids = np.zeros(0, np.int64)
    n_groups = 0
    for chunk in sequence.blocks(length):
        group_ids = n_groups + np.cumsum(lcp[chunk] < min_bytes)
        is_window = counts[suffix_array[chunk]] > 0
        window_starts = np.append(window_starts[-1:], suffix_array[chunk][is_window])
        window_group_ids = np.append(window_group_ids[-1:], group_ids[is_window])
        match_indices = np.flatnonzero(window_group_ids[1:] == window_group_ids[:-1])
        counts[window_starts[match_indices]] = counts[
            window_starts[match_indices + 1]
        ] = 2
        n_groups = group_ids[-1]

    for chunk in sequence.blocks(length):
        is_repeated = counts[chunk] == 2
        piece_starts = offsets[
            slice(*np.searchsorted(offsets, [chunk.start, chunk.stop]))
        ]
        boundaries = np.union1d(
            chunk.start + np.flatnonzero(run_start_mask(is_repeated)), piece_starts
        )
        is_repeated_run = is_repeated[boundaries - chunk.start]
        starts = boundaries[is_repeated_run]
        stops = np.append(boundaries[1:], chunk.stop)[is_repeated_run]
        piece_indices = find_segment_indices(starts, offsets)
        yield [
            piece_ids[piece_indices],
            starts - offsets[piece_indices],
            stops - 1 + min_bytes - offsets[piece_indices],
        ]
