"""Remove passages that already appear in an earlier document, by iteratively doubling word windows.

Short windows are compared first. Only those that occur in at least two documents are extended to twice their
length, repeating until no candidates remain. For 50-word passages the window lengths are 13, 25 and 50, and the
last level resolves all remaining candidates. The short windows start at anchors (see ``pieces``), which misses
no duplicates and shuffles only about one row per fourteen words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.llm.arrays import (
    combine_hashes,
    find_minimizer_runs,
    lengths_to_offsets,
    find_segment_indices,
    hash_windows,
)
from tallyhouse.llm.pieces import (
    OCCURRENCE_SCHEMA,
    select_keyed_texts,
    assign_piece_ids,
    build_occurrences,
    remove_spans,
    attach_piece_text,
)
from tallyhouse.llm.spans import merge_spans, span
from tallyhouse.llm.steps import ScratchSpace, store, aggregate_for_join
from tallyhouse.llm.texts import (
    Columns,
    map_arrow_partitions,
    slice_batches,
    split_words,
)
from tallyhouse.plans.sizing import spread

# Maximum window length at the first level, in words.
FIRST_LEVEL_WORDS = 16


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every run of ``min_words`` consecutive words that also appears in a document with a smaller id.

    Windows of the input are compared by 128-bit fingerprint, without normalizing words and ignoring the
    whitespace between them. Returns ``doc_id``, ``text``, ``removed`` (byte spans) and ``kept`` (the text
    without those spans) for every row. Rows with the same id are not deduplicated against each other.
    Rows with a null id are left unchanged and do not affect other rows.
    """
    lengths = _doubling_lengths(min_words)
    with ScratchSpace() as scratch:
        with ScratchSpace() as level_scratch:
            *_, candidates = _iter_candidates_by_level(
                _hash_anchored_windows(docs, min_words, lengths),
                len(lengths),
                level_scratch,
            )
            occurrences = scratch.store(
                assign_piece_ids(
                    candidates.drop("ladder"), first_id=F.min("doc.doc_id")
                )
            )

        # A piece's windows can occur outside its exact duplicates only if another piece has the same anchor.
        pieces = occurrences.filter("occurrence = piece")
        shared_anchor_pieces = pieces.join(
            aggregate_for_join(pieces, ["window"], n=count("*")).filter("n > 1"),
            "window",
            "left_semi",
        )
        windows = scratch.store(
            _expand_full_windows(
                attach_piece_text(shared_anchor_pieces, docs, "piece", "first_id"),
                min_words,
            )
        )
        duplicate_windows = windows.join(
            _find_cross_document_keys(windows, ["high", "low"], "first_id"),
            ["high", "low"],
        )
        duplicate_windows = duplicate_windows.filter("first_id > earliest").groupBy(
            "piece"
        )
        piece_spans = scratch.store(
            duplicate_windows.agg(
                merge_spans(collect_list(struct("start", "stop"))).alias("spans")
            )
        )

        full_span = array(span(lit(0), col("size")))
        spans = when(col("doc.doc_id") > col("first_id"), full_span).otherwise(
            col("spans")
        )
        spans_to_remove = occurrences.join(piece_spans, "piece", "left").select(
            "doc", "start", spans.alias("spans")
        )
        spans_to_remove = store(spans_to_remove.filter("spans IS NOT NULL"))
    return remove_spans(docs, spans_to_remove).withColumn(
        "kept", col("kept").cast("string")
    )


def find_longest_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """How long repeated passages are: keep doubling past ``min_words`` for as long as any window survives.

    Returns ``doc_id`` and ``n_words``, the last length at which one of the document's anchored windows
    occurred in another document too. Documents that share no such window are left out.
    """
    lengths = _doubling_lengths(min_words) + [
        min_words << level for level in range(31 - min_words.bit_length())
    ]
    with ScratchSpace() as scratch:
        levels = _iter_candidates_by_level(
            _hash_anchored_windows(docs, min_words, lengths), len(lengths), scratch
        )
        matches_by_level = [
            candidates.select("doc.doc_id", lit(length).alias("n_words"))
            for length, candidates in zip(lengths, levels)
        ]
        return store(
            reduce(DataFrame.union, matches_by_level)
            .groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"))
        )


def _doubling_lengths(min_words: int) -> list[int]:
    """Return the window lengths leading up to ``min_words``, each half of the next, rounded up."""
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    lengths = [(min_words + 1) // 2]
    while lengths[0] > FIRST_LEVEL_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _iter_candidates_by_level(
    anchored_windows: DataFrame, n_levels: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield the candidates remaining after each level, with their ``window`` hash, stopping once none remain."""
    candidates = scratch.store(anchored_windows)
    for level in range(n_levels):
        extended = candidates.withColumn("window", get("ladder", level))
        duplicate_keys = _find_cross_document_keys(extended, ["window"], "doc.doc_id")
        candidates = scratch.store(extended.join(duplicate_keys, "window", "left_semi"))
        yield candidates
        if candidates.isEmpty():
            return


def _find_cross_document_keys(
    df: DataFrame, keys: list[str], id_column: str
) -> DataFrame:
    return aggregate_for_join(
        df, keys, earliest=F.min(id_column), latest=F.max(id_column)
    ).filter("earliest < latest")


def _hash_anchored_windows(
    docs: DataFrame, min_words: int, lengths: list[int]
) -> DataFrame:
    """Return piece occurrences with ``ladder``, one window hash for each of ``lengths`` that fits at the anchor."""
    n_anchor_positions = min_words // 2 + 1

    def extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in slice_batches(batches):
            words = split_words(texts)
            remaining = words.remaining()
            hashes = hash_windows(words.hashes, lengths[0])
            first_windows, last_windows, anchors = find_minimizer_runs(
                hashes, remaining >= min_words, n_anchor_positions
            )
            fits_in_text = remaining[anchors, None] >= np.array(lengths)
            level_hashes = np.zeros(fits_in_text.shape, np.uint64)
            for level in range(fits_in_text.any(axis=0).sum()):
                hashes = hash_windows(
                    hashes, lengths[level], lengths[max(level - 1, 0)]
                )
                level_hashes[:, level] = hashes[anchors]
            hash_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(fits_in_text.sum(axis=1)),
                level_hashes[fits_in_text].view(np.int64),
            )
            starts = words.starts[first_windows]
            stops = words.stops[last_windows + min_words - 1]
            yield [
                *build_occurrences(
                    batch["doc"], words.data, words.text_starts, starts, stops
                ),
                hash_lists,
            ]

    texts = select_keyed_texts(spread(docs).filter("doc_id IS NOT NULL"))
    occurrences = map_arrow_partitions(
        texts, extract_occurrences, f"{OCCURRENCE_SCHEMA}, ladder ARRAY<BIGINT>"
    )
    return occurrences.withColumn("occurrence", monotonically_increasing_id())


def _expand_full_windows(pieces: DataFrame, min_words: int) -> DataFrame:
    """Run the final doubling step: return the fingerprint and byte span of every ``min_words`` window in each piece."""

    def fingerprint_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in slice_batches(batches):
            words = split_words(texts)
            first_words = np.flatnonzero(words.remaining() >= min_words)
            row_indices = find_segment_indices(first_words, words.offsets)
            text_starts = words.text_starts[row_indices]
            hash_halves = [
                hash_windows(combine_hashes(words.hashes, seed), min_words)[
                    first_words
                ].view(np.int64)
                for seed in (1, 2)
            ]
            starts = words.starts[first_words] - text_starts
            stops = words.stops[first_words + min_words - 1] - text_starts
            yield [
                batch["piece"].take(row_indices),
                batch["first_id"].take(row_indices),
                *hash_halves,
                starts,
                stops,
            ]

    return map_arrow_partitions(
        pieces,
        fingerprint_windows,
        "piece BIGINT, first_id BIGINT, high BIGINT, low BIGINT, start INT, stop INT",
    )
