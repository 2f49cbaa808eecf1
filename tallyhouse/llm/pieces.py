"""Pieces: content-defined chunks used to find duplicate word or byte windows.

Each window selects an anchor based on its own content, and consecutive windows of a text with the same anchor
form a piece. Identical windows therefore fall in pieces with equal anchors, and a piece with a unique anchor
contains no duplicates. Each occurrence of a piece is a row of ``OCCURRENCE_SCHEMA``, holding its byte range
and a 128-bit digest. Text is fetched for only one occurrence of each relevant piece.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    length,
    struct,
    substring,
    transform,
)

from tallyhouse.llm.arrays import find_segment_indices
from tallyhouse.llm.spans import gaps, let, merge_spans, shift_spans
from tallyhouse.llm.steps import document_key, text_or_empty, aggregate_for_join

OCCURRENCE_SCHEMA = "doc STRUCT<doc_id: BIGINT, variant: INT>, start INT, size INT, high BIGINT, low BIGINT"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``doc`` key and ``text``, replacing null text with an empty string."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def build_occurrences(
    keys: pa.Array,
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> list:
    """Build the ``OCCURRENCE_SCHEMA`` columns for byte ranges in concatenated texts with the given keys and offsets."""
    view = data.data
    doc_indices = find_segment_indices(starts, offsets)
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(view[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return [
        keys.take(doc_indices),
        starts - offsets[doc_indices],
        stops - starts,
        high,
        low,
    ]


def assign_piece_ids(occurrences: DataFrame, **aggregations: Column) -> DataFrame:
    """Assign identical pieces the same ``piece`` ID and add ``aggregations`` computed over each piece's occurrences.

    The ID is the piece's minimum ``occurrence`` number. These numbers must be unique and already materialized.
    """
    pieces = aggregate_for_join(
        occurrences, ["high", "low"], piece=F.min("occurrence"), **aggregations
    )
    return occurrences.join(pieces, ["high", "low"]).drop("high", "low")


def attach_piece_text(pieces: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each piece, plus its bytes as ``text``."""
    pieces_by_doc = aggregate_for_join(
        pieces, ["doc"], pieces=collect_list(struct("start", "size", *columns))
    )
    source_docs = (
        select_keyed_texts(docs).dropDuplicates(["doc"]).join(pieces_by_doc, "doc")
    )

    def slice_pieces(data: Column) -> Column:
        return transform(
            "pieces",
            lambda piece: piece.withField(
                "text", substring(data, piece.start + 1, piece.size)
            ),
        )

    return source_docs.select(
        inline(let(col("text").cast("binary"), slice_pieces))
    ).select(*columns, "text")


def remove_spans(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Remove each occurrence's ``spans``, given relative to the occurrence's start, from its document.

    Returns ``doc_id``, ``text``, ``removed`` (the merged, sorted byte spans) and ``kept`` (the remaining bytes).
    """
    spans = occurrences.select(
        "doc", explode(shift_spans(col("spans"), col("start"))).alias("span")
    )
    removals = aggregate_for_join(
        spans, ["doc"], removed=merge_spans(collect_set("span"))
    )
    removed = coalesce("removed", array())

    def concat_kept_bytes(data: Column) -> Column:
        kept_spans = gaps(removed, length(data))
        parts = transform(
            kept_spans,
            lambda gap: substring(data, gap.start + 1, gap.stop - gap.start).cast(
                "string"
            ),
        )
        return array_join(parts, "").cast("binary")

    kept = let(col("text").cast("binary"), concat_kept_bytes)
    joined = select_keyed_texts(docs).join(removals, "doc", "left")
    return joined.select(
        "doc.doc_id", "text", removed.alias("removed"), kept.alias("kept")
    )
