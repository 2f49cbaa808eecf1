"""Texts as arrays of words or code points, a bounded slice of a task's rows at a time."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, regexp_extract_all
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    find_true_runs,
    hash_spans,
)
from tallyhouse.llm.steps import unused_column_name

SLICE_BYTES = 1 << 20

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# No letter or digit lies at or beyond the last of these code points.
FOLDING_TABLE_SIZE = 0x34000

# The starts and stops of the code points of scripts that put no spaces between words.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),  # Thai, Lao
        (0x1000, 0x10A0),  # Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x1950, 0x1AB0),  # Tai Le, New Tai Lue, Buginese, Tai Tham
        (0x1B00, 0x1B80),  # Balinese
        (0x3000, 0x3130),  # Ideographic marks, kana, Bopomofo
        (0x3190, 0x3200),  # Kanbun, more Bopomofo and kana
        (0x3400, 0xA4D0),  # Han, Yi
        (0xA980, 0xAA00),  # Javanese, more Myanmar
        (0xAA60, 0xAAE0),  # More Myanmar, Tai Viet
        (0xF900, 0xFB00),  # Han compatibility forms
        (0xFF66, 0xFFA0),  # Half-width kana
        (0x16FE0, 0x1B300),  # Tangut, Khitan, historic kana, Nushu
        (0x20000, FOLDING_TABLE_SIZE),  # Rare Han
    ]
)

Columns = Sequence[np.ndarray | pa.Array | list]


class TokenizedTexts(NamedTuple):
    """The words of several texts, which lie one after the other in ``data``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def remaining(self) -> np.ndarray:
        """For each word, how many words its text has from it on."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.hashes)
        )


def tokenize_column(text: Column) -> Column:
    """The words of a text, by built-in functions."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def concat_text_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space after each and padding at the end, and their offsets."""
    return np.frombuffer(b" ".join([*texts, b" " * 8]), np.uint8), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def split_words(texts: list[bytes]) -> TokenizedTexts:
    """Find and hash the matches of ``WORD_PATTERN``."""
    data, text_starts = concat_text_bytes(texts)
    starts, stops = find_true_runs((data != 32) & (data - 9 > 4))
    hashes = hash_spans(data, starts, stops - starts)
    return TokenizedTexts(
        data, text_starts, starts, stops, hashes, np.searchsorted(starts, text_starts)
    )


def decode_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts with a line feed after each, and their offsets."""
    strings = [text.decode(errors="replace") for text in texts]
    points = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets([len(string) + 1 for string in strings])


def encode_texts(points: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The inverse of :func:`code_points`."""
    whole = str(points.data, "utf-32-le")
    return [
        whole[start : stop - 1].encode() for start, stop in pairwise(offsets.tolist())
    ]


@cache
def folding_table(categories: str) -> np.ndarray:
    """Maps code points of the given major Unicode categories to lower case, and all others to a space.

    Build it before a job and use it with ``take(mode="clip")``.
    """
    characters = map(chr, range(FOLDING_TABLE_SIZE))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else 32
            for c in characters
        ],
        "u4",
    )


def split_folded_words(texts: list[bytes], table: np.ndarray) -> TokenizedTexts:
    """The words that remain once a :func:`folding_table` has been applied; in unspaced scripts, the characters."""
    points, offsets = decode_code_points(texts)
    points = table.take(points, mode="clip")
    high = np.flatnonzero(points >= _UNSPACED_SCRIPT_RANGES.item(0))
    alone = high[
        np.searchsorted(_UNSPACED_SCRIPT_RANGES, points[high], "right") % 2 == 1
    ]
    if len(alone):
        points = np.insert(points, np.concatenate([alone, alone + 1]), 32)
        offsets = offsets + 2 * np.searchsorted(alone, offsets)
    return split_words(encode_texts(points, offsets))


def iter_text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive whole texts of about ``slice_bytes`` together, each time with the first one's row."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(column).to_numpy() + 1)
    even_bytes = offsets[-1] // max(1, round(offsets[-1] / slice_bytes)) + 1
    for first, stop in pairwise(
        [
            *np.flatnonzero(run_start_mask(offsets[:-1] // even_bytes)).tolist(),
            len(column),
        ]
    ):
        yield first, column[first:stop].to_pylist()


def parse_arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a list of SQL column definitions."""
    return to_arrow_schema(StructType.fromDDL(columns))


def build_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of the given arrays or lists, converted to the schema's types."""
    return pa.record_batch(
        [
            pa.array(column, kind)
            for column, kind in zip(columns, schema.types, strict=True)
        ],
        schema,
    )


def map_arrow_partitions(
    rows: DataFrame,
    run: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns."""
    schema = parse_arrow_schema(columns)
    return rows.mapInArrow(
        lambda batches: (build_record_batch(made, schema) for made in run(batches)),
        columns,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches by the size of their texts; yields each slice's rows and texts."""
    for batch in batches:
        for first, texts in iter_text_slices(batch[column], slice_bytes):
            yield batch.slice(first, len(texts)), texts


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[list[bytes]], Columns],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from each slice of texts. Only the text leaves the JVM."""
    schema = parse_arrow_schema(columns)

    def compute_batch(column: pa.Array) -> pa.Array:
        results = (compute(texts) for _, texts in iter_text_slices(column, slice_bytes))
        parts = [
            build_record_batch(result, schema).to_struct_array() for result in results
        ]
        return pa.chunked_array(parts, pa.struct(schema)).combine_chunks()

    # Declared non-deterministic only so that a filter on the result does not evaluate it a second time.
    function = arrow_udf(
        compute_batch, StructType.fromDDL(columns)
    ).asNondeterministic()
    result = unused_column_name(docs)
    fields = {name: col(result)[name] for name in schema.names}
    return docs.withColumn(result, function("text")).withColumns(fields).drop(result)
