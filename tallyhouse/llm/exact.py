"""Exact duplicates, found by comparing recipes of content-defined chunks. Built-in functions only.

A text is cut where its own words say, so equal passages give equal chunks wherever they stand. The
distinct chunks cross the network once, to verify byte by byte that a digest names a single chunk. After
that a document is just its recipe, the ordered list of its chunks' identifiers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    is_valid_utf8,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.spans import let
from tallyhouse.llm.steps import (
    ScratchSpace,
    document_key,
    select_distinct_documents,
    store,
    text_or_empty,
    aggregate_for_join,
)
from tallyhouse.plans.sizing import spread

MEAN_CHUNK_WORDS = 128
MAX_CHUNK_BYTES = 8192


def split_into_chunks(
    text: Column, mean_words: int = MEAN_CHUNK_WORDS, max_bytes: int = MAX_CHUNK_BYTES
) -> Column:
    """Chunks whose bytes, one after the other, are those of ``text``; an empty text has one empty chunk.

    A chunk ends at a space whose two neighbouring words hash to a multiple of ``mean_words``, or else after
    ``max_bytes``. Text that is not valid UTF-8 is cut by size alone, as splitting it would alter it.
    """

    def at_words(words: Column) -> Column:
        count = size(words)

        def passage(start: Column, stop: Column) -> Column:
            chosen = transform(sequence(start, stop - 1), lambda i: words[i])
            return concat_ws(" ", chosen, when(stop < count, ""))

        def between(cuts: Column) -> Column:
            return transform(
                cuts, lambda cut, i: passage(coalesce(get(cuts, i - 1), lit(0)), cut)
            )

        places = sequence(lit(1), count)
        ends = F.filter(
            places,
            lambda i: (i == count)
            | (F.hash(words[i - 1], get(words, i)) % mean_words == 0),
        )
        return let(ends, between)

    def by_size(passage: Column) -> Column:
        def cut(data: Column) -> Column:
            starts = sequence(lit(1), greatest(length(data), lit(1)), lit(max_bytes))
            return transform(
                starts, lambda start: substring(data, start, max_bytes).cast("string")
            )

        return let(passage.cast("binary"), cut)

    passages = when(is_valid_utf8(text), let(split(text, " "), at_words)).otherwise(
        array(text)
    )
    return flatten(transform(passages, by_size))


def exact_duplicates(
    docs: DataFrame,
    *,
    carry: Mapping[str, Column] | None = None,
    mean_words: int = MEAN_CHUNK_WORDS,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """For every row: ``doc`` (its key), ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` values.

    Texts are equal if their bytes are; null equals empty. The result is exact however weak ``digest`` is.
    Exactly one row of each group is kept, that with the largest id; a null id is the smallest. Repeated
    rows each count towards ``group_size``, and only one of them can be the kept one.
    """
    carry = carry or {}
    rows = spread(docs).select(
        document_key(), "text", *(value.alias(name) for name, value in carry.items())
    )
    chunks = rows.select(
        "doc",
        *carry,
        posexplode(split_into_chunks(text_or_empty(), mean_words)).alias(
            "place", "chunk"
        ),
    )
    entries = _assign_chunk_ids(chunks.withColumn("digest", digest(col("chunk"))))

    is_head = col("place") == 0
    recipes = aggregate_for_join(
        entries,
        ["doc"],
        recipe=sort_array(collect_set(struct("place", "digest", "spelling"))),
        n_rows=count_if(is_head),
        first_row=F.min(when(is_head, col("row"))),
    )
    groups = aggregate_for_join(
        recipes, ["recipe"], keep_id=F.max("doc.doc_id"), group_size=F.sum("n_rows")
    )
    verdicts = recipes.join(groups, "recipe").select(
        "doc", "first_row", "keep_id", "group_size"
    )
    kept = col("doc.doc_id").eqNullSafe(col("keep_id")) & (
        col("row") == col("first_row")
    )
    heads = entries.filter(is_head).join(verdicts, "doc")
    return heads.select(
        "doc", "doc.doc_id", "keep_id", "group_size", kept.alias("kept"), *carry
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that :func:`exact_duplicates` keeps, with all their columns."""
    return select_distinct_documents(docs, exact_duplicates(docs).filter("kept"))


def _assign_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Replace chunks by verified identifiers: the digest, plus the chunk itself where different ones share it."""
    with ScratchSpace() as scratch:
        variants = (
            chunks.select("digest", "chunk")
            .distinct()
            .groupBy("digest")
            .agg(F.count("*").alias("variants"))
        )
        ambiguous = scratch.store(variants.filter("variants > 1"))
        identified = chunks.join(ambiguous, "digest", "left").withColumns(
            {
                "spelling": when(col("variants") > 1, col("chunk")),
                "row": monotonically_increasing_id(),
            }
        )
        return store(identified.drop("chunk", "variants"))
