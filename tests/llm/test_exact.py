"""Test exact deduplication based on content-defined chunking."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, transform, xxhash64

from tallyhouse.llm import jobs
from tallyhouse.llm.exact import (
    split_into_chunks,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.helpers import assert_same_rows, make_df, get_query_plan, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    query_documents,
)

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_report_matches_reference_sql(spark, sample_dir):
    report = jobs.exact_copies(spark, sample_dir)
    assert_same_rows(report, query_documents(sample_dir, jobs.EXACT_COPIES_SQL))
    assert "documents.parquet" not in get_query_plan(report)


def test_chunks_reconstruct_text_and_respect_max_size(spark):
    texts = [*EDGE_CASE_DOCUMENTS[1:], random_text(1, 3000), "two  spaces ", " a b"]
    chunks_col = transform(
        split_into_chunks(col("text"), 4, 50), lambda chunk: chunk.cast("binary")
    )
    for text, chunks in to_tuples(
        documents(spark, enumerate(texts)).select("text", chunks_col)
    ):
        assert b"".join(chunks) == text.encode()
        assert max(map(len, chunks)) <= 50


def test_insertion_changes_only_nearby_chunks(spark):
    text = random_text(1, 5000)
    (before,), (after,) = to_tuples(
        documents(spark, [(1, text), (2, f"new {text}")]).select(
            split_into_chunks(col("text"))
        )
    )
    assert len(before) > 20 and len(set(before) ^ set(after)) <= 3


@pytest.mark.parametrize(
    "digest", [xxhash64, lambda chunk: length(chunk) % 2], ids=["strong", "colliding"]
)
def test_only_identical_texts_are_grouped(spark, any_size, digest):
    long_text = random_text(2, 2000)
    texts = [
        *EDGE_CASE_DOCUMENTS,
        "one",
        "one ",
        "a b",
        "b a",
        "a  b",
        long_text,
        long_text + ".",
        long_text,
        *["busy"] * 40,
    ]
    group_sizes = Counter(text or "" for text in texts)
    keep_ids = {text or "": i for i, text in enumerate(texts)}
    expected = [
        (i, keep_ids[text or ""], group_sizes[text or ""], i == keep_ids[text or ""])
        for i, text in enumerate(texts)
    ]
    result = exact_duplicates(
        documents(spark, enumerate(texts)), mean_words=2, digest=digest
    )
    assert_same_rows(result.select(*RESULT_COLUMNS), expected)


def test_invalid_utf8_texts_are_compared_bytewise(spark):
    # Synthetic texts with deliberately invalid UTF-8.
    binary_df = make_df(
        spark,
        [(1, b"a \xff"), (2, b"a \xfe"), (3, b"a \xff")],
        "doc_id BIGINT, text BINARY",
    )
    result = exact_duplicates(binary_df.withColumn("text", col("text").cast("string")))
    assert_same_rows(result.select("doc_id", "keep_id"), [(1, 3), (2, 2), (3, 3)])


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, [(5, "a"), (5, "a"), (None, "a"), (5, "b"), (None, "c"), (None, "c")]
    )
    assert_same_rows(
        exact_duplicates(docs).select(*RESULT_COLUMNS),
        [
            (5, 5, 3, True),
            (5, 5, 3, False),
            (None, 5, 3, False),
            (5, 5, 1, True),
            (None, None, 2, True),
            (None, None, 2, False),
        ],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [(5, "a"), (5, "b"), (None, "c")]
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
