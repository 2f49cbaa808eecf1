"""Tests for shared utilities: corpus-wide counts, joins to group aggregates, and scratch directories."""

from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.llm.arrays import distinct
from tallyhouse.llm.counting import KeyCounts, build_token_blocks
from tallyhouse.llm.steps import ScratchSpace, aggregate_for_join
from tallyhouse.session import scoped_settings
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpora import documents, random_text


@pytest.mark.parametrize("fan_out", [1000, 3], ids=["direct", "through relays"])
def test_every_word_learns_its_count_in_the_corpus(spark, fan_out):
    def extract_keys(block):
        return block.words, np.array([[True], [block.marked]]).repeat(
            len(block.words), axis=1
        )

    def split_counts_by_document(block, counts):
        word_counts = counts.reshape(-1, 2)[distinct(block.words)[1]].ravel()
        return [
            block.rows.field("doc_id"),
            np.split(word_counts, 2 * block.offsets[1:-1]),
        ]

    texts = [
        f"{random_text(i, i, vocabulary=500)} {'the ' * 3 * i}" for i in range(100)
    ]
    corpus_counts, marked_counts = (
        Counter(" ".join(subset).split()) for subset in (texts, texts[90:])
    )
    with ScratchSpace() as scratch:
        docs = documents(spark, enumerate(texts)).select("doc_id", "text")
        blocks = scratch.store(
            build_token_blocks(docs, col("doc_id") >= 90, block_bytes=3000)
        )
        counts = KeyCounts(
            blocks, extract_keys, scratch, keys_per_token=1, passes=2, fan_out=fan_out
        )
        assert_same_rows(
            counts.map_blocks(
                split_counts_by_document, "doc_id BIGINT, counts ARRAY<BIGINT>"
            ),
            enumerate(
                [
                    counter[word]
                    for word in text.split()
                    for counter in (corpus_counts, marked_counts)
                ]
                for text in texts
            ),
        )


@pytest.mark.parametrize("fan_out", [1000, 3], ids=["direct", "through relays"])
def test_counts_stay_aligned_with_keys_when_passes_share_a_bucket(
    spark, cut_buckets_answered_backwards, fan_out
):
    test_every_word_learns_its_count_in_the_corpus(spark, fan_out)


def test_join_to_aggregate_splits_skewed_partition(spark, as_if_large):
    skewed_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "xxhash64(id) AS value", "IF(id % 3 = 0, 0, id) AS key"
    )
    settings = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with scoped_settings(spark, settings):
        max_df = skewed_df.join(
            aggregate_for_join(skewed_df, ["key"], n=count("*")), "key"
        ).agg(F.max("n"), F.max("value"))
        assert max_df.collect()[0][0] == 100_000
    assert "skew=true" in get_query_plan(max_df)


def test_scratch_space_removes_only_its_own_files_after_failure(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with mock.patch("tallyhouse.llm.steps.shared_folder", return_value=str(tmp_path)):
        with pytest.raises(Exception, match="broken"), ScratchSpace() as scratch:
            scratch.store(
                scratch.store(spark.range(5)).filter("raise_error('broken') IS NULL")
            )
    assert [path.name for path in tmp_path.iterdir()] == ["mine.txt"]
