"""Tests for word-level passage deduplication against a brute-force reference."""

import random

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.substrings import find_longest_repeats, remove_repeated_passages
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    random_text,
    query_documents,
    words,
)


def brute_force_remove_passages(rows, window_size):
    def get_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]

    min_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id.update(dict.fromkeys(get_windows(text), doc_id))
    for doc_id, text in rows:
        starts = [
            i
            for i, window in enumerate(get_windows(text))
            if doc_id is not None and min_doc_id[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield doc_id, [
            word for i, word in enumerate(words(text)) if i not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, window_size):
    result = to_tuples(
        remove_repeated_passages(documents(spark, rows), window_size).select(
            "doc_id", "kept"
        )
    )
    assert_same_rows(
        [(doc_id, words(kept)) for doc_id, kept in result],
        brute_force_remove_passages(rows, window_size),
    )


def test_repeated_passages_job_matches_sql(spark, sample_dir):
    assert_same_rows(
        jobs.repeated_passages(spark, sample_dir),
        query_documents(sample_dir, jobs.REPEATED_PASSAGES_SQL),
    )


def test_passages_near_length_threshold_and_edge_cases(spark, any_size):
    long_text = random_text("long", 20_000)
    phrase = random_text("own", 80)
    texts = [
        *EDGE_CASE_DOCUMENTS,
        long_text,
        replace_random_words(long_text, 1, 150),
        long_text.replace(" ", "\n\t"),
        f"{phrase} {phrase}",
        "x " * 400,
        "x " * 50,
    ]
    for size in (49, 50, 51, 120):
        texts += [
            f"{random_text((size, i), i * 7)} {random_text(size, size)} {random_text((i, size), 30)}"
            for i in range(6)
        ]
    rows = [
        *enumerate(texts, -3),
        (None, long_text),
        (90, random_text(90, 60)),
        (90, random_text(90, 60)),
        (90, long_text[:2000]),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("size", [2, 9, 14])
def test_overlapping_repeats_with_two_word_vocabulary(spark, size):
    rng = random.Random(size)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(120)))) for i in range(40)]
    assert_matches_brute_force(spark, rows, size)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "b c d"), (2, "é\n\nb  c d\te")])
    result = (
        remove_repeated_passages(docs, 3).filter("doc_id = 2").select("removed", "kept")
    )
    assert to_tuples(result) == [([{"start": 4, "stop": 10}], "é\n\n\te")]


def test_window_size_doubles_while_repeats_remain(spark):
    shared_lengths = {1: 1000, 2: 1000, 3: 150, 4: 150, 5: 10}
    rows = [
        (i, f"{random_text(i, 60)} {random_text(size, size)} {random_text(-i, 60)}")
        for i, size in shared_lengths.items()
    ]
    assert_same_rows(
        find_longest_repeats(documents(spark, rows)),
        [(1, 800), (2, 800), (3, 100), (4, 100)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, random_text(1, 200))]], ids=["empty", "no repeats"]
)
def test_input_without_duplicate_candidates(spark, rows):
    assert_matches_brute_force(spark, rows, 50)
