"""Test sliding-window SimHash, the Hamming index and benchmark item search against brute force."""

import re

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import (
    HammingIndex,
    SlidingSimHash,
    drop_contaminated,
    find_benchmark_items,
)
from tests.helpers import assert_same_rows, make_df, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    random_text,
    read_sample_rows,
)


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id BIGINT, text STRING")


def normalized_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_matches(rows, items):
    """Yield (doc_id, item_id) if an item-sized window has 80% of the item's shingles. Items must not share shingles."""

    def shingles(text):
        tokens = normalized_words(text)
        return [" ".join(tokens[start : start + 5]) for start in range(len(tokens) - 4)]

    shingled_items = [
        (item_id, set(shingles(text)), len(shingles(text))) for item_id, text in items
    ]
    for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows):
        for item_id, item_shingles, size in shingled_items:
            windows = (
                doc_shingles[start : start + size] for start in range(len(doc_shingles))
            )
            if not item_shingles.isdisjoint(doc_shingles) and any(
                5 * len(item_shingles & set(window)) >= 4 * len(item_shingles)
                for window in windows
            ):
                yield doc_id, item_id


@pytest.mark.parametrize("size", [1, 13, 235, 1001])
def test_simhash_bits_match_majority_vote(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, 1000 if size < 1000 else 20, np.uint64
    ) | np.uint64(0xF0)
    size = min(size, 235)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(bits) - size + 1)
    ]
    assert list(SlidingSimHash(hashes).of_size(size)) == [
        np.packbits(window_bits).view(np.uint64)[0] for window_bits in majority_bits
    ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 100, np.uint64).repeat(2)
    queries = rng.choice(fingerprints, 5000) ^ np.packbits(
        rng.random(5000 * 64) < (radius + 1) / 64
    ).view(np.uint64)
    expected = set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )
    assert (
        set(zip(*HammingIndex(fingerprints, radius).search(queries)))
        == expected
        != set()
    )


@pytest.mark.parametrize("index_words", [100_000, 300])
def test_finds_verbatim_reformatted_and_truncated_items(spark, index_words):
    items = [
        (size, random_text(size, size)) for size in (5, 6, 14, 22, 23, 40, 59, 400)
    ]
    texts = [*EDGE_CASE_DOCUMENTS, f"{random_text('long', 50_000)} {items[3][1]}"]
    for size, item in items:
        tokens = item.split()
        variants = (
            item,
            " | ".join(tokens).upper(),
            *(
                " ".join(tokens[int(fraction * size) :])
                for fraction in (0.1, 0.15, 0.3)
            ),
        )
        texts += [item, " ".join(tokens[:-2]), " ".join(tokens[-2:])]
        texts += [f"{random_text(1, 30)}\n{variant}. The end" for variant in variants]
    rows = list(enumerate(texts))
    matches = find_benchmark_items(
        documents(spark, rows), benchmark(spark, items), index_words=index_words
    )
    assert_same_rows(
        matches.select("doc_id", "item_id"), brute_force_matches(rows, items)
    )


def test_high_recall_for_items_with_one_replaced_word(spark):
    items = [(i, random_text(i, 30 + i % 30)) for i in range(200)]
    rows = [
        (i, f"{random_text(-i - 1, 40)} {replace_random_words(text, i, 1)} and so on")
        for i, text in items
    ]
    matches = find_benchmark_items(documents(spark, rows), benchmark(spark, items))
    actual = set(to_tuples(matches.select("doc_id", "item_id")))
    expected = set(brute_force_matches(rows, items))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 150


@pytest.mark.parametrize("index_words", [100_000, 8])
def test_items_shorter_than_a_shingle_require_full_match(spark, index_words):
    items = [
        "Quux",
        "red fox",
        "RED, fox!",
        "one two three",
        "who wrote this book",
        "a b c d e",
        "",
        "?!",
    ]
    texts = [
        "quux",
        "A red fox, a red fox and one-two-three",
        "So: Who wrote this book? a b c d e",
        "quuxes, fox red, one two two three, who wrote that book?! red",
        "fox",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    matches = find_benchmark_items(
        docs, benchmark(spark, list(enumerate(items))), index_words=index_words
    )
    expected = [
        (0, 0, 1.0, 0),
        (1, 1, 1.0, 1),
        (1, 2, 1.0, 1),
        (1, 3, 1.0, 7),
        (2, 4, 1.0, 1),
        (2, 5, 1.0, 5),
    ]
    assert_same_rows(matches.drop("doc"), expected)


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # These questions are synthetic test data.
    items = [
        "小明有12个苹果吃了三个还剩下多少个苹果",
        "いちばん高いビルはどこですか",
        "แมวมีกี่ขา",
        "外卖",
    ]
    texts = [
        f"请问{items[0]}呢",
        f"さて{items[1]}ね",
        f"ถาม{items[2]}ครับ",
        "app外卖ok",
        f"{items[0][:-1]}梨",
        "小明有外面卖",
    ]
    matches = find_benchmark_items(
        documents(spark, enumerate(texts)), benchmark(spark, list(enumerate(items)))
    )
    expected = [
        (0, 0, 1.0, 2),
        (1, 1, 1.0, 2),
        (2, 2, 1.0, 3),
        (3, 3, 1.0, 1),
        (4, 0, 14 / 15, 0),
    ]
    assert_same_rows(matches.drop("doc"), expected)


def test_template_shared_by_many_items_is_downweighted(spark):
    template = random_text("template", 60)
    items = benchmark(
        spark, [(i, f"{template} {random_text(i, 6)}") for i in range(30)]
    )
    matches = find_benchmark_items(
        documents(spark, [(1, template), (2, f"So: {template} {random_text(7, 6)}")]),
        items,
    )
    assert to_tuples(matches.drop("doc")) == [(2, 7, 1.0, 1)]


def test_handles_nulls_and_duplicates_in_documents_and_benchmark(spark, any_size):
    item = random_text("item", 20)
    items = benchmark(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "too short")]
    )
    clean_rows = [(1, "too long"), (1, "too long"), (None, None)]
    docs = documents(
        spark,
        [
            *clean_rows,
            (1, "too short"),
            (1, "too short"),
            (1, item),
            (None, item),
            (None, item),
        ],
    )
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns
    assert_same_rows(decontaminated.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, random_text(1, 20))]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, random_text(1, 20))])
        ).count()
        == 0
    )


def test_report_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    expected = list(
        brute_force_matches(
            rows,
            [tuple(row.values()) for row in read_sample_rows(sample_dir, "benchmark")],
        )
    )
    report = jobs.benchmark_leaks(spark, sample_dir).collect()
    assert len(report) == len(rows) and all(
        row.contaminated == bool(row.item_ids) for row in report
    )
    assert (
        sorted((row.doc_id, item_id) for row in report for item_id in row.item_ids)
        == sorted(expected)
        != []
    )
