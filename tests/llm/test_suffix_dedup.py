"""Suffix sorting on disk, and the removal of repeated byte strings, against brute force."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.induced_sorting import SymbolSequence, build_suffix_array
from tallyhouse.llm.spill import DiskPriorityQueue
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    random_text,
    read_sample_rows,
)


def brute_force_remove_substrings(rows, min_length):
    def hash_windows(data):
        return (
            hash(data[start : start + min_length])
            for start in range(len(data) - min_length + 1)
        )

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window_hash for _, data in encoded for window_hash in hash_windows(data)
    )
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removal_mask[start : start + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, min_length, **options):
    result = to_tuples(
        remove_repeated_bytes(documents(spark, rows), min_length, **options).drop(
            "text"
        )
    )
    actual = [
        (doc_id, [tuple(span.values()) for span in spans], kept)
        for doc_id, spans, kept in result
    ]
    assert_same_rows(actual, brute_force_remove_substrings(rows, min_length))


@pytest.mark.parametrize("block", [2, 7, 64, 4096])
def test_suffix_and_lcp_arrays_match_naive_sort(block):
    rng = random.Random(block)
    texts = [
        b"",
        b"a",
        b"banana",
        b"a" * 90 + b"b",
        b"cb" + b"a" * 90,
        bytes(range(255, -1, -1)),
    ]
    for _ in range(40):
        text = bytes(rng.choices(range(rng.choice([2, 3, 256])), k=rng.randrange(200)))
        texts += [text, text[:17] * rng.randrange(12) + text[:40]]
    for text in texts:
        max_lcp = rng.choice([1, 5, 400])
        suffix_array, lcp_array = build_suffix_array(
            SymbolSequence(np.frombuffer(text, np.uint8), 256, max_lcp, block)
        )
        sorted_suffixes = sorted(text[start:] for start in range(len(text)))
        assert [text[start:] for start in suffix_array] == sorted_suffixes
        assert list(lcp_array) == [
            min(max_lcp, len(os.path.commonprefix(pair)))
            for pair in pairwise([b"", *sorted_suffixes])
        ]


def test_peak_memory_does_not_scale_with_shard_size():
    def measure_peak_memory(length):
        symbols = np.random.default_rng(0).integers(0, 20, length, np.uint8)
        tracemalloc.start()
        build_suffix_array(SymbolSequence(symbols, 256, 400, 2048))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(600_000) < 1.5 * measure_peak_memory(150_000)


def test_disk_priority_queue_orders_items_across_spilled_runs():
    queue, popped = DiskPriorityQueue(4), []
    for keys in np.sort(np.random.default_rng(0).permutation(7000).reshape(100, 70)):
        queue.push(keys, -keys)
    while queue:
        popped += zip(*queue.pop())
    assert popped == [(key, -key) for key in range(7000)]


def test_repeated_bytes_job_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    expected = []
    for doc_id, spans, kept in brute_force_remove_substrings(rows, 400):
        removed_bytes = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                removed_bytes + len(kept),
                removed_bytes,
                len(spans),
                hashlib.sha256(kept).hexdigest(),
            )
        )
    assert_same_rows(jobs.repeated_bytes(spark, sample_dir), expected)


def test_substrings_near_length_threshold_and_edge_cases(spark, any_size):
    long_text = random_text("long", 30_000)
    phrase = random_text("own", 80)
    split_text = random_text("halves", 200)[:600]
    texts = [
        *EDGE_CASE_DOCUMENTS,
        long_text,
        replace_random_words(long_text, 1, 200),
        f"{phrase} {phrase}",
        "z" * 400,
        "w" * 401,
        f"é{phrase}é",
        f"è{phrase}ê",
    ]
    texts += [split_text, split_text[:300], split_text[300:]]
    for size in (399, 400, 401):
        texts += [
            f"{random_text((size, i), i * 9)}{i}{random_text(size, 100)[:size]}{i}"
            for i in range(4)
        ]
    rows = [
        *enumerate(texts),
        (None, long_text[:900]),
        (90, random_text(90, 90)),
        (90, random_text(90, 90)),
        (90, random_text(91, 90)),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_splitting_oversized_anchor_groups_preserves_matches(spark):
    rng = random.Random(0)
    passage = random_text("passage", 5)

    def random_padding():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    rows = [(i, random_padding() + passage + random_padding()) for i in range(300)]
    assert_matches_brute_force(spark, rows, len(passage) + 12, max_group=2, block=256)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)
