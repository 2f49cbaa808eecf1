"""Test the Jaccard similarity join and near-duplicate grouping against an all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from tallyhouse.llm import jaccard, jobs
from tallyhouse.llm.arrays import mix64, lengths_to_offsets
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallyhouse.llm.signatures import TokenSets, compute_prefix_signatures
from tallyhouse.llm.steps import ScratchSpace
from tests.helpers import assert_same_rows, make_df, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    random_text,
    read_sample_rows,
    words,
)

GROUP_COLUMNS = "doc_id", "n_shingles", "component_id"


def shingles(text, size=5):
    tokens = words(text, lower=True)
    return frozenset(
        " ".join(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def meets_jaccard_threshold(left, right, percent=80):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_groups(rows, size=5, percent=80):
    shingle_sets = [shingles(text, size) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] is not groups[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], percent
        ):
            groups[a] |= groups[b]
            for member in groups[a]:
                groups[member] = groups[a]
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        yield doc_id, len(doc_shingles), min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )


def make_near_duplicates():
    """Generate texts with pairwise similarities both above and below the threshold."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate([9, 14, 24, 36, 70, 135, 260]):
        base = random_text(seed, length)
        texts += [
            replace_random_words(base, (seed, i), rng.randrange(2 + length // 40))
            for i in range(12)
        ]
        texts += [
            " ".join(base.split()[: length - n_dropped])
            for n_dropped in range(0, length // 2, 1 + length // 20)
        ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_share_a_signature_within_size_bounds(percent):
    rng = random.Random(percent)
    for universe_size in [*range(1, 24), 40, 75, 150, 290] * 3:
        sets = [
            set(
                rng.sample(
                    range(universe_size),
                    rng.randint(-(-universe_size * 2 // 3), universe_size),
                )
            )
            for _ in range(12)
        ]
        tokens = np.array([token for token_set in sets for token in sorted(token_set)])
        classes = 1 + np.searchsorted(
            sorted(rng.choices(range(universe_size // 3 + 1), k=2)), tokens, "right"
        )
        sizes = np.array([len(token_set) for token_set in sets])
        hashes = mix64(tokens.view(np.uint64) + rng.randrange(1000))
        size_bounds = defaultdict(dict)
        signatures = compute_prefix_signatures(
            TokenSets(sizes, lengths_to_offsets(sizes), hashes, classes), percent
        )
        for set_index, signature, max_size in zip(*signatures):
            size_bounds[set_index][signature] = max_size
        for a, b in combinations(range(len(sets)), 2):
            if meets_jaccard_threshold(sets[a], sets[b], percent):
                assert any(
                    max_size >= sizes[b] and size_bounds[b].get(key, 0) >= sizes[a]
                    for key, max_size in size_bounds[a].items()
                )


def test_report_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    assert_same_rows(
        jobs.near_copies(spark, sample_dir).select(*GROUP_COLUMNS),
        brute_force_groups(rows),
    )


def test_groups_match_brute_force_with_combined_tokens_and_edge_cases(
    spark, as_if_large
):
    long_text = random_text("long", 20_000)
    rows = [
        *enumerate(
            [
                *make_near_duplicates(),
                *EDGE_CASE_DOCUMENTS,
                "",
                "é",
                "É",
                "a b c d",
                "A  b c d",
                long_text,
                replace_random_words(long_text, 0, 100),
            ]
        )
    ]
    rows += [
        (None, long_text),
        (None, "alone"),
        (900, "same row"),
        (900, "same row"),
        (900, "other text"),
    ]
    groups = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(rare_up_to=3, common_up_to=15)
    )
    assert_same_rows(groups.select(*GROUP_COLUMNS), brute_force_groups(rows))


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = make_near_duplicates()
    members, edges = find_similar_pairs(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 70, 2, 12)
    )
    sets = {
        set_id: shingles(texts[doc_id], 3) for doc_id, _, set_id in to_tuples(members)
    }
    assert len(sets) == len(set(sets.values()))
    pairs = [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if meets_jaccard_threshold(sets[a], sets[b], 70)
    ]
    assert_same_rows(
        edges,
        [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs],
    )


@pytest.fixture
def verified_pairs():
    """Record the number of candidate pairs in each call to ``verified_links``."""
    counts, verify = [], jaccard.verified_links

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return verify(pairs, *args)

    with mock.patch.object(jaccard, "verified_links", count_and_verify):
        yield counts


def test_large_near_duplicate_group_needs_few_comparisons(spark, verified_pairs):
    base = random_text("base", 300)
    rows = [(i, replace_random_words(base, i, 2)) for i in range(1500)] + [
        (None, base),
        (2000, None),
        (2001, None),
        (2001, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), [(0,), (2000,), (2001,)])
    assert sum(verified_pairs) < 40 * len(rows)


def test_finds_sparse_matches_among_near_threshold_texts_over_multiple_rounds(
    spark, verified_pairs
):
    rows = [
        (i, replace_random_words(random_text("base", 150), i, 3)) for i in range(400)
    ]
    with mock.patch.multiple(
        jaccard, FIRST_TURN_PAIRS=100_000, PAIRS_PER_TASK=20_000, LARGE_GROUP=3
    ):
        groups = find_near_duplicate_groups(documents(spark, rows))
    assert_same_rows(groups.select(*GROUP_COLUMNS), brute_force_groups(rows))
    assert len(verified_pairs) > 2 and sum(verified_pairs) < 40 * len(rows)


def test_connected_components_of_long_chain(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = make_df(
        spark,
        [*zip(nodes, nodes[1:]), (300, 301), (400, 400)],
        "left BIGINT, right BIGINT",
    )
    with ScratchSpace() as scratch:
        assert_same_rows(
            connected_components(edges, scratch),
            [*((node, 0) for node in range(1, 200)), (301, 300)],
        )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_finds_all_near_duplicates_when_passes_share_a_bucket(
    spark, cut_buckets_answered_backwards
):
    originals = [(i, random_text(i, 100)) for i in range(200)]
    near_duplicates = [
        (1000 + i, replace_random_words(text, i, 1)) for i, text in originals[:20]
    ]
    groups = dict(
        to_tuples(
            find_near_duplicate_groups(
                documents(spark, originals + near_duplicates)
            ).select("doc_id", "component_id")
        )
    )
    assert [groups[1000 + i] for i in range(20)] == [groups[i] for i in range(20)]
    assert len(set(groups.values())) == len(originals)
