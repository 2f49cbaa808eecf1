"""Test token budgets against hand-computed values, and sampling against a sequential scan of the epochs."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import upper

from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import mix_sources
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, read_sample_rows, words

LEVELS = ["domain", "lang", "source"]
LEVEL_SCHEMA = "domain STRING, lang STRING, source STRING"


def make_corpus(spark, tokens_by_leaf):
    """Create a corpus of ten-token documents with the given token total for each leaf."""
    leaves = [
        leaf.split("/")
        for leaf, n_tokens in tokens_by_leaf.items()
        for _ in range(n_tokens // 10)
    ]
    return documents(
        spark, [(i, "word " * 9, *leaf) for i, leaf in enumerate(leaves)], LEVEL_SCHEMA
    )


def collect_budgets(mixture):
    return {
        "/".join(map(str, row.leaf)): row.budget for row in mixture.leaves.collect()
    }


def test_unused_budget_is_reallocated_to_siblings_first(spark):
    docs = make_corpus(
        spark,
        {
            "web/en/a": 50,
            "web/en/b": 900,
            "web/de/a": 20,
            "book/en/a": 900,
            "code/en/a": 900,
        },
    )
    weights = {("web",): 3, ("web", "en"): 2, ("code",): 0}
    mixture = mix_sources(docs, LEVELS, weights, budget=800, max_epochs=2)
    assert collect_budgets(mixture) == {
        "web/en/a": 100,
        "web/en/b": 460,
        "web/de/a": 40,
        "book/en/a": 200,
        "code/en/a": 0,
    }
    mixture = mix_sources(docs, LEVELS, weights, budget=1600, max_epochs=1)
    assert collect_budgets(mixture) == {
        "web/en/a": 50,
        "web/en/b": 900,
        "web/de/a": 20,
        "book/en/a": 630,
        "code/en/a": 0,
    }


def test_rounding_preserves_total_budget(spark):
    docs = make_corpus(spark, {f"web/en/{source}": 100 for source in "abc"})
    assert collect_budgets(mix_sources(docs, LEVELS, {}, budget=101)) == {
        "web/en/a": 34,
        "web/en/b": 34,
        "web/en/c": 33,
    }


def test_each_leaf_samples_shortest_prefix_of_epochs_that_meets_budget(spark, any_size):
    rows = [
        (i, "w " * (i % 23), "web", "en", "busy" if i % 3 else f"s{i % 7}")
        for i in range(3000)
    ]
    docs = documents(spark, rows, LEVEL_SCHEMA)
    all_epochs = mix_sources(
        docs, LEVELS, {}, budget=10**9, max_epochs=3, seed=5
    ).documents
    mixture = mix_sources(
        docs.repartition(5), LEVELS, {("web", "en", "busy"): 3}, max_epochs=3, seed=5
    )

    remaining_budgets = collect_budgets(mixture)
    expected = []
    ids_by_epoch = defaultdict(list)
    candidates = sorted(
        to_tuples(
            all_epochs.select("epoch", "shuffle_key", "source", "doc_id", "n_tokens")
        )
    )
    for epoch, _, source, doc_id, n_tokens in candidates:
        ids_by_epoch[epoch].append(doc_id)
        if remaining_budgets[f"web/en/{source}"] > 0:
            remaining_budgets[f"web/en/{source}"] -= n_tokens
            expected.append((doc_id, epoch))
    assert_same_rows(mixture.documents.select("doc_id", "epoch"), expected)
    assert (
        sorted(ids_by_epoch[0]) == sorted(ids_by_epoch[2]) == list(range(3000))
        and ids_by_epoch[0] != ids_by_epoch[2]
    )


def test_edge_case_rows(spark):
    rows = [
        *((None, text, None, "en", None) for text in EDGE_CASE_DOCUMENTS),
        *[(1, "same row", "web", None, "")] * 2,
    ]
    mixture = mix_sources(
        documents(spark, rows, LEVEL_SCHEMA), LEVELS, {(None,): 2}, max_epochs=1
    )
    expected = [(text, len(words(text)) + 1, 0) for _, text, *_ in rows]
    assert_same_rows(mixture.documents.select("text", "n_tokens", "epoch"), expected)


def test_empty_table_zero_budget_and_negative_weight(spark):
    assert (
        mix_sources(documents(spark, [], LEVEL_SCHEMA), LEVELS, {}).documents.count()
        == 0
    )
    assert (
        mix_sources(
            make_corpus(spark, {"a/b/c": 30}), [upper("lang")], {}, budget=0
        ).documents.count()
        == 0
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, [], LEVEL_SCHEMA), LEVELS, {("web",): -1})


def test_default_mixture_meets_target_shares(spark, sample_dir):
    total_tokens = sum(
        len(words(row["text"])) + 1 for row in read_sample_rows(sample_dir)
    )
    tokens_by_domain = dict(
        jobs.training_mixture(spark, sample_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    for domain, share in {"web": 0.5, "books": 0.3, "news": 0.2}.items():
        assert (
            share * total_tokens - 1
            <= tokens_by_domain[domain]
            < 1.15 * share * total_tokens
        )
