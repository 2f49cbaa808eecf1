"""Test the interpolated trigram model against a dictionary-based reference implementation."""

import math
import random
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import jobs
from tallyhouse.llm.language_model import (
    BUCKET_LOWER_BOUNDS,
    N_LEVELS,
    _fit_weights,
    score_documents,
)
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
    words,
)


def brute_force_scores(rows, weights):
    def trigrams(text):
        tokens = [0, 0, *words(text, lower=True), 1]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    train_trigrams = [
        gram for _, text, held_out in rows if not held_out for gram in trigrams(text)
    ]
    ngram_counts = Counter(
        gram[start:] for gram in train_trigrams for start in range(3)
    )
    context_counts = Counter(
        gram[start:2] for gram in train_trigrams for start in range(2)
    )
    smoothed_total = len(train_trigrams) + 0.5 * (
        len({gram[2] for gram in train_trigrams}) + 1
    )
    lower_bounds = BUCKET_LOWER_BOUNDS.tolist()
    for doc_id, text, held_out in rows:
        doc_trigrams, base_score, score = trigrams(text), 0.0, 0.0
        for gram in doc_trigrams:
            bigram_total = context_counts[gram[1:2]]
            trigram_total = context_counts[gram[:2]]
            probs = (
                (ngram_counts[gram[2:]] + 0.5) / smoothed_total,
                ngram_counts[gram[1:]] / max(bigram_total, 1),
                ngram_counts[gram] / max(trigram_total, 1),
            )
            base_score += math.log10(probs[0])
            score += math.log10(
                weights[
                    bisect_right(lower_bounds, bigram_total),
                    bisect_right(lower_bounds, trigram_total),
                ]
                @ probs
            )
        yield doc_id, bool(held_out), len(doc_trigrams), sum(
            gram[2:] in ngram_counts for gram in doc_trigrams
        ), len(train_trigrams), base_score, score


def test_scores_match_brute_force_on_edge_cases(spark, any_size):
    texts = [
        *EDGE_CASE_DOCUMENTS,
        "É é",
        "the " * 700,
        *(random_text(i, 10 * i, vocabulary=12) for i in range(60)),
        random_text(0, 20_000),
    ]
    rows = [
        (i, text, [True, False, False, None][i % 4]) for i, text in enumerate(texts)
    ]
    rows += [(None, "one", False), (7, "same row", False), (7, "same row", False)]
    scored = score_documents(
        documents(spark, rows, "test BOOLEAN"), col("test"), block_bytes=5000
    )
    assert_same_rows(scored.documents, brute_force_scores(rows, scored.weights))
    assert np.allclose(scored.weights.sum(axis=2), 1)
    assert not scored.weights[0, :, 1].any() and not scored.weights[:, 0, 2].any()


def test_scores_match_brute_force_when_passes_share_a_bucket(
    spark, cut_buckets_answered_backwards
):
    rows = [
        (i, random_text(i, 80, vocabulary=20 + 30 * i), i % 5 == 1) for i in range(60)
    ]
    scored = score_documents(documents(spark, rows, "test BOOLEAN"), col("test"))
    assert_same_rows(scored.documents, brute_force_scores(rows, scored.weights))


def test_report_includes_and_outperforms_unigram_baseline(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1)
        for row in read_sample_rows(sample_dir)
    ]
    report = to_tuples(jobs.trigram_scores(spark, sample_dir))
    expected = brute_force_scores(rows, np.ones((N_LEVELS, N_LEVELS, 3)))
    assert_same_rows([row[:6] for row in report], [row[:6] for row in expected])
    assert (
        sum(
            score - base_score
            for _, held_out, *_, base_score, score in report
            if held_out
        )
        > 0
    )


def test_weights_favour_ngram_order_that_predicts_held_out_text(spark):
    def generate_markov_text(seed):
        rng = random.Random(seed)
        tokens = [rng.randrange(7), rng.randrange(7)]
        while len(tokens) < 200:
            tokens.append(
                (tokens[-1] + tokens[-2]) % 7
                if rng.random() < 0.9
                else rng.randrange(7)
            )
        return " ".join(map(str, tokens))

    scored = score_documents(
        documents(spark, [(i, generate_markov_text(i)) for i in range(200)]),
        col("doc_id") < 20,
    )
    n_tokens, base_score, score = (
        scored.documents.filter("held_out")
        .groupBy()
        .sum("n_tokens", "base_score", "score")
        .first()
    )
    assert 10 ** (-score / n_tokens) < 2 and 10 ** (-base_score / n_tokens) > 6


def test_expectation_maximisation_recovers_mixture_weights():
    # In each histogram cell, one n-gram order gives the tokens a million times the likelihood of the others.
    histogram = {
        "bucket": [N_LEVELS + 1] * 3,
        "bigram": [-40, 40, 0],
        "trigram": [-40, 0, 40],
        "n": [2000, 3000, 5000],
    }
    assert _fit_weights(pa.table(histogram))[1, 1] == pytest.approx(
        [0.2, 0.3, 0.5], abs=1e-3
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b")]], ids=["empty", "nothing to learn from"]
)
def test_tables_without_training_text(spark, rows):
    scored = score_documents(documents(spark, rows), lit(True))
    assert to_tuples(scored.documents) == [(1, True, 3, 0, 0, 0.0, 0.0)] * len(rows)
