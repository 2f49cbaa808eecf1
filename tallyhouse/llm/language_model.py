"""Document scoring with a word trigram model and deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of its unigram, bigram and trigram estimates, with weights that depend on the
frequencies of the two contexts. To fit the weights, a validation split of the training documents is excluded from
the counts, and expectation-maximisation maximises its likelihood under the retained counts. Scoring then uses the
counts from all training documents. N-grams are not pruned, and the counts stay on the executors (see ``counting``).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.llm.arrays import combine_hashes, distinct
from tallyhouse.llm.counting import (
    BLOCK_BYTES,
    TokenBlock,
    KeyCounts,
    map_blocks,
    build_token_blocks,
)
from tallyhouse.llm.steps import ScratchSpace, store, text_or_empty
from tallyhouse.llm.texts import Columns

# One in this many training texts goes to the validation split and is excluded from the counts while fitting weights.
VALIDATION_ONE_IN = 8

# Contexts are bucketed by frequency: never seen, once, 2-3 times, 4-15 times and so on.
BUCKET_LOWER_BOUNDS = np.array([1, 2, 4, 16, 64, 256, 1024, 16_384, 262_144])
N_LEVELS = len(BUCKET_LOWER_BOUNDS) + 1

# The weights depend only on the ratios between a token's estimates. Quantising the ratios to this many bins per
# doubling reduces any number of validation tokens to a histogram of bounded size.
BINS_PER_DOUBLING = 2
_LOG_ZERO_BIN = -(1 << 14)

_END, _START = np.uint64(1), np.uint64(2)
_SCORES_SCHEMA = """
    doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,
    base_score DOUBLE, score DOUBLE"""


class ScoringResult(NamedTuple):
    """Document scores, and interpolation weights indexed by (bigram context bucket, trigram context bucket, order)."""

    documents: DataFrame
    weights: np.ndarray


class _CorpusStats(NamedTuple):
    n_documents: int
    n_tokens: int
    n_types: int


def score_documents(
    docs: DataFrame, held_out: Column, *, block_bytes: int = BLOCK_BYTES
) -> ScoringResult:
    """Train a model on the rows that are not ``held_out`` (null counts as false), and score every row.

    Tokens are the words, with A-Z lowercased, plus an end-of-text marker, so an empty text has one token. They are
    identified by 64-bit hashes. Every input row, regardless of duplicates or id, yields ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities: ``score``, and
    the unigram-only ``base_score``. The unigram estimate applies add-0.5 smoothing, including to out-of-vocabulary
    words, which keeps all scores finite.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(held_out, lit(False)).alias("held_out"),
    )
    # Split by text hash so that duplicates of a validation text cannot leak into the retained counts.
    is_validation = ~col("held_out") & (
        F.hash(text_or_empty()) % VALIDATION_ONE_IN == 0
    )
    with ScratchSpace() as scratch:
        blocks = scratch.store(build_token_blocks(texts, is_validation, block_bytes))
        counts = KeyCounts(
            blocks, _get_ngram_keys_and_masks, scratch, keys_per_token=3, passes=3
        )
        training_stats, retained_stats = _compute_corpus_stats(blocks, scratch)
        weights = _fit_weights(
            _build_validation_histogram(counts, retained_stats, scratch)
        )
        return ScoringResult(
            store(
                counts.map_blocks(
                    lambda *args: _score_block(*args, training_stats, weights),
                    _SCORES_SCHEMA,
                )
            ),
            weights,
        )


def _token_offsets(block: TokenBlock) -> np.ndarray:
    return block.offsets + np.arange(len(block.offsets))


def _hash_ngrams(block: TokenBlock) -> np.ndarray:
    """Return the hashes of the unigram, bigram and trigram ending at each token, concatenated by n-gram order."""
    doc_starts = _token_offsets(block)[:-1]
    hashes_by_order = [
        combine_hashes(np.insert(block.words, block.offsets[1:], _END), 0)
    ]
    for order in (2, 3):
        contexts = np.roll(hashes_by_order[-1], 1)
        contexts[doc_starts] = _START + order
        hashes_by_order.append(combine_hashes(contexts, hashes_by_order[0]))
    return np.concatenate(hashes_by_order)


def _get_split_masks(block: TokenBlock) -> np.ndarray:
    """Return per-token masks for the training set and its retained (non-validation) subset."""
    is_training = ~block.rows.field("held_out").to_numpy(zero_copy_only=False)
    return np.repeat(
        [is_training, is_training & (not block.marked)],
        np.diff(_token_offsets(block)),
        axis=1,
    )


def _get_ngram_keys_and_masks(block: TokenBlock) -> tuple[np.ndarray, np.ndarray]:
    return _hash_ngrams(block), np.tile(_get_split_masks(block), 3)


def _compute_corpus_stats(
    blocks: DataFrame, scratch: ScratchSpace
) -> list[_CorpusStats]:
    """Return the document, token and vocabulary counts of the training set and its retained subset."""

    def count_words(block: TokenBlock) -> Columns:
        tokens = np.insert(block.words, block.offsets[1:], _END)
        first_indices, type_ids = distinct(tokens)
        split_counts = (
            np.bincount(type_ids[mask], minlength=len(first_indices))
            for mask in _get_split_masks(block)
        )
        return [tokens[first_indices].view(np.int64), *split_counts]

    splits = ["training", "retained"]
    word_counts = map_blocks(
        blocks, count_words, "word BIGINT, training BIGINT, retained BIGINT"
    )
    word_counts = word_counts.groupBy("word").agg(
        *(F.sum(split).alias(split) for split in splits)
    )
    stat_exprs = (
        f"array(sum(if(word = {_END}, {split}, 0)), sum({split}), count_if({split} > 0)) AS {split}"
        for split in splits
    )
    return [
        _CorpusStats(*(value or 0 for value in stats))
        for stats in scratch.store(word_counts.selectExpr(*stat_exprs)).first()
    ]


def _estimate_probabilities(
    block: TokenBlock, counts: np.ndarray, stats: _CorpusStats
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's unigram count, its three probability estimates, and its context bucket."""
    ngram_counts = counts[distinct(_hash_ngrams(block))[1]].reshape(3, -1)
    # Every word is followed by a token, so a context's count equals the count of the same n-gram.
    context_counts = np.roll(ngram_counts[:2], 1, axis=1)
    context_counts[:, _token_offsets(block)[:-1]] = stats.n_documents
    unigram = (ngram_counts[0] + 0.5) / (stats.n_tokens + 0.5 * (stats.n_types + 1))
    levels = np.searchsorted(BUCKET_LOWER_BOUNDS, context_counts, "right")
    return (
        ngram_counts[0],
        np.vstack([unigram, ngram_counts[1:] / np.maximum(context_counts, 1)]),
        levels[0] * N_LEVELS + levels[1],
    )


def _build_validation_histogram(
    counts: KeyCounts, retained_stats: _CorpusStats, scratch: ScratchSpace
) -> pa.Table:
    """Count validation tokens by context bucket and by binned bigram/unigram and trigram/unigram log ratios."""

    def build_block_histogram(block: TokenBlock, split_counts: np.ndarray) -> Columns:
        _, estimates, buckets = _estimate_probabilities(
            block, split_counts[1::2], retained_stats
        )
        with np.errstate(divide="ignore"):
            ratio_bins = np.rint(
                BINS_PER_DOUBLING * np.log2(estimates[1:] / estimates[0])
            )
        tokens = pa.table(
            [buckets, *np.maximum(ratio_bins, _LOG_ZERO_BIN).astype(np.int64)],
            names=group_keys,
        )
        histogram = tokens.group_by(group_keys, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return [column.combine_chunks() for column in histogram]

    group_keys = ["bucket", "bigram", "trigram"]
    block_histograms = counts.map_blocks(
        build_block_histogram,
        "bucket BIGINT, bigram BIGINT, trigram BIGINT, n BIGINT",
        only_marked=True,
    )
    return (
        scratch.store(block_histograms.groupBy(*group_keys).agg(F.sum("n").alias("n")))
        .orderBy(*group_keys)
        .toArrow()
    )


def _fit_weights(
    histogram: pa.Table, tolerance: float = 1e-6, max_steps: int = 500
) -> np.ndarray:
    """Fit interpolation weights with EM. An n-gram order with an unseen context has no estimate and gets zero weight."""
    buckets, bigram_bins, trigram_bins, token_counts = (
        column.to_numpy() for column in histogram
    )
    ratios = np.exp2(
        np.array([np.zeros(len(buckets)), bigram_bins, trigram_bins])
        / BINS_PER_DOUBLING
    )
    has_estimate = np.vstack(
        [
            np.ones(N_LEVELS**2),
            np.array(np.divmod(np.arange(N_LEVELS**2), N_LEVELS)) > 0,
        ]
    )
    weights = has_estimate / has_estimate.sum(axis=0)
    for _ in range(max_steps):
        responsibilities = weights[:, buckets] * ratios
        responsibilities *= token_counts / responsibilities.sum(axis=0)
        # A pseudocount of one keeps the weights of sparse buckets away from zero.
        expected_counts = has_estimate + [
            np.bincount(buckets, responsibility, N_LEVELS**2)
            for responsibility in responsibilities
        ]
        previous_weights = weights
        weights = expected_counts / expected_counts.sum(axis=0)
        if np.abs(weights - previous_weights).max() < tolerance:
            break
    return weights.T.reshape(N_LEVELS, N_LEVELS, 3)


def _score_block(
    block: TokenBlock,
    split_counts: np.ndarray,
    training_stats: _CorpusStats,
    weights: np.ndarray,
) -> Columns:
    unigram_counts, estimates, buckets = _estimate_probabilities(
        block, split_counts[::2], training_stats
    )
    interpolated = sum(
        weight.ravel()[buckets] * estimate
        for weight, estimate in zip(np.moveaxis(weights, 2, 0), estimates)
    )
    offsets = _token_offsets(block)
    per_token = (
        (unigram_counts > 0).astype(np.int64),
        np.log10(estimates[0]),
        np.log10(interpolated),
    )
    n_known, base_score, score = (
        np.add.reduceat(values, offsets[:-1]) for values in per_token
    )
    doc_ids = block.rows.field("doc_id")
    held_out = block.rows.field("held_out")
    return [
        doc_ids,
        held_out,
        np.diff(offsets),
        n_known,
        np.full(len(score), training_stats.n_tokens),
        base_score,
        score,
    ]
