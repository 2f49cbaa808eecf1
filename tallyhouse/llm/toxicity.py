"""Score texts for toxicity after deobfuscating them (see ``deobfuscation``).

Training uses labelled examples in any language to learn a weighted lexicon of offensive stems, then fits a logistic
regression on each text's total stem weight and its density. The model is bag-of-words and ignores sentence meaning.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, xxhash64

from tallyhouse.llm.arrays import combine_hashes, hash_windows
from tallyhouse.llm.deobfuscation import CharacterModel, fit_character_model
from tallyhouse.llm.steps import (
    ScratchSpace,
    text_or_empty,
    aggregate_for_join,
    unused_column_name,
)
from tallyhouse.llm.texts import (
    Columns,
    map_arrow_partitions,
    slice_batches,
    split_words,
    with_text_columns,
)
from tallyhouse.plans.sizing import spread

THRESHOLD = 0.7

# A stem is a word prefix. A stem with a trailing space matches only the whole word.
SHORTEST_STEM, LONGEST_STEM = 3, 16
MAX_CANDIDATES = 2000

# To enter the lexicon, a stem must be MIN_LIFT times as frequent in toxic text, with MIN_EVIDENCE nats of evidence over chance.
MIN_LIFT = 15
MIN_EVIDENCE = 9.0
MAX_USES_PER_EXAMPLE = 10

CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, a weighted lexicon of offensive stems, and logistic regression coefficients."""

    characters: CharacterModel
    stems: Mapping[str, float]
    coefficients: np.ndarray

    def scores(self, restored_texts: list[bytes]) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        lexicon_scores = np.zeros(len(restored_texts))
        if self.stems:
            # Double the spaces so that a whole-word match does not consume the next stem's leading space.
            padded_texts = pa.array(
                [b" %b " % text.replace(b" ", b"  ") for text in restored_texts],
                pa.large_string(),
            )
            pattern = f" ({'|'.join(self.stems)})"
            for row in np.flatnonzero(pc.match_substring_regex(padded_texts, pattern)):
                lexicon_scores[row] = sum(
                    map(self.stems.get, re.findall(pattern, padded_texts[row].as_py()))
                )
        return _sigmoid(
            _build_features(
                lexicon_scores, np.array([len(text) for text in restored_texts])
            )
            @ self.coefficients
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the classifier on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are ignored. Each id yields one example,
    which is toxic if any of its labels is. A group of near-duplicates also yields one example. Without toxic examples,
    no score exceeds 0.5.
    """
    character_model = fit_character_model(docs)
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(expr("max(toxic) = 1 AS toxic"))
        .orderBy(xxhash64("doc_id"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(doc_labels.limit(max_examples)), "doc_id"
    )
    with ScratchSpace() as scratch:
        examples = _deduplicate_examples(texts, character_model, scratch)
        stem_counts = _StemCounts.gather(examples, _select_candidate_stems(examples))

    # Fit the regression on out-of-fold scores; otherwise leakage from stem selection makes any match look conclusive.
    folds = np.arange(len(stem_counts.toxic)) % CALIBRATION_FOLDS
    lexicon_scores = np.zeros(len(stem_counts.toxic))
    for fold in range(CALIBRATION_FOLDS):
        lexicon_scores[folds == fold] = stem_counts.hits(
            stem_counts.weigh_stems(folds != fold)
        )[folds == fold]
    stems = {
        stem: weight
        for stem, weight in zip(
            stem_counts.stems, stem_counts.weigh_stems(folds >= 0).tolist()
        )
        if weight
    }
    return ToxicityModel(
        character_model,
        stems,
        _fit_logistic(
            _build_features(lexicon_scores, stem_counts.lengths), stem_counts.toxic
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1, based only on each row's text. Empty text scores the same as inoffensive text."""

    def score_texts(texts: list[bytes]) -> Columns:
        return [model.scores(model.characters.restore(texts))]

    return with_text_columns(spread(docs), score_texts, f"{column} DOUBLE")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_column = unused_column_name(docs)
    return (
        score_toxicity(docs, model, score_column)
        .filter(col(score_column) < threshold)
        .drop(score_column)
    )


def _deduplicate_examples(
    texts: DataFrame, character_model: CharacterModel, scratch: ScratchSpace
) -> DataFrame:
    """Deobfuscate examples and drop near-duplicates, which would make every word of a widely copied text look predictive."""

    def restore_and_hash(raw_texts: list[bytes]) -> Columns:
        restored_texts = character_model.restore(raw_texts)
        words = split_words([text + b" . . ." for text in restored_texts])
        trigram_hashes = hash_windows(words.hashes, 3)
        is_valid_trigram = words.remaining() >= 3
        signatures = [
            np.maximum.reduceat(
                combine_hashes(trigram_hashes, seed) * is_valid_trigram,
                words.offsets[:-1],
            )
            for seed in range(18)
        ]
        band_hashes = combine_hashes(
            combine_hashes(np.array(signatures[::3]), np.array(signatures[1::3])),
            np.array(signatures[2::3]),
        )
        return [restored_texts, list(band_hashes.view(np.int64).T)]

    one_per_id = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = scratch.store(
        with_text_columns(
            one_per_id, restore_and_hash, "text STRING, marks ARRAY<BIGINT>"
        )
    )
    lsh_bands = examples.select("doc_id", "toxic", explode("marks").alias("mark"))
    band_matches = lsh_bands.join(
        aggregate_for_join(lsh_bands, ["mark", "toxic"], first=F.min("doc_id")),
        ["mark", "toxic"],
    )
    duplicate_ids = scratch.store(
        band_matches.filter("doc_id > first").select("doc_id").distinct()
    )
    return examples.join(duplicate_ids, "doc_id", "left_anti")


def _iter_stem_counts(text: bytes) -> Iterator[tuple[str, int]]:
    """Yield each stem of each distinct word, with the word's frequency in the text."""
    for word, count in Counter(text.decode().split()).items():
        word += " "
        for length in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
            yield word[:length], count


def _select_candidate_stems(examples: DataFrame) -> list[str]:
    """Return the stems most specific to toxic examples, in tie-break order: prefixes before whole words, longest first."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in slice_batches(batches):
            total_counts, toxic_counts = Counter(), Counter()
            for text, is_toxic in zip(texts, batch["toxic"].to_pylist()):
                stems = dict(_iter_stem_counts(text)).keys()
                total_counts.update(stems)
                toxic_counts.update(stems if is_toxic else ())
            yield [
                list(total_counts),
                list(total_counts.values()),
                [toxic_counts.get(stem, 0) for stem in total_counts],
            ]

    counts = map_arrow_partitions(
        examples.select("text", "toxic"),
        count_doc_frequencies,
        "stem STRING, n BIGINT, toxic BIGINT",
    ).groupBy("stem")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).filter(
        "toxic >= 2 AND 4 * toxic >= n"
    )
    top_rows = counts.orderBy(expr("-toxic * toxic / n"), "stem").take(MAX_CANDIDATES)
    return sorted(
        (row.stem for row in top_rows),
        key=lambda stem: (stem.endswith(" "), -len(stem), stem),
    )


class _StemCounts(NamedTuple):
    """Example labels and lengths, plus a sparse (COO) matrix of candidate stem counts per example.

    ``examples`` holds the matrix's row indices, ``numbers`` its column (stem) indices, and ``counts`` its values.
    """

    stems: list[str]
    toxic: np.ndarray
    lengths: np.ndarray
    examples: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @staticmethod
    def gather(examples: DataFrame, stems: list[str]) -> _StemCounts:
        stem_to_index = {stem: index for index, stem in enumerate(stems)}

        def count_stems(text: bytes) -> dict[int, int]:
            counts = Counter()
            for stem, count in _iter_stem_counts(text):
                if stem in stem_to_index:
                    counts[stem_to_index[stem]] += count
            return counts

        counts_df = with_text_columns(
            examples, lambda texts: [[*map(count_stems, texts)]], "uses MAP<INT, INT>"
        )
        table = counts_df.selectExpr(
            "xxhash64(text) AS key", "toxic", "octet_length(text) AS length", "uses"
        ).toArrow()
        _, toxic, lengths, count_maps = table.sort_by("key")
        count_maps = count_maps.combine_chunks()
        example_indices = np.repeat(
            np.arange(len(count_maps)), np.diff(count_maps.offsets)
        )
        return _StemCounts(
            stems,
            toxic.to_numpy(),
            lengths.to_numpy(),
            example_indices,
            count_maps.keys.to_numpy(),
            count_maps.items.to_numpy(),
        )

    def hits(self, weights: np.ndarray) -> np.ndarray:
        """Return the total stem weight of each example."""
        return np.bincount(
            self.examples, self.counts * weights[self.numbers], len(self.toxic)
        )

    def weigh_stems(self, train_mask: np.ndarray) -> np.ndarray:
        """Greedily select stems and weight them by their log lift in toxic text. Unselected stems get weight 0.

        An example is down-weighted for each selected stem it contains, which excludes words that merely co-occur with them.
        """
        example_sizes = (self.lengths + 1.0) * train_mask
        n_stems = len(self.stems)
        prior_odds = (example_sizes @ self.toxic + 1) / (
            example_sizes @ ~self.toxic + 1
        )
        counts = (
            np.minimum(self.counts, MAX_USES_PER_EXAMPLE) * train_mask[self.examples]
        )
        in_toxic = self.toxic[self.examples] & train_mask[self.examples]
        toxic_counts, non_toxic_counts = (
            np.bincount(self.numbers, counts * class_mask, n_stems)
            for class_mask in (in_toxic, ~in_toxic)
        )
        lift = (toxic_counts + prior_odds) / (non_toxic_counts + 1) / prior_odds
        evidence_per_match = np.where(
            lift >= MIN_LIFT,
            np.log(lift * (1 + prior_odds) / (1 + lift * prior_odds)),
            0,
        )

        example_indices = self.examples[in_toxic]
        stem_indices = self.numbers[in_toxic]
        sublinear_tf = 1 + np.log(self.counts[in_toxic])
        weights = np.zeros(n_stems)
        coverage = np.ones(len(self.toxic))
        while evidence_per_match.any():
            evidence = evidence_per_match * np.bincount(
                stem_indices, sublinear_tf / np.sqrt(coverage[example_indices]), n_stems
            )
            best = evidence.argmax()
            if evidence[best] < MIN_EVIDENCE:
                break
            weights[best] = np.log(lift[best]) / np.log(4 * MIN_LIFT)
            coverage[example_indices[stem_indices == best]] += 1
            evidence_per_match[
                [
                    stem.startswith(self.stems[best])
                    or self.stems[best].startswith(stem)
                    for stem in self.stems
                ]
            ] = 0
        return weights


def _build_features(lexicon_scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(lexicon_scores)),
            np.log1p(lexicon_scores),
            np.log1p(10_000 * lexicon_scores / (lengths + 1)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. The L2 penalty keeps coefficients finite when classes are separable."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - l2_penalty * coefficients
        )
    return coefficients
