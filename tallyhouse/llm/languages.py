"""Span-level language identification for mixed-language text.

Each word's candidate languages are restricted to those that use its script, and scored with naive Bayes on
character n-grams. Viterbi decoding then finds the best label sequence under a penalty for each language switch,
so an isolated foreign word takes the label of its neighbours while a longer foreign passage gets its own span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit, pmod, xxhash64

from tallyhouse.llm.arrays import (
    run_start_mask,
    combine_hashes,
    distinct,
    expand_lengths,
    lengths_to_offsets,
    hash_spans,
)
from tallyhouse.llm.texts import (
    Columns,
    decode_code_points,
    folding_table,
    map_arrow_partitions,
    slice_batches,
    with_text_columns,
)
from tallyhouse.plans.sizing import spread

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The main Unicode blocks of each script. Letters outside these ranges are grouped into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFF)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 2

FEATURE_BITS = 17
GRAM_ORDERS = (1, 2, 3, 4)

# Word scores are integers, SCALE units per nat, clipped to MAX_WORD_SCORE_GAP nats below the word's best language.
SCALE = 8
MAX_WORD_SCORE_GAP = 8
_EXCLUDED_SCORE = -(1 << 20)
_WORDS_PER_LANE = 64

_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT, lang: STRING>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """The languages (most frequent first), their n-gram log probabilities, and a script-by-language usage mask."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    use_script: np.ndarray


def train_language_profiles(
    examples: DataFrame, max_per_language: int = 20_000
) -> LanguageProfiles:
    """Train language profiles on ``text`` and ``lang``, ignoring rows whose ``lang`` is null.

    Languages with more than ``max_per_language`` rows are downsampled by text hash to about that many.
    """
    labelled = examples.filter("lang IS NOT NULL").select("text", "lang")
    row_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    languages = tuple(row_counts) or (UNDETERMINED,)
    lang_id = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    row_count = lit([float(row_counts.get(language, 1)) for language in languages])[
        lang_id
    ].cast("long")
    sample = labelled.filter(
        pmod(xxhash64("text"), row_count) < max_per_language
    ).select("text", lang_id.alias("number"))
    partial_counts = map_arrow_partitions(
        spread(sample),
        partial(_count_features, _build_char_tables()),
        "number INT, feature INT, n BIGINT",
    )
    lang_ids, features, feature_counts = (
        partial_counts.groupBy("number", "feature").sum("n").toArrow()
    )

    counts = np.zeros(((1 << FEATURE_BITS) + N_SCRIPTS, len(languages)), np.float32)
    counts[features.to_numpy(), lang_ids.to_numpy()] = feature_counts.to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [1 << FEATURE_BITS])
    )
    # Smooth towards the cross-language mean so that an n-gram unseen in training favours no language.
    smoothed = (
        0.99 * ngram_freqs + 0.01 * ngram_freqs.mean(axis=1, keepdims=True) + 1e-9
    )
    use_script = script_freqs >= 0.01
    return LanguageProfiles(
        languages, np.log(smoothed), use_script | ~use_script.any(axis=1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``spans`` (in code points), ``lang_pred`` and ``score`` to every row, based only on its text.

    ``lang_pred`` is the language whose spans cover the most letters, with ties broken by training frequency. ``score``
    is its fraction of the letters times its probability within those spans. A text with no letters gets no spans,
    language ``und`` and score 0. ``switch_penalty`` is in nats.
    """
    predict = partial(
        _predict_languages,
        _build_char_tables(),
        profiles,
        round(SCALE * switch_penalty),
    )
    return with_text_columns(
        spread(docs),
        predict,
        _RESULT_SCHEMA,
        (8 << 20) // max(8, len(profiles.languages)),
    )


class _CharTables(NamedTuple):
    """Lookup tables by code point: the lowercase form truncated to 16 bits, and the script id (0 if not a letter or mark)."""

    folded: np.ndarray
    scripts: np.ndarray


def _build_char_tables() -> _CharTables:
    folded = folding_table("LM")
    scripts = np.ones(len(folded), np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    return _CharTables(folded.astype(np.uint16), scripts * (folded != 32))


class _ScriptWords:
    """The words (single-script letter runs) in a batch of texts, with n-gram features for each distinct word."""

    def __init__(self, letters: _CharTables, texts: list[bytes]) -> None:
        code_points, self.text_starts = decode_code_points(texts)
        scripts = letters.scripts.take(code_points, mode="clip")
        folded = np.pad(letters.folded.take(code_points, mode="clip"), (0, 4))
        run_starts = np.flatnonzero(run_start_mask(scripts))
        word_runs = np.flatnonzero(scripts[run_starts])
        self.starts = run_starts[word_runs]
        self.stops = run_starts[word_runs + 1]
        self.offsets = np.searchsorted(self.starts, self.text_starts)

        lengths = self.stops - self.starts
        first_indices, self.types = distinct(
            hash_spans(folded.view(np.uint8), 2 * self.starts, 2 * lengths)
        )
        self.type_scripts = scripts[self.starts[first_indices]]
        self.gram_offsets = lengths_to_offsets(lengths[first_indices] + 1)
        self.gram_types, positions = expand_lengths(lengths[first_indices] + 1)
        characters = folded[
            self.starts[first_indices][self.gram_types] + positions
        ].astype(np.uint64)
        characters[self.gram_offsets[1:] - 1] = 32
        self.features = []
        ngrams = np.zeros_like(characters)
        for order in GRAM_ORDERS:
            ngrams = ngrams << 16 | np.roll(characters, order - 1) * (
                positions >= order - 1
            )
            self.features.append(
                (combine_hashes(ngrams, order) >> (64 - FEATURE_BITS)).view(np.int64)
            )


def _count_features(
    letters: _CharTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros((1 << FEATURE_BITS) + N_SCRIPTS, np.int64))
    for rows, texts in slice_batches(batches):
        lang_ids = rows["number"].to_numpy()
        for lang_id in np.unique(lang_ids):
            words = _ScriptWords(
                letters, [texts[row] for row in np.flatnonzero(lang_ids == lang_id)]
            )
            word_counts = np.bincount(words.types)
            np.add.at(
                counts[lang_id][1 << FEATURE_BITS :], words.type_scripts, word_counts
            )
            for features in words.features:
                np.add.at(counts[lang_id], features, word_counts[words.gram_types])
    for lang_id, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts)
        yield [np.full(len(features), lang_id), features, feature_counts[features]]


def _score_words(words: _ScriptWords, profiles: LanguageProfiles) -> np.ndarray:
    """Return each word's score per language, relative to the word's best-scoring language."""
    position_log_probs = sum(
        profiles.log_probabilities.take(features, axis=0) for features in words.features
    )
    is_candidate = profiles.use_script[words.type_scripts]
    log_likelihoods = np.where(
        is_candidate,
        np.add.reduceat(position_log_probs, words.gram_offsets[:-1]) / len(GRAM_ORDERS),
        -np.inf,
    )
    scores = np.rint(
        SCALE
        * np.maximum(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True),
            -MAX_WORD_SCORE_GAP,
        )
    )
    return (
        np.where(is_candidate, scores, _EXCLUDED_SCORE)
        .astype(np.int32)
        .take(words.types, axis=0)
    )


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Decode the texts delimited by ``offsets``, returning each span's text index, first word, last word and label."""
    path_scores = _viterbi_forward(scores, offsets, penalty)
    # A path that trails the best by more than the penalty is pruned: the next word switches from the best path instead.
    last_pruned = np.maximum.accumulate(
        np.where(path_scores < -penalty, np.arange(len(scores), dtype=np.int32), -1),
        axis=1,
    )
    texts = np.flatnonzero(np.diff(offsets))
    last_words = offsets[texts + 1] - 1
    spans = [np.zeros((4, 0), np.int64)]
    while len(texts):
        labels = path_scores[:, last_words].argmax(axis=0)
        first_words = np.maximum(last_pruned[labels, last_words] + 1, offsets[texts])
        spans.append(np.array([texts, first_words, last_words, labels]))
        unfinished = first_words > offsets[texts]
        texts = texts[unfinished]
        last_words = first_words[unfinished] - 1
    spans = np.concatenate(spans, axis=1)
    return spans[:, np.argsort(spans[1])]


def _viterbi_forward(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> np.ndarray:
    """Run the forward pass, returning the best path score per label and word, relative to the best label at that word.

    Words are split into fixed-size lanes for vectorised processing. A lane is recomputed whenever its initial state
    changes. This converges quickly because the penalty limits how long the initial state can affect a path.
    """
    n_words, n_labels = scores.shape
    n_lanes = n_words // _WORDS_PER_LANE + 1
    lanes = np.pad(scores, ((0, n_lanes * _WORDS_PER_LANE - n_words), (0, 0))).reshape(
        n_lanes, -1, n_labels
    )
    floors = np.full(n_lanes * _WORDS_PER_LANE, -penalty, np.int32)
    floors[offsets] = 0
    path_scores = np.empty_like(lanes)
    initial_states = np.zeros((n_lanes, n_labels), np.int32)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        state = initial_states[stale_lanes].T
        steps = lanes[stale_lanes].transpose(1, 2, 0).copy()
        for step, floor in zip(steps, floors.reshape(n_lanes, -1)[stale_lanes].T):
            step += np.maximum(state, floor)
            step -= step.max(axis=0)
            state = step
        path_scores[stale_lanes] = steps.transpose(2, 0, 1)
        stale_lanes = 1 + np.flatnonzero(
            (path_scores[:-1, -1] != initial_states[1:]).any(axis=1)
        )
        initial_states[1:] = path_scores[:-1, -1]
    return np.ascontiguousarray(path_scores.reshape(-1, n_labels)[:n_words].T)


def _predict_languages(
    letters: _CharTables, profiles: LanguageProfiles, penalty: int, texts: list[bytes]
) -> Columns:
    words = _ScriptWords(
        letters,
        [text * any(map(str.isalpha, text.decode(errors="replace"))) for text in texts],
    )
    scores = _score_words(words, profiles)
    text_indices, first_words, last_words, labels = viterbi_decode(
        scores, words.offsets, penalty
    )

    letter_counts, log_likelihoods = np.zeros((2, len(texts), len(profiles.languages)))
    np.add.at(
        letter_counts,
        (text_indices, labels),
        np.add.reduceat(words.stops - words.starts, first_words),
    )
    primary_labels = letter_counts.argmax(axis=1)
    n_letters = letter_counts.sum(axis=1)
    is_primary = labels == primary_labels[text_indices]
    np.add.at(
        log_likelihoods,
        text_indices[is_primary],
        np.add.reduceat(scores, first_words, dtype=np.int64)[is_primary] / SCALE,
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(texts)), primary_labels] / likelihoods.sum(
        axis=1
    )

    lang_codes = pa.array([*profiles.languages, UNDETERMINED])
    text_starts = words.text_starts[text_indices]
    fields = (
        words.starts[first_words] - text_starts,
        words.stops[last_words] - text_starts,
        lang_codes.take(labels),
    )
    spans = pa.StructArray.from_arrays(fields, ["start", "stop", "lang"])
    return [
        lang_codes.take(np.where(n_letters > 0, primary_labels, len(lang_codes) - 1)),
        confidence * letter_counts.max(axis=1) / np.maximum(n_letters, 1),
        pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
        ),
    ]
