"""Restore obfuscated words, such as ``1d10t``, ``i d i o t`` or ``idiooot``, with a noisy-channel model.

Each character has a few candidate outputs, each with a channel cost: itself, a letter it may substitute for, or a
deletion. The candidates for a word's characters form a lattice, and the Viterbi algorithm finds the lowest-cost path
under the channel costs and a character 4-gram model of the corpus. Only words with more than one path are decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    run_start_mask,
    distinct,
    expand_lengths,
    lengths_to_offsets,
    find_segment_indices,
    find_true_runs,
    hash_spans,
)
from tallyhouse.llm.texts import (
    Columns,
    decode_code_points,
    encode_texts,
    folding_table,
    map_arrow_partitions,
    slice_batches,
)
from tallyhouse.plans.sizing import spread

# Maps each symbol to the letters it may substitute for.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Costs are quantized to integers, with COST_SCALE units per nat.
COST_SCALE = 8
SUBSTITUTION_COST = 2 * COST_SCALE
BREAK_AT_SYMBOL_COST = 2 * COST_SCALE
LIKELY_SKIP_COST = 1 * COST_SCALE
UNLIKELY_SKIP_COST = 5 * COST_SCALE

# Longer runs without whitespace are decoded in chunks of this length.
MAX_LATTICE_CHARACTERS = 64

# Bounds the decoder's memory usage on text that consists entirely of symbols.
CHARACTERS_PER_BATCH = 1 << 15

# Model vocabulary: 0 for a word boundary, then a-z, then buckets shared by all other letters.
N_SYMBOLS = 40
ORDER = 4

_SPACE, _NOTHING = 32, 0
_SUBSTITUTION_TABLE = np.array(
    [
        [*map(ord, CHAR_SUBSTITUTIONS.get(chr(code), "").ljust(5, "\0"))]
        for code in range(128)
    ],
    np.uint32,
)
_IS_SYMBOL = _SUBSTITUTION_TABLE[:, 0] > 0


@dataclass(frozen=True)
class CharacterModel:
    """Fixed-size lookup tables: code point to lowercase letter, code point to model symbol, and 4-gram to cost."""

    letters: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray

    def restore(self, texts: list[bytes]) -> list[bytes]:
        """Return the most likely deobfuscated form of each text: lowercase letters, with spaces for everything else."""
        code_points, offsets = decode_code_points(texts)
        channel = _NoisyChannel(
            code_points, self.letters.take(code_points, mode="clip")
        )
        starts, lengths = channel.doubtful_runs()
        unique_indices, inverse = distinct(
            hash_spans(
                np.pad(code_points, (0, 2)).view(np.uint8), 4 * starts, 4 * lengths
            )
        )
        batches = np.array_split(
            unique_indices, 1 + lengths[unique_indices].sum() // CHARACTERS_PER_BATCH
        )
        decoded = np.concatenate(
            [
                self._best_paths(
                    *channel.lattices(starts[batch], lengths[batch]), lengths[batch] + 1
                )
                for batch in batches
            ]
        )

        run_indices, char_offsets = expand_lengths(lengths)
        restored = channel.letters
        restored[starts[run_indices] + char_offsets] = decoded[
            lengths_to_offsets(lengths[unique_indices] + 1)[inverse][run_indices]
            + char_offsets
        ]
        skipped = restored == _NOTHING
        return encode_texts(
            restored[~skipped],
            offsets - np.searchsorted(np.flatnonzero(skipped), offsets),
        )

    def _best_paths(
        self, outputs: np.ndarray, arc_costs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Viterbi-decode concatenated lattices and return the output at each position. A negative cost means no arc."""
        positions, columns = np.nonzero(arc_costs >= 0)
        arc_offsets = np.searchsorted(positions, np.arange(len(arc_costs) + 1))
        outputs = outputs[positions, columns]
        arc_costs = arc_costs[positions, columns]
        starts = lengths_to_offsets(lengths)
        symbols = self.symbols[outputs]
        n_arcs = np.diff(arc_offsets)

        lattice_ids = np.arange(len(lengths))
        active = np.arange(len(lengths))
        backpointers = []
        contexts, path_costs = np.zeros((2, len(lengths)), np.int64)
        while len(active):
            current_positions = starts[lattice_ids[active]] + len(backpointers)
            parents, choices = expand_lengths(n_arcs[current_positions])
            arcs = arc_offsets[current_positions][parents] + choices
            parents = active[parents]
            ngrams = contexts[parents] * N_SYMBOLS + symbols[arcs]
            emits = outputs[arcs] != _NOTHING
            path_costs = (
                path_costs[parents] + arc_costs[arcs] + self.costs[ngrams] * emits
            )
            contexts = np.where(
                emits,
                ngrams % N_SYMBOLS ** (ORDER - 1) * (symbols[arcs] > 0),
                contexts[parents],
            )
            # Keep only the lowest-cost path for each (lattice, context) state.
            states = lattice_ids[parents] << 16 | contexts
            order = np.argsort(states << 20 | path_costs, kind="stable")
            best = order[run_start_mask(states[order])]
            lattice_ids = lattice_ids[parents[best]]
            contexts = contexts[best]
            path_costs = path_costs[best]
            finished = lengths[lattice_ids] == len(backpointers) + 1
            backpointers.append((parents[best], arcs[best], np.flatnonzero(finished)))
            active = np.flatnonzero(~finished)

        decoded = np.empty(starts[-1], np.uint32)
        for parents, arcs, finished in reversed(backpointers):
            active = np.append(active, finished)
            decoded[positions[arcs[active]]] = outputs[arcs[active]]
            active = parents[active]
        return decoded


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a model on the within-word character 4-grams of all texts, interpolating each order with the next lower one."""
    letters = folding_table("LM")
    symbols = np.where(
        letters <= ord("z"), letters % 32, 27 + letters % (N_SYMBOLS - 27)
    ).astype(np.uint8)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
        for _, texts in slice_batches(batches):
            current = symbols.take(decode_code_points(texts)[0], mode="clip")
            ngrams, in_word = current.astype(np.int32), True
            for lag in range(1, ORDER):
                previous = np.roll(current, lag) * in_word
                ngrams += previous * np.int32(N_SYMBOLS**lag)
                in_word = previous > 0
            np.add.at(partition_counts, ngrams, 1)
        yield [np.flatnonzero(partition_counts), partition_counts[partition_counts > 0]]

    partial_counts = map_arrow_partitions(
        spread(docs.select("text")), count_ngrams, "gram INT, n BIGINT"
    )
    ngrams, totals = partial_counts.groupBy("gram").sum("n").toArrow()
    counts = np.zeros((N_SYMBOLS,) * ORDER, np.float32)
    counts.flat[ngrams.to_numpy()] = totals.to_numpy()
    # Consecutive word boundaries collapse into one, so the repeats have no count and no cost.
    counts.flat[0] = 0
    probabilities = np.float32(1 / N_SYMBOLS)
    for order in range(1, ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(ORDER - order)))
        backoff_weight = 1 + (order_counts > 0).sum(
            axis=-1, keepdims=True, dtype=np.float32
        )
        probabilities = (order_counts + backoff_weight * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + backoff_weight
        )
    costs = (
        np.minimum(np.rint(-COST_SCALE * np.log(probabilities + 1e-30)), 255)
        .astype(np.uint8)
        .ravel()
    )
    costs[0] = 0
    return CharacterModel(letters, symbols, costs)


class _NoisyChannel:
    """Channel model giving the candidate originals of each character in a batch of texts."""

    def __init__(self, code_points: np.ndarray, letters: np.ndarray) -> None:
        self.points, self.letters = code_points, letters
        self.is_letter = letters != _SPACE
        self.is_symbol = _IS_SYMBOL.take(code_points, mode="clip")
        is_word_char = self.is_letter | self.is_symbol
        is_separator = (
            ~self.is_letter
            & np.roll(is_word_char, 1)
            & np.roll(is_word_char, -1)
            & (code_points >= _SPACE)
        )
        # A spaced-out word requires at least three isolated characters.
        separates_isolated = (
            is_separator & ~np.roll(self.is_letter, 2) & ~np.roll(self.is_letter, -2)
        )
        self.spacing = separates_isolated & (
            np.roll(separates_isolated, 2) | np.roll(separates_isolated, -2)
        )
        self.in_run = (code_points > _SPACE) | self.spacing
        self.repeated = self.is_letter & ~run_start_mask(
            letters
        ) | self.is_symbol & ~run_start_mask(code_points)
        self.may_skip = self.repeated | is_separator & self.in_run

    def doubtful_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of words with multiple candidate decodings, including spaced-out words."""
        starts, stops = find_true_runs(self.in_run)
        runs = find_segment_indices(
            np.flatnonzero(self.is_symbol | self.may_skip), starts
        )
        runs = runs[run_start_mask(runs)]
        run_indices, chunk_indices = expand_lengths(
            -((starts[runs] - stops[runs]) // MAX_LATTICE_CHARACTERS)
        )
        starts = starts[runs[run_indices]] + chunk_indices * MAX_LATTICE_CHARACTERS
        return starts, np.minimum(
            stops[runs[run_indices]] - starts, MAX_LATTICE_CHARACTERS
        )

    def lattices(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the arc outputs and costs at each position of the runs, plus a terminal word boundary after each run."""
        run_indices, char_offsets = expand_lengths(lengths + 1)
        positions = starts[run_indices] + char_offsets
        is_terminal = char_offsets == lengths[run_indices]
        # A run with no letters is a number or punctuation, so it gets no substitutions or deletions.
        is_editable = ~is_terminal & (
            np.bincount(run_indices, self.is_letter[positions] & ~is_terminal)[
                run_indices
            ]
            > 0
        )
        substitutions = _SUBSTITUTION_TABLE.take(
            self.points[positions], axis=0, mode="clip"
        )
        prev_repeated, repeated, next_repeated = (
            self.repeated.take(positions + shift, mode="clip") for shift in (-1, 0, 1)
        )
        is_likely_skip = self.spacing[positions] | repeated & (
            prev_repeated | next_repeated
        )

        outputs = np.column_stack(
            [
                np.where(is_terminal, _SPACE, self.letters[positions]),
                np.zeros(len(positions), np.uint32),
                substitutions,
            ]
        )
        arc_costs = np.full(outputs.shape, -1, np.int8)
        arc_costs[:, 0] = BREAK_AT_SYMBOL_COST * (
            self.is_symbol[positions] & ~repeated & (self.points[positions] != ord("!"))
        )
        arc_costs[:, 1] = np.where(
            is_editable & self.may_skip[positions],
            np.where(is_likely_skip, LIKELY_SKIP_COST, UNLIKELY_SKIP_COST),
            -1,
        )
        arc_costs[:, 2:][is_editable[:, None] & (substitutions > 0)] = SUBSTITUTION_COST
        return outputs, arc_costs
