"""Tests for text deobfuscation and toxicity scoring. All insults and obfuscations here are synthetic test data."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.deobfuscation import N_SYMBOLS
from tallyhouse.llm.toxicity import drop_toxic, train_toxicity_model, score_toxicity
from tests.helpers import assert_same_rows, make_df, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    random_text,
    read_sample_rows,
)

INSULTS = ["nitwit", "blockhead", "dolt"]
OBFUSCATED_INSULTS = {
    "n1tw1t": "nitwit",
    "N I T W I T": "nitwit",
    "n.i.t.w.i.t": "nitwit",
    "niiiitwiiit": "nitwit",
    "n!tw*t": "nitwit",
    "bl0ckh3@d!!": "blockhead",
    "block​head": "blockhead",
    "d 0 l 7": "dolt",
    "(d-o-l-t)": "dolt",
    "d000lt": "dolt",
}


def make_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    return " ".join(
        f"{random_text((seed, part), 20)} {rng.choice(insults)}" for part in range(3)
    )


def labels(spark, rows):
    return make_df(spark, rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_toxic_text(i) if i % 8 == 0 else random_text(i, 60), int(i % 8 == 0))
        for i in range(400)
    ]
    duplicated_text = f"{random_text('copied', 150)} {make_toxic_text(-1)}"
    rows += [
        (i, replace_random_words(duplicated_text, i, 1), 1) for i in range(400, 600)
    ] + [(None, "x", 1), (1, None, None), rows[8]]
    docs = documents(spark, [row[:2] for row in rows])
    return train_toxicity_model(
        docs, labels(spark, [(doc_id, toxic) for doc_id, _, toxic in rows])
    )


def test_lexicon_contains_only_insults_despite_near_duplicates(model):
    assert sorted(model.stems) == sorted(INSULTS)


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    plain_text = random_text("plain", 300)
    expected = {
        **OBFUSCATED_INSULTS,
        plain_text.title(): plain_text,
        "2017 + 31": "",
        "": "",
        "ÉTÉ, 外卖": "été 外卖",
    }
    restored = model.characters.restore([text.encode() for text in expected])
    assert {
        text: " ".join(result.decode().split())
        for text, result in zip(expected, restored)
    } == expected


def test_decoder_finds_minimum_cost_path(model):
    char_model = model.characters
    rng = np.random.default_rng(0)
    outputs = rng.choice([0, *b" adilnot"], (30, 6, 3)).astype(np.uint32)
    arc_costs = rng.integers(0, 40, outputs.shape)
    outputs[:, -1], arc_costs[:, -1] = 32, [0, -1, -1]

    def path_cost(path):
        total = context = 0
        for output, arc_cost in path:
            ngram = context * N_SYMBOLS + int(char_model.symbols[output])
            total += arc_cost + (int(char_model.costs[ngram]) if output else 0)
            context = (
                context if not output else 0 if output == 32 else ngram % N_SYMBOLS**3
            )
        return total

    best_paths = char_model._best_paths(
        outputs.reshape(-1, 3), arc_costs.reshape(-1, 3), np.full(30, 6)
    ).reshape(30, 6)
    for lattice_outputs, lattice_costs, decoded in zip(
        outputs, arc_costs, best_paths.tolist()
    ):
        paths = list(
            product(
                *(
                    [arc for arc in zip(*position) if arc[1] >= 0]
                    for position in zip(lattice_outputs, lattice_costs)
                )
            )
        )
        assert min(
            path_cost(path) for path in paths if [arc[0] for arc in path] == decoded
        ) == min(map(path_cost, paths))


def test_drop_toxic_removes_obfuscated_insults_and_keeps_edge_cases(spark, model):
    clean_rows = [
        *enumerate([*EDGE_CASE_DOCUMENTS, random_text("long", 30_000), "a1*" * 5000]),
        (None, "same"),
        (None, "same"),
    ]
    docs = documents(
        spark,
        clean_rows
        + [
            (100 + i, make_toxic_text(i, [obfuscated]))
            for i, obfuscated in enumerate(OBFUSCATED_INSULTS)
        ],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_empty_training_and_scoring_inputs(spark, model):
    untrained_model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert to_tuples(
        score_toxicity(documents(spark, [(1, "n1twit")]), untrained_model).select(
            "score"
        )
    ) == [(0.5,)]
    assert to_tuples(score_toxicity(documents(spark, []), model).select("score")) == []


def test_held_out_f1_score(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    report = jobs.toxicity_scores(spark, sample_dir).collect()
    assert len(report) == len(read_sample_rows(sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in report
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in report
    )
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in report if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.85
    )
