"""Test language identification: Viterbi decoding against a reference implementation, and held-out accuracy."""

import zlib

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.languages import (
    viterbi_decode,
    identify_languages,
    train_language_profiles,
)
from tests.helpers import to_tuples
from tests.llm.corpora import documents, random_text, read_sample_rows

# Synthetic languages: two with overlapping Latin alphabets, and one in Cyrillic.
ALPHABETS = {"aa": "aeiklmnost", "bb": "aeubdgrzöt", "cc": "абвгдежзик"}


def make_language_text(language, seed, n_words):
    return random_text(seed, n_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, make_language_text(language, i, 100), language)
        for i, language in enumerate(["aa", "aa", "bb", "cc"] * 20)
    ]
    rows += [(None, None, "aa"), (1, make_language_text("bb", 0, 5000), None)]
    return train_language_profiles(
        documents(spark, rows, "lang STRING"), max_per_language=15
    )


def identify_texts(spark, profiles, texts):
    predictions = identify_languages(
        documents(spark, [(None, text) for text in texts]), profiles
    )
    rows = to_tuples(predictions.select("text", "lang_pred", "score", "spans"))
    assert len(rows) == len(texts)
    return {
        text: (language, score, [tuple(span.values()) for span in spans])
        for text, language, score, spans in rows
    }


@pytest.mark.parametrize("penalty", [0, 5, 400])
def test_decoded_path_score_matches_reference_viterbi(penalty):
    offsets = lengths_to_offsets([0, 1, 64, 0, 700, 63, 3, 130, 0])
    scores = np.random.default_rng(penalty).integers(-9, 1, (offsets[-1], 3), np.int32)
    spans = viterbi_decode(scores, offsets, penalty).T
    assert [
        word_index
        for _, first, last, _ in spans
        for word_index in range(first, last + 1)
    ] == list(range(len(scores)))
    for doc_index in np.flatnonzero(np.diff(offsets)):
        best_scores = np.zeros(3)
        for word_scores in scores[offsets[doc_index] : offsets[doc_index + 1]]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        span_scores = [
            scores[first : last + 1, label].sum()
            for span_doc, first, last, label in spans
            if span_doc == doc_index
        ]
        assert sum(span_scores) - penalty * (len(span_scores) - 1) == best_scores.max()


def test_new_span_requires_foreign_passage_or_script_change(spark, profiles):
    main_text = make_language_text("aa", "main", 80)
    passage = make_language_text("bb", "passage", 30)
    with_passage = f"{main_text}. {passage}, {main_text}"
    with_word = f"{main_text} zöbrug {main_text}"
    with_cyrillic = f"\U0001f35c {main_text} где"
    predictions = identify_texts(
        spark, profiles, [with_passage, with_word, with_cyrillic]
    )
    start = len(main_text) + 2
    stop = len(main_text) + 2 + len(passage)
    assert predictions[with_passage][2] == [
        (0, len(main_text), "aa"),
        (start, stop, "bb"),
        (stop + 2, len(with_passage), "aa"),
    ]
    assert (
        predictions[with_passage][0] == "aa"
        and 0.7 < predictions[with_passage][1] < 0.9
    )
    assert predictions[with_word] == ("aa", 1.0, [(0, len(with_word), "aa")])
    assert predictions[with_cyrillic][2] == [
        (2, len(with_cyrillic) - 4, "aa"),
        (len(with_cyrillic) - 3, len(with_cyrillic), "cc"),
    ]


def test_edge_case_texts(spark, profiles):
    non_alpha_texts = [None, "", "", " 12 + 3 ", "́"]
    long_text = make_language_text("bb", 0, 100).upper() * 2000
    predictions = identify_texts(spark, profiles, [*non_alpha_texts, "外卖", long_text])
    assert all(predictions[text] == ("und", 0.0, []) for text in non_alpha_texts)
    assert predictions["外卖"][0] in ALPHABETS and predictions[long_text][:2] == (
        "bb",
        1.0,
    )


def test_empty_tables(spark, profiles):
    assert identify_texts(spark, profiles, []) == {}
    assert (
        identify_texts(
            spark,
            train_language_profiles(documents(spark, [], "lang STRING")),
            ["word"],
        )["word"][0]
        == "und"
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    report = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in report
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        > 0.97
    )
