"""Test PII detection and redaction. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.boosting import FeatureGroup, fit_boosted_trees, probability
from tallyhouse.llm.pii import detect_pii, train_pii_model
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tests.helpers import make_df, get_query_plan, to_tuples
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, read_sample_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = "".join(
        str(digit * (1 + position % 2))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


STANDARD_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_standard_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STANDARD_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


def test_certain_spans_equal_valid_leftmost_regex_matches(spark, model):
    rng = random.Random(0)
    fragments = [
        *"0123456789.. -+()@@_ab\n\U0001f35cé",
        "1.2.",
        "255",
        "256",
        "0" * 12,
        "4" + "1" * 15,
        "+1 (202) ",
        "x.y",
    ]
    texts = [
        *EDGE_CASE_DOCUMENTS[:-1],
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(3000)),
    ]
    detections = to_tuples(
        detect_pii(documents(spark, enumerate(texts)), model).select("text", "spans")
    )
    assert {
        span["kind"] for _, spans in detections for span in spans if span["certain"]
    } == set(STANDARD_PATTERNS)
    for text, spans in detections:
        certain_spans = [
            (span["kind"], span["start"], span["stop"])
            for span in spans
            if span["certain"]
        ]
        assert sorted(certain_spans) == sorted(find_standard_spans(text))


def test_redacts_nonstandard_pii_based_on_format_and_context(spark, model):
    expected = {
        "\U0001f35c jo.doe@example.com, 10.0.0.1": "\U0001f35c [EMAIL], [IP]",
        "ask jo [at] example [dot] org today": "ask [EMAIL] today",
        "seen from 2001:db8::8a2e:7334 and 10[.]0[.]0[.]1": "seen from [IP] and [IP]",
        "paid with 4111.1111.1111.1111.": "paid with [CARD].",
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
        "try (202) 555-0147 or +1 (202) 555-0147": "try [PHONE] or [PHONE]",
        "phone: 2025550147": "phone: [PHONE]",
        "﻿mail x@10.0.0.1 now": "﻿mail [EMAIL] now",
        None: "",
    }
    non_pii_texts = [
        "order 2025550147",
        "it is 2025550147",
        "id 4111111111111112",
        "at 12:30:45 on 2017-11-01",
    ]
    non_pii_texts += ["look at example.com"]
    expected |= {text: text for text in non_pii_texts}
    docs = documents(spark, [(None, text) for text in expected] * 2)
    actual = to_tuples(detect_pii(docs, model).select("text", "redacted"))
    assert dict(actual) == expected and len(actual) == 2 * len(expected)


def test_handles_long_character_runs_and_many_matches(spark, model):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "1.2.3.4, " * 5000,
    ]
    span_counts = detect_pii(documents(spark, enumerate(texts)), model).selectExpr(
        "doc_id", "size(spans)"
    )
    assert sorted(to_tuples(span_counts)) == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 5000)]


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2000, seed=1).withColumnRenamed(
        "spans", "annotated"
    )
    rows = detect_pii(examples, model).select("annotated", "spans").collect()
    expected, predicted = (
        {(i, *span[:3]) for i, row in enumerate(rows) for span in row[col_index]}
        for col_index in (0, 1)
    )
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_boosting_learns_feature_interaction_and_sql_predictions_match(spark):
    positive_rates = {(0, 0): 0.05, (0, 1): 0.9, (1, 0): 0.7, (1, 1): 0.1}
    groups = [
        FeatureGroup({"a": a, "b": b}, round(1000 * rate), 1000)
        for (a, b), rate in positive_rates.items()
    ]
    trees = fit_boosted_trees(groups).calibrated(groups)
    predicted = [probability(trees.log_odds(group.features)) for group in groups]
    assert predicted == pytest.approx(list(positive_rates.values()), abs=0.03)
    sql_predictions = (
        make_df(spark, positive_rates, "a INT, b INT")
        .selectExpr("struct(a, b) AS f")
        .selectExpr(trees.probability_sql("f"))
    )
    assert [value for (value,) in to_tuples(sql_predictions)] == pytest.approx(
        predicted
    )


def test_empty_tables(spark, model):
    assert to_tuples(detect_pii(documents(spark, []), model).select("redacted")) == []
    untrained_model = train_pii_model(generate_synthetic_examples(spark, 0))
    result = detect_pii(documents(spark, [(1, "a@b.c 202-555-0147")]), untrained_model)
    assert to_tuples(result.select("redacted")) == [("[EMAIL] 202-555-0147",)]


def test_report_matches_standard_patterns_and_does_not_flag_clean_texts(
    spark, sample_dir
):
    report = jobs.personal_data(spark, sample_dir)
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert not re.search("Python|Arrow|RDD", get_query_plan(report))
    for doc_id, *counts, digest, reported_spans in to_tuples(report):
        spans = find_standard_spans(text := texts.pop(doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in STANDARD_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(reported_spans.split(",")) and (
            not reported_spans or re.search("[0-9@]", text)
        )
    assert not texts
