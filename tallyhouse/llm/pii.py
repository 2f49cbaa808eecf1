"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

High-recall regexes generate overlapping candidate spans (see ``pii_candidates``). Boosted trees score each candidate
on its format and context, and a per-kind threshold on the calibrated probability selects the spans to redact. A span
in a standard format that passes validation is always selected. The trees are compiled to a SQL expression, so
detection is a single pass of built-in functions without a shuffle.
"""

from __future__ import annotations

import codecs
import math
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    decode,
    encode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.boosting import (
    FeatureGroup,
    TreeEnsemble,
    fit_boosted_trees,
    probability,
)
from tallyhouse.llm.pii_candidates import (
    CANDIDATE_PATTERNS,
    PII_KINDS,
    extract_candidates,
)
from tallyhouse.llm.spans import map_overlapping_runs, gaps, let, prefix_scan
from tallyhouse.llm.steps import text_or_empty
from tallyhouse.plans.sizing import get_core_count, spread

# One in this many annotated texts is held out from training for calibration and threshold selection.
HOLDOUT_MODULUS = 3


class PiiModel(NamedTuple):
    """A calibrated tree ensemble and the probability threshold for each kind of PII."""

    trees: TreeEnsemble
    thresholds: Mapping[str, float]


def train_pii_model(
    annotated: DataFrame, *, precision: float = 0.95, max_examples: int = 100_000
) -> PiiModel:
    """Train on at most ``max_examples`` rows of ``text`` and ``spans`` (kind, start, stop, in code points).

    A candidate is positive if it exactly matches an annotated span. Each kind uses the lowest threshold, no less than
    0.5, at which its uncertain holdout candidates reach ``precision``. If no threshold qualifies, all uncertain
    candidates of that kind are rejected.
    """
    sample = (
        annotated.select(text_or_empty().alias("text"), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_examples)
    )
    candidates = sample.repartition(get_core_count(sample.sparkSession)).select(
        "*", inline(extract_candidates(col("text")))
    )
    is_positive = expr(
        "exists(spans, s -> s.kind = kind AND s.start = start AND s.stop = stop)"
    )
    keys = (
        (F.hash("text") % HOLDOUT_MODULUS == 0).alias("held_out"),
        "certain",
        "features",
    )
    counts = candidates.groupBy(*keys).agg(
        count_if(is_positive).alias("positives"), count("*").alias("n")
    )
    rows = sorted(counts.collect())
    groups = [
        (row, FeatureGroup(row.features.asDict(), row.positives, row.n)) for row in rows
    ]

    trees = fit_boosted_trees([group for row, group in groups if not row.held_out])
    trees = trees.calibrated([group for row, group in groups if row.held_out])
    uncertain_groups = [
        group for row, group in groups if row.held_out and not row.certain
    ]
    kinds = [
        CANDIDATE_PATTERNS[group.features["generator"]].kind
        for group in uncertain_groups
    ]
    by_kind = {
        kind: [
            group
            for group, group_kind in zip(uncertain_groups, kinds)
            if group_kind == kind
        ]
        for kind in PII_KINDS
    }
    return PiiModel(
        trees,
        {
            kind: _calibrate_threshold(trees, kind_groups, precision)
            for kind, kind_groups in by_kind.items()
        },
    )


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans`` and ``redacted`` columns, computed from each row's text alone.

    Spans have ``kind``, ``start``, ``stop`` (in code points), ``certain`` and ``probability``, and are sorted by start.
    Uncertain spans nested inside another span are dropped. In ``redacted``, each run of overlapping spans is replaced
    by a placeholder for the first span's kind, such as ``[EMAIL]``. Null text yields no spans and an empty string.
    """
    scoring_sql = f"transform(spans, c -> struct(c AS span, {model.trees.probability_sql('c.features')} AS probability))"
    candidates = spread(docs).withColumn("spans", extract_candidates(text_or_empty()))
    selected = candidates.withColumn(
        "spans", _select_spans(expr(scoring_sql), model.thresholds)
    )
    return selected.withColumn("redacted", _redact(text_or_empty(), col("spans")))


def _calibrate_threshold(
    trees: TreeEnsemble, groups: Sequence[FeatureGroup], precision: float
) -> float:
    ranked = sorted(
        ((probability(trees.log_odds(group.features)), *group[1:]) for group in groups),
        reverse=True,
    )
    lowest_accepted, positives, total = math.inf, 0, 0
    for score, ties in groupby(ranked, itemgetter(0)):
        for _, group_positives, group_total in ties:
            positives = positives + group_positives
            total = total + group_total
        if positives >= precision * total:
            lowest_accepted = score
    highest_rejected = max(
        (score for score, *_ in ranked if score < lowest_accepted), default=0.0
    )
    return max(0.5, (lowest_accepted + highest_rejected) / 2)


def _select_spans(scored: Column, thresholds: Mapping[str, float]) -> Column:
    threshold_map = map_from_arrays(
        lit(list(thresholds)), lit(list(thresholds.values()))
    )
    accepted = F.filter(
        scored,
        lambda item: item.span.certain
        | (item.probability >= threshold_map[item.span.kind]),
    )

    def with_sort_key(item: Column) -> Column:
        span = item.span.dropFields("features").withField(
            "probability", item.probability
        )
        return struct(
            item.span.start,
            -item.span.stop,
            ~item.span.certain,
            -item.probability,
            span.alias("span"),
        )

    def drop_nested_uncertain(spans: Column) -> Column:
        return let(
            prefix_scan(spans.stop, greatest),
            lambda max_stops: F.filter(
                spans,
                lambda span, i: span.certain
                | (i == 0)
                | (span.stop > get(max_stops, i - 1)),
            ),
        )

    return let(
        sort_array(transform(accepted, with_sort_key)).span, drop_nested_uncertain
    )


def _redact(text: Column, spans: Column) -> Column:
    def extend_span(first: Column, stop: Column) -> Column:
        return first.withField("stop", stop)

    def replace_runs(runs: Column, utf32_text: Column) -> Column:
        def render_segment(gap: Column, run: Column) -> Column:
            gap_bytes = substring(
                utf32_text, 4 * gap.start + 1, 4 * (gap.stop - gap.start)
            )
            gap_text = decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")
            return concat_ws("", gap_text, concat(lit("["), upper(run.kind), lit("]")))

        return array_join(zip_with(gaps(runs, length(text)), runs, render_segment), "")

    # UTF-32 is fixed-width, so slicing does not require a scan from the start of the text.
    utf32_text = encode(text, "UTF-32")
    redacted = let(
        utf32_text,
        lambda encoded: let(
            map_overlapping_runs(spans, extend_span),
            lambda runs: replace_runs(runs, encoded),
        ),
    )
    return when(size(spans) == 0, text).otherwise(redacted)
