"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``stop``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def span(start: Column, stop: Column) -> Column:
    """Build a span struct with integer ``start`` and ``stop`` fields."""
    return struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def shift_spans(spans: Column, offset: Column) -> Column:
    """Shift each span right by ``offset``."""
    return transform(spans, lambda s: span(s.start + offset, s.stop + offset))


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive Hillis-Steele scan of an array with an associative ``merge``, such as sum or maximum."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                merge(acc[i - stride], value)
            ),
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(size(items) + 0.5).cast("int"))
        return aggregate(
            transform(levels, lambda level: F.pow(2.0, level).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def map_overlapping_runs(
    sorted_spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(first_span, run_stop)`` to each run of overlapping or adjacent spans, given sorted by start."""

    def map_runs(max_stops: Column) -> Column:
        indices = transform(sorted_spans, lambda _, i: i)
        first_indices = F.filter(
            indices,
            lambda i: coalesce(
                sorted_spans[i].start > get(max_stops, i - 1), lit(True)
            ),
        )
        last_indices = F.filter(
            indices,
            lambda i: coalesce(
                get(sorted_spans, i + 1).start > max_stops[i], lit(True)
            ),
        )
        return zip_with(
            first_indices,
            last_indices,
            lambda first, last: func(sorted_spans[first], max_stops[last]),
        )

    return let(prefix_scan(sorted_spans.stop, greatest), map_runs)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    return let(
        sort_array(spans),
        lambda sorted_spans: map_overlapping_runs(
            sorted_spans, lambda first, stop: span(first.start, stop)
        ),
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the n + 1 gaps before, between and after n sorted, disjoint spans. Gaps may be empty."""
    return zip_with(
        concat(array(lit(0)), spans.stop), concat(spans.start, array(length)), span
    )
