"""Estimate a table's key distribution from a bounded sample.

Operators use the sample only for load balancing. Their results never depend on which rows were sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallyhouse.plans.sizing import get_core_count

ROWS_PER_RANGE = 1_000_000
RANGES_PER_CORE = 4
MAX_RANGES = 16_000
SAMPLES_PER_RANGE = 20


def sample_range_boundaries(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return sorted boundary rows that split the given ordering into task-sized ranges.

    There are at most about ``MAX_RANGES`` boundaries regardless of input size, so they are safe to
    collect. A key that appears in several boundaries is skewed: it has too many rows for one task.
    """
    n_rows = df.count()
    n_ranges = min(
        MAX_RANGES,
        max(
            RANGES_PER_CORE * get_core_count(df.sparkSession), n_rows // ROWS_PER_RANGE
        ),
    )
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / max(n_rows, 1))
    return (
        df.sample(fraction, seed=0)
        .repartition(1)
        .sortWithinPartitions(*order_by)
        .filter(f"(monotonically_increasing_id() + 1) % {SAMPLES_PER_RANGE} = 0")
    )
