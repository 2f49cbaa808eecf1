"""Grouped aggregates.

Spark partially aggregates each task's rows before the shuffle, so a hot key sends one row per task and
needs no salting. For ``count(DISTINCT x)`` it first groups by the key and ``x``, which distributes a hot
key across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.quoting import identifier, quote_identifiers


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Return one row per key, including null, with a column per named SQL aggregate. With no keys, return one row."""
    return rows.groupBy(*map(identifier, keys)).agg(
        *(expr(f"{sql} AS {identifier(name)}") for name, sql in measures.items())
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``newest_by`` for each key. Unlike a window function, this pre-aggregates."""
    value_columns = quote_identifiers(
        column for column in rows.columns if column not in keys
    )
    latest = aggregate_by_keys(
        rows,
        keys,
        _latest=f"max_by(struct({value_columns}), struct({quote_identifiers(newest_by)}))",
    )
    return latest.select(*map(identifier, keys), "_latest.*")


def compute_integer_moments(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute ``n_values``, ``mean``, ``population_variance`` and ``sample_variance`` of an integer column.

    The sums are exact, so unlike with ``var_pop``, even the last digits are independent of the input's
    partitioning. Deviations are measured from the rounded mean to avoid catastrophic cancellation.
    """
    value = f"CAST({identifier(column)} AS DECIMAL(19,0))"
    counts = aggregate_by_keys(rows, [*keys, column], _n=f"count({identifier(column)})")
    sums = aggregate_by_keys(
        counts,
        keys,
        _n="sum(_n)",
        _sum=f"sum(_n * {value})",
        _squares=f"sum(_n * {value} * {value})",
    )
    rounded_mean = "CAST(round(_sum / nullif(_n, 0)) AS BIGINT)"
    residual = f"(_sum - CAST(_n AS DECIMAL(19,0)) * {rounded_mean})"
    sum_squared_deviations = f"(CAST(_squares - {rounded_mean} * (_sum + {residual}) AS DOUBLE) - pow({residual}, 2) / nullif(_n, 0))"
    return sums.selectExpr(
        *map(identifier, keys),
        "coalesce(_n, 0) AS n_values",
        "CAST(_sum AS DOUBLE) / nullif(_n, 0) AS mean",
        f"{sum_squared_deviations} / nullif(_n, 0) AS population_variance",
        f"{sum_squared_deviations} / nullif(_n - 1, 0) AS sample_variance",
    )


def sorted_set(column: str) -> str:
    """Return a SQL aggregate that collects distinct non-null values into an ascending array, empty if there are none."""
    return f"sort_array(collect_set({identifier(column)}))"


def approx_distinct_count(column: str, log2_registers: int = 14) -> str:
    """Return a SQL aggregate that estimates the number of distinct non-null values with HyperLogLog.

    The default uses at most 16 KB per group and has a standard error of 0.8%. Small counts are exact.
    """
    return (
        f"hll_sketch_estimate(hll_sketch_agg({identifier(column)}, {log2_registers:d}))"
    )
