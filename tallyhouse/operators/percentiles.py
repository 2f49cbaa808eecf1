"""Exact and approximate percentiles per group, without holding a large group's values in memory.

Results contain the keys, ``n_values`` (the group's non-null count) and ``percentiles``, an array of
doubles in the order of ``fractions``. An exact percentile is the value at 0-based index
``(n - 1) * fraction`` in ascending order, linearly interpolated between adjacent values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.windows import partition_sum, running_sum, with_windows
from tallyhouse.plans.reuse import store_step
from tallyhouse.quoting import identifier

DEFAULT_ACCURACY = 10_000


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], column: str, fractions: Sequence[float]
) -> DataFrame:
    """Compute exact percentiles from the cumulative counts of each group's distinct values."""
    cumulative_df = with_windows(
        _value_counts(rows, keys, column),
        partition_by=keys,
        order_by=["_value"],
        _through=running_sum("_count"),
        _size=partition_sum("_count"),
    )

    def build_percentile_sql(fraction: str) -> str:
        index = f"(_size - 1) * CAST({fraction} AS DECIMAL(16, 15))"
        lower = f"CAST(min(IF(_through > floor({index}), _value, NULL)) AS DOUBLE)"
        upper = f"CAST(min(IF(_through > ceil({index}), _value, NULL)) AS DOUBLE)"
        return f"{lower} + ({upper} - {lower}) * max({index} % 1)"

    return cumulative_df.groupBy(*map(identifier, keys)).agg(
        expr("coalesce(sum(_count), 0) AS n_values"),
        expr(
            f"array({', '.join(map(build_percentile_sql, _double_literals(fractions)))}) AS percentiles"
        ),
    )


def approx_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Compute approximate percentiles in one pass, as observed values with relative rank error up to ``1 / accuracy``."""
    value_column = identifier(column)
    fractions_sql = ", ".join(_double_literals(fractions))
    return rows.groupBy(*map(identifier, keys)).agg(
        expr(f"count({value_column}) AS n_values"),
        expr(
            f"percentile_approx(CAST({value_column} AS DOUBLE), array({fractions_sql}), {accuracy:d}) AS percentiles"
        ),
    )


def bounded_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Sequence[float],
    bins: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Compute exact percentiles for groups with fewer than ``bins`` distinct values, and approximate the rest.

    In both cases memory per group is proportional to ``bins``, and no global sort is needed.
    """
    if not keys:
        return bounded_percentiles(
            rows.selectExpr("*", "0 AS _all"), ["_all"], column, fractions, bins
        ).drop("_all")
    key_columns = [identifier(key) for key in keys]
    counts_df = _value_counts(rows, keys, column)
    cardinality_df = counts_df.groupBy(*key_columns).agg(
        expr("count(_value) AS _distinct")
    )
    high_cardinality_df = store_step(cardinality_df.filter(f"_distinct >= {bins:d}"))
    exact_df = aggregate_by_keys(
        skew_join(counts_df, high_cardinality_df, keys, "anti", nulls_match=True),
        keys,
        n_values="sum(_count)",
        percentiles=f"percentile(_value, array({', '.join(_double_literals(fractions))}), _count)",
    )
    # If there are no high-cardinality groups, adaptive execution prunes this branch and its second scan.
    approx_input_df = skew_join(
        rows, high_cardinality_df, keys, "semi", nulls_match=True
    )
    return exact_df.union(
        approx_percentiles(approx_input_df, keys, column, fractions, accuracy=bins)
    )


def explode_percentiles(
    percentiles_df: DataFrame, percents: Sequence[int], value_column: str
) -> DataFrame:
    """Explode ``percentiles`` into rows with an integer ``pct`` and the value in ``value_column``."""
    stack_args = ", ".join(
        f"{percent:d}, percentiles[{index}]" for index, percent in enumerate(percents)
    )
    exploded_df = percentiles_df.selectExpr(
        "*",
        f"stack({len(percents)}, {stack_args}) AS (pct, {identifier(value_column)})",
    )
    return exploded_df.drop("percentiles")


def _value_counts(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    value_column = identifier(column)
    return store_step(
        rows.groupBy(*map(identifier, keys), expr(f"{value_column} AS _value")).agg(
            expr(f"count({value_column}) AS _count")
        )
    )


def _double_literals(fractions: Sequence[float]) -> list[str]:
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("give at least one fraction, each from 0 to 1")
    return [f"{float(fraction)!r}D" for fraction in fractions]
