"""Ranking functions and running totals over window partitions of any size, including the whole table.

Spark runs each window partition in one task. This module splits a large partition into range slices,
evaluates the window on them in parallel, and offsets each row by the totals of the preceding slices. The
rows are shuffled once, as for a native window; the totals have one row per slice and are broadcast.

    with_windows(orders, order_by=[desc("sub_time"), "id"], row_num=row_number(), quartile=ntile(4))

``row_number``, ``ntile``, ``running_sum_by_row`` and ``remaining_sum`` give tied rows different values, so
their ordering should end in a tie-breaker. The other functions give tied rows the same value, and distribute
even heavily skewed sort keys across tasks. The input is read more than once: materialize it first if it is
expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.joins import row_salt
from tallyhouse.operators.ordering import SortOrder, SortKey, to_sort_keys
from tallyhouse.operators.slicing import (
    SLICED_PARTITION_COLUMN,
    IN_TIED_SLICE,
    SLICE_COLUMN,
    slice_large_partitions,
)
from tallyhouse.plans.sampling import RANGES_PER_CORE
from tallyhouse.plans.sizing import choose_task_count
from tallyhouse.quoting import identifier, quote_identifiers

WindowFunction = Callable[["_WholeWindow"], str]


def with_windows(
    rows: DataFrame,
    *,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
    **functions: WindowFunction,
) -> DataFrame:
    """Add one column per named window function. Null partition keys form a partition like any other value."""
    sort_keys = to_sort_keys(order_by)
    if not sort_keys:
        raise ValueError("a window needs an order")
    sliced_df = slice_large_partitions(rows, partition_by, sort_keys)
    if sliced_df is None:
        window = _WholeWindow(rows, partition_by, sort_keys)
    else:
        window = _SlicedWindow(
            sliced_df,
            partition_by,
            sort_keys,
            row_salt(rows, RANGES_PER_CORE * choose_task_count(rows)),
        )
    window_exprs = [
        f"{function(window)} AS {identifier(name)}"
        for name, function in functions.items()
    ]
    return window.evaluate().selectExpr(*map(identifier, rows.columns), *window_exprs)


def row_number() -> WindowFunction:
    """Return the sequential row number within the partition, starting at 1."""
    return lambda window: window.row_number()


def rank() -> WindowFunction:
    """Return the rank within the partition, starting at 1, with gaps after ties."""
    return lambda window: window.rank()


def dense_rank() -> WindowFunction:
    """Return the rank within the partition, starting at 1, without gaps after ties."""
    return lambda window: window.dense_rank()


def percent_rank() -> WindowFunction:
    """Return the relative rank from 0 to 1, or 0 in a single-row partition."""
    return (
        lambda window: f"({window.rank()} - 1) / greatest({window.total('1')} - 1, 1)"
    )


def cume_dist() -> WindowFunction:
    """Return the fraction of the partition's rows that precede or tie with the current row."""
    return lambda window: f"{window.through_ties('1')} / {window.total('1')}"


def ntile(n_tiles: int) -> WindowFunction:
    """Return the row's tile number, from 1 to ``n_tiles``. Remainder rows go to the first tiles."""
    if n_tiles < 1:
        raise ValueError("there must be at least one tile")

    def build_sql(window: _WholeWindow) -> str:
        row_index = f"({window.row_number()} - 1)"
        n_rows = window.total("1")
        tile_size = f"({n_rows} DIV {n_tiles})"
        remainder = f"({n_rows} % {n_tiles})"
        return f"""CAST(1 + IF({row_index} < {remainder} * ({tile_size} + 1),
            {row_index} DIV ({tile_size} + 1), ({row_index} - {remainder}) DIV greatest({tile_size}, 1)) AS INT)"""

    return build_sql


def running_sum(column: str) -> WindowFunction:
    """Return the cumulative sum through the current row and its ties; null until the first non-null value."""
    return lambda window: window.as_sum_of(
        column, window.through_ties(identifier(column))
    )


def running_sum_by_group(column: str, n_keys: int) -> WindowFunction:
    """Return the cumulative sum through all rows that tie with the current row on the first ``n_keys`` sort keys.

    A single task accumulates each partition's group totals, so these keys should have low cardinality (e.g. dates).
    """
    return lambda window: window.as_sum_of(
        column, window.through_group(identifier(column), n_keys)
    )


def running_sum_by_row(column: str) -> WindowFunction:
    """Return the cumulative sum through the current row, using a ``ROWS`` frame."""
    return lambda window: window.as_sum_of(
        column, window.through_row(identifier(column))
    )


def remaining_sum(column: str) -> WindowFunction:
    """Return the sum from the current row to the end of the partition.

    Computed as the partition total minus the preceding rows, because Spark's native frame takes quadratic time.
    """
    value = identifier(column)
    non_null_flag = f"CAST({value} IS NOT NULL AS INT)"

    def build_sql(window: _WholeWindow) -> str:
        def suffix_sum(expr: str) -> str:
            return f"{window.total(expr)} - coalesce({window.through_row(expr)}, 0) + coalesce({expr}, 0)"

        return window.as_sum_of(
            column, f"IF({suffix_sum(non_null_flag)} > 0, {suffix_sum(value)}, NULL)"
        )

    return build_sql


def partition_sum(column: str) -> WindowFunction:
    """Return the sum over the entire partition."""
    return lambda window: window.as_sum_of(column, window.total(identifier(column)))


class _WholeWindow:
    """Builds the base expressions for window functions when each partition fits in one task.

    Each expression is returned as SQL that references helper columns added later by ``evaluate``.
    """

    def __init__(
        self, rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[SortKey]
    ) -> None:
        self._rows = rows
        self._partition_by = list(partition_by)
        self._order_by = order_by
        self._local_terms: dict[tuple[str, str, int | None], str] = {}
        self._separates_ties = False

    def row_number(self) -> str:
        self._separates_ties = True
        return f"CAST({self._local('row_number()')} AS BIGINT)"

    def rank(self) -> str:
        return f"CAST({self._local('rank()')} AS BIGINT)"

    def dense_rank(self) -> str:
        return f"CAST({self._local('dense_rank()')} AS BIGINT)"

    def through_row(self, value: str) -> str:
        self._separates_ties = True
        return self._local(f"sum({value})", "ROWS UNBOUNDED PRECEDING")

    def through_ties(self, value: str) -> str:
        return self._local(f"sum({value})", "RANGE UNBOUNDED PRECEDING")

    def through_group(self, value: str, n_keys: int) -> str:
        return self._local(f"sum({value})", "RANGE UNBOUNDED PRECEDING", n_keys)

    def total(self, value: str) -> str:
        return self._local(
            f"sum({value})", "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )

    def as_sum_of(self, column: str, sql: str) -> str:
        """Cast ``sql`` to the result type of ``sum(column)``, regardless of how it was computed."""
        sum_type = (
            self._rows.selectExpr(f"sum({identifier(column)})").schema[0].dataType
        )
        return f"CAST({sql} AS {sum_type.simpleString()})"

    def evaluate(self) -> DataFrame:
        return self._with_local_terms(self._rows, self._partition_by)

    def _local(self, function: str, frame: str = "", n_keys: int | None = None) -> str:
        return self._local_terms.setdefault(
            (function, frame, n_keys), f"_local{len(self._local_terms)}"
        )

    def _order(self, n_keys: int | None) -> str:
        return f"ORDER BY {', '.join(key.sql for key in self._order_by[:n_keys])}"

    def _with_local_terms(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        window_exprs = (
            f"{function} OVER (PARTITION BY {quote_identifiers(keys) or 0} {self._order(n_keys)} {frame}) AS {name}"
            for (function, frame, n_keys), name in self._local_terms.items()
        )
        return rows.selectExpr("*", *window_exprs)


class _SlicedWindow(_WholeWindow):
    """Builds the same expressions for sliced partitions: the slice-local value plus the preceding slices' totals."""

    def __init__(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[SortKey],
        salt: str,
    ) -> None:
        super().__init__(rows, partition_by, order_by)
        self._salt = salt
        self._slice_totals: dict[str, str] = {}
        self._group_ends: dict[tuple[str, int], str] = {}

    def row_number(self) -> str:
        return self._after_earlier_slices("sum(1)", super().row_number())

    def rank(self) -> str:
        return self._after_earlier_slices("sum(1)", super().rank())

    def dense_rank(self) -> str:
        sort_key_struct = (
            f"struct({quote_identifiers(key.name for key in self._order_by)})"
        )
        distinct_count = (
            f"count(DISTINCT IF({SLICE_COLUMN} IS NULL, NULL, {sort_key_struct}))"
        )
        return self._after_earlier_slices(distinct_count, super().dense_rank())

    def through_row(self, value: str) -> str:
        return self._after_earlier_slices(f"sum({value})", super().through_row(value))

    def through_ties(self, value: str) -> str:
        local_sum = f"IF({IN_TIED_SLICE}, {self._per_slice(f'sum({value})')}, {super().through_ties(value)})"
        return self._after_earlier_slices(f"sum({value})", local_sum)

    def through_group(self, value: str, n_keys: int) -> str:
        # Only a slice's last group can continue in later slices.
        is_last_group = f"{SLICE_COLUMN} IS NOT NULL AND {super().through_group('1', n_keys)} = {super().total('1')}"
        group_end_sum = self._group_ends.setdefault(
            (value, n_keys), f"_group_end{len(self._group_ends)}"
        )
        cumulative_sum = self._after_earlier_slices(
            f"sum({value})", super().through_group(value, n_keys)
        )
        return f"IF({is_last_group}, {group_end_sum}, {cumulative_sum})"

    def total(self, value: str) -> str:
        return f"IF({SLICE_COLUMN} IS NULL, {super().total(value)}, {self._per_slice(f'sum({value})')}_all)"

    def evaluate(self) -> DataFrame:
        # Unless ties must be broken, a slice of tied rows needs only the slice totals and can be salted across tasks.
        salt = "0" if self._separates_ties else f"IF({IN_TIED_SLICE}, {self._salt}, 0)"
        salted_df = self._rows.selectExpr("*", f"{salt} AS _salt")
        windowed_df = self._with_local_terms(
            salted_df, [SLICE_COLUMN, *self._partition_by, "_salt"]
        )
        for (value, n_keys), name in self._group_ends.items():
            windowed_df = windowed_df.join(
                broadcast(self._through_last_groups(value, n_keys, name)),
                SLICE_COLUMN,
                "left",
            )
        return windowed_df.join(broadcast(self._totals()), SLICE_COLUMN, "left")

    def _per_slice(self, aggregate: str) -> str:
        return self._slice_totals.setdefault(
            aggregate, f"_total{len(self._slice_totals)}"
        )

    def _after_earlier_slices(self, aggregate: str, local_expr: str) -> str:
        offset = f"{self._per_slice(aggregate)}_earlier"
        return f"coalesce({offset} + {local_expr}, {offset}, {local_expr})"

    def _through_last_groups(self, value: str, n_keys: int, name: str) -> DataFrame:
        """Return one row per slice with the cumulative sum through its last group, which may span later slices."""
        keys = [
            SLICED_PARTITION_COLUMN,
            SLICE_COLUMN,
            *(key.name for key in self._order_by[:n_keys]),
        ]
        masked_keys = {
            key: F.expr(f"IF({SLICE_COLUMN} IS NULL, NULL, {identifier(key)})")
            for key in keys[2:]
        }
        partial_sums_df = aggregate_by_keys(
            self._rows.withColumns(masked_keys), keys, _part=f"sum({value})"
        )
        over_clause = (
            f"OVER (PARTITION BY {SLICED_PARTITION_COLUMN} {self._order(n_keys)})"
        )
        groups_df = partial_sums_df.selectExpr(
            SLICE_COLUMN,
            f"sum(_part) {over_clause} AS _through",
            f"rank() {over_clause} AS _place",
        )
        return aggregate_by_keys(
            groups_df, [SLICE_COLUMN], **{name: "max_by(_through, _place)"}
        )

    def _totals(self) -> DataFrame:
        """Return one row of totals per slice. The slice count is bounded by ``MAX_RANGES``, not by the data size."""
        aggregates = {name: aggregate for aggregate, name in self._slice_totals.items()}
        totals_df = aggregate_by_keys(
            self._rows,
            [SLICE_COLUMN],
            _owner=f"max({SLICED_PARTITION_COLUMN})",
            **aggregates,
        )
        preceding_frame = (
            f"ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return totals_df.selectExpr(
            "*",
            *(
                f"sum({name}) OVER (PARTITION BY _owner {preceding_frame}) AS {name}_earlier"
                for name in aggregates
            ),
            *(
                f"sum({name}) OVER (PARTITION BY _owner) AS {name}_all"
                for name in aggregates
            ),
        )
