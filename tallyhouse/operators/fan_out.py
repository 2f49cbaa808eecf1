"""Write multiple outputs from a single scan of a source. Outputs are written separately, in order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.plans.reuse import cached
from tallyhouse.quoting import identifier
from tallyhouse.sources.tables import store_table


@dataclass(frozen=True)
class Branch:
    """A query on the shared source, and the sink that receives its result."""

    query: Callable[[DataFrame], DataFrame]
    sink: Callable[[DataFrame], object]


def fan_out(source_df: DataFrame, branches: Iterable[Branch]) -> None:
    """Cache the source once and run every branch against it.

    Filter, project and pre-aggregate the source first, as far as all branches allow.
    """
    with cached(source_df) as cached_df:
        for branch in branches:
            branch.sink(branch.query(cached_df))


def store_distinct_values(source_df: DataFrame, tables: Mapping[str, str]) -> None:
    """Overwrite each table in the ``{column: table}`` mapping with the distinct values of its column.

    Nulls are included. Grouping sets cover all columns in one scan and one pre-aggregated shuffle.
    """
    columns = [identifier(column) for column in tables]
    grouping_flags = [
        expr(f"grouping({column}) = 0 AS _is{index}")
        for index, column in enumerate(columns)
    ]
    distinct_df = source_df.groupingSets(
        [[column] for column in columns], *columns
    ).agg(*grouping_flags)

    def build_branch(index: int, table: str) -> Branch:
        return Branch(
            lambda df: df.filter(f"_is{index}")
            .select(columns[index])
            .hint("rebalance"),
            lambda df: store_table(df, table),
        )

    fan_out(
        distinct_df,
        [build_branch(index, table) for index, table in enumerate(tables.values())],
    )
