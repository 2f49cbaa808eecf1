"""Copy-on-write row-level changes that rewrite only the affected day partitions.

Each function returns the days it rewrote and is safe to rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from tallyhouse.functions.days import DayRange
from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.reuse import store_step
from tallyhouse.quoting import identifier
from tallyhouse.sources.versions import DayPartitionedTable


def upsert_rows(
    table: DayPartitionedTable, updates_df: DataFrame, keys: Sequence[str]
) -> set[str]:
    """Upsert each row into its day partition, replacing all existing rows with the same key in any partition.

    ``updates_df`` must have the table's columns, one row per key and no null keys. An update identical to
    the existing data triggers no rewrite. Only the keys are read from partitions with no matching key.
    """
    target_df = table.read()
    columns = [identifier(column) for column in target_df.columns]
    updates_df = store_step(updates_df.select(*columns))
    update_keys_df = updates_df.select(*map(identifier, keys))

    target_keys_df = target_df.select(
        *map(identifier, dict.fromkeys([*keys, table.day_column]))
    )
    candidate_df = table.read(
        table.days_of(skew_join(target_keys_df, update_keys_df, keys, "semi"))
    )
    replaced_df = skew_join(candidate_df, update_keys_df, keys, "semi").selectExpr(
        "*", "-1 AS _gain"
    )
    net_changes_df = aggregate_by_keys(
        replaced_df.union(updates_df.selectExpr("*", "1 AS _gain")),
        target_df.columns,
        _gain="sum(_gain)",
    )
    affected_days = table.days_of(net_changes_df.filter("_gain <> 0"))
    if affected_days:
        unmatched_df = skew_join(
            table.read(affected_days), update_keys_df, keys, "anti"
        )
        table.replace(
            affected_days,
            unmatched_df.union(updates_df.filter(table.among(affected_days))),
        )
    return affected_days


def deduplicate_table(table: DayPartitionedTable, key: str) -> set[str]:
    """Keep one row per ``key``, assuming that rows with the same key are exact duplicates."""
    key_counts_df = aggregate_by_keys(
        table.read(), [table.day_column, key], _uses="count(1)"
    )
    affected_days = table.days_of(key_counts_df.filter("_uses > 1"))
    table.replace(affected_days, table.read(affected_days).distinct(), rebalance=False)
    return affected_days


def move_misplaced_rows(table: DayPartitionedTable, expected_day: Column) -> set[str]:
    """Move each row to the day partition given by ``expected_day``, leaving it in place if that is null.

    Only the moved rows are shuffled.
    """
    day_column = table.day_column
    is_misplaced = coalesce(expected_day != col(identifier(day_column)), lit(False))
    misplaced_df = table.read().filter(is_misplaced)
    affected_days = table.days_of(
        misplaced_df.select(
            explode(array(identifier(day_column), expected_day)).alias(day_column)
        )
    )
    affected_df = table.read(affected_days)
    moved_df = (
        affected_df.filter(is_misplaced)
        .withColumn(day_column, expected_day)
        .hint("rebalance", day_column)
    )
    table.replace(
        affected_days,
        affected_df.filter(~is_misplaced).union(moved_df),
        rebalance=False,
    )
    return affected_days


def backfill(
    table: DayPartitionedTable,
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    day_range: DayRange,
    days_per_step: int = 16,
) -> set[str]:
    """Backfill the days in ``day_range`` that exist in the source but not in the table, oldest first.

    ``transform`` converts the source rows for a batch of days into the table's rows for those days. A day is
    registered in the catalog only once its files are complete, so partially written days are reprocessed
    and completed days are skipped. An interruption loses at most one batch of ``days_per_step`` days.
    """
    if days_per_step < 1:
        raise ValueError("a step covers at least one day")
    missing_days = sorted(
        table.days_of(
            source_df.filter(
                day_range.covers(table.day_column) & ~table.among(table.days())
            )
        )
    )
    for start in range(0, len(missing_days), days_per_step):
        batch_days = missing_days[start : start + days_per_step]
        table.replace(batch_days, transform(source_df.filter(table.among(batch_days))))
    return set(missing_days)
