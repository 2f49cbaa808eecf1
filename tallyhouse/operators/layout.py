"""Control row partitioning and sort order, and report the file positions of exported rows.

A DataFrame partition is processed by one task and written as one file. A shard is a folder that any
number of tasks may write to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordering import SortOrder, sort_columns
from tallyhouse.plans.reuse import store_step
from tallyhouse.plans.sizing import MAX_TASKS, spread, choose_task_count
from tallyhouse.quoting import identifier, quote_identifiers

SHARD_COLUMN = "shard_no"


def distribute_by(
    df: DataFrame,
    keys: Sequence[str],
    sort_by: SortOrder = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Hash-partition by ``keys``, including null keys, and optionally sort within each partition.

    A hot key causes a straggler task, which streams its rows and spills its sort. If one folder per key is
    enough, ``assign_shards`` avoids this. Without ``num_partitions``, Spark chooses the partition count.
    """
    key_columns = [identifier(key) for key in keys]
    partitioned_df = (
        df.repartition(num_partitions, *key_columns)
        if num_partitions
        else df.repartition(*key_columns)
    )
    return (
        partitioned_df.sortWithinPartitions(*sort_columns(sort_by))
        if sort_by
        else partitioned_df
    )


def cluster_by(
    df: DataFrame, keys: Sequence[str], then_by: SortOrder = ()
) -> DataFrame:
    """Partition and sort by the same keys, so that each key's rows are contiguous within one partition."""
    return distribute_by(df, keys, sort_by=[*keys, *then_by])


def sort_each_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort within each partition. A large input keeps its partitioning and is not shuffled."""
    return spread(df).sortWithinPartitions(*sort_columns(order_by))


def sort_across_partitions(
    df: DataFrame, order_by: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Sort globally by range-partitioning and then sorting within each partition.

    Tied rows go to the same partition, so ``order_by`` should end in a tie-breaker.
    """
    sort_exprs = sort_columns(order_by)
    num_partitions = min(num_partitions or choose_task_count(df), MAX_TASKS)
    return df.repartitionByRange(num_partitions, *sort_exprs).sortWithinPartitions(
        *sort_exprs
    )


def assign_shards(
    df: DataFrame, keys: Sequence[str], num_shards: int, sort_by: SortOrder = ()
) -> DataFrame:
    """Add a 0-based ``SHARD_COLUMN`` by hashing ``keys``, and repartition for an export partitioned by it.

    A large shard is split across tasks. With ``sort_by``, rows are sorted across each shard's files.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sharded_df = df.selectExpr(
        "*", f"pmod(hash({quote_identifiers(keys)}), {num_shards:d}) AS {SHARD_COLUMN}"
    )
    return (
        sort_across_partitions(sharded_df, [SHARD_COLUMN, *sort_by])
        if sort_by
        else sharded_df.hint("rebalance", SHARD_COLUMN)
    )


def with_file_positions(exported_df: DataFrame) -> DataFrame:
    """Prepend ``file_no`` and a 1-based ``row_no`` to a scan of exported Parquet files."""
    part_number = (
        "substring_index(substring_index(_metadata.file_name, '-', 2), '-', -1)"
    )
    return exported_df.selectExpr(
        f"CAST({part_number} AS INT) AS file_no",
        "_metadata.row_index + 1 AS row_no",
        "*",
    )


def with_folder_row_numbers(
    exported_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based ``row_no`` that runs across the Parquet files of each ``within`` folder in file name order."""
    positions_df = with_file_positions(exported_df)
    file_keys = [*within, "file_no"]
    partition_clause = f"PARTITION BY {quote_identifiers(within)}" if within else ""
    # One row per file, so this window sees at most MAX_TASKS rows per folder.
    offsets_df = aggregate_by_keys(positions_df, file_keys, n="count(1)").selectExpr(
        *map(identifier, file_keys),
        f"sum(n) OVER ({partition_clause} ORDER BY file_no) - n AS _start",
    )
    joined_df = skew_join(positions_df, store_step(offsets_df), file_keys)
    return joined_df.selectExpr(
        "_start + row_no AS row_no", *map(identifier, exported_df.columns)
    )
