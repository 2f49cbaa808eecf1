"""Handle small files by combining them into larger read splits or compacting them into fewer files."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.reuse import store_step
from tallyhouse.quoting import identifier
from tallyhouse.session import scoped_settings
from tallyhouse.sources.catalog import describe_table
from tallyhouse.sources.filesystem import Partition
from tallyhouse.sources.formats import FORMATS
from tallyhouse.sources.listing import FolderSize, get_folder_sizes
from tallyhouse.sources.versions import VersionedTable

# Partitions with an average file size below SMALL_FILE_BYTES are compacted into files of about TARGET_FILE_BYTES.
SMALL_FILE_BYTES = 16_000_000
TARGET_FILE_BYTES = 256_000_000

# Partitions per Spark job. Limits both the query plan size and the work lost if a run is interrupted.
PARTITIONS_PER_BATCH = 64


def run_with_split_size(
    df: DataFrame, max_partition_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Run a query eagerly, packing its input files into tasks of at most ``max_partition_bytes``.

    The split size is a session setting only read at execution time, so the result is materialized and read back.
    """
    with scoped_settings(
        df.sparkSession, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
    ):
        return store_step(df)


def get_partition_sizes(
    table: VersionedTable, partitions: Iterable[Partition] | None = None
) -> dict[Partition, FolderSize]:
    """Return the data file count and size of the given partitions (default: all), even empty ones. Reads no rows."""
    folders = table.folders(partitions)
    sizes = get_folder_sizes(table.spark, folders.values())
    return {partition: sizes[folder] for partition, folder in folders.items()}


def compact(
    table: VersionedTable,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
    partitions: Iterable[Partition] | None = None,
) -> dict[Partition, FolderSize]:
    """Compact partitions made up of small files and return the ``get_partition_sizes`` result from before compaction.

    Partitions whose file count would not decrease are skipped, so the operation is idempotent. Each partition
    switches to its new files only once they are fully written, so an interruption cannot lose or duplicate rows.
    """
    if not 0 < small_file_bytes <= target_file_bytes:
        raise ValueError(
            "the small-file size must be positive and at most the target size"
        )
    sizes_before = get_partition_sizes(table, partitions)
    compaction_plan = []
    for partition, (n_files, n_bytes) in sorted(sizes_before.items(), key=str):
        n_target_files = max(1, math.ceil(n_bytes / target_file_bytes))
        if n_bytes < n_files * small_file_bytes and n_target_files < n_files:
            compaction_plan.append((partition, n_target_files))
    for start in range(0, len(compaction_plan), PARTITIONS_PER_BATCH):
        _merge_files(
            table,
            dict(compaction_plan[start : start + PARTITIONS_PER_BATCH]),
            target_file_bytes,
        )
    return sizes_before


def compact_database(
    spark: SparkSession,
    database: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, dict[Partition, FolderSize]]:
    """Run :func:`compact` on each table in a database, skipping views, bucketed tables and external text tables."""
    sizes_before = {}
    for entry in spark.catalog.listTables(identifier(database)):
        table_name = f"{database}.{entry.name}"
        if entry.tableType in ("MANAGED", "EXTERNAL"):
            table_info = describe_table(spark, table_name)
            if table_info.file_format in FORMATS and not table_info.buckets:
                sizes_before[entry.name] = compact(
                    VersionedTable(spark, table_name),
                    small_file_bytes,
                    target_file_bytes,
                )
    return sizes_before


def _merge_files(
    table: VersionedTable, file_counts: Mapping[Partition, int], target_file_bytes: int
) -> None:
    """Coalesce each partition to its target file count, with one task per output file and no shuffle."""
    settings = {
        # Small splits balanced by bytes rather than by file count coalesce into evenly sized output files.
        "spark.sql.files.maxPartitionBytes": math.ceil(target_file_bytes / 8),
        "spark.sql.files.openCostInBytes": math.ceil(target_file_bytes / 1000),
        # Otherwise a union of single-file partitions would be written by one task.
        "spark.sql.unionOutputPartitioning": "false",
    }
    with scoped_settings(table.spark, settings):
        table_df = table.read()
        partition_dfs = (
            table_df.filter(table.selects(partition)).coalesce(count)
            for partition, count in file_counts.items()
        )
        table.replace_partitions(
            file_counts.keys(), reduce(DataFrame.union, partition_dfs), rebalance=False
        )
