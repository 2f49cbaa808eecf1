"""Maintenance routines for warehouse tables, identified by catalog name. Each is also available from the CLI.

All routines are safe to rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.days import ALL_DAYS, DayRange, to_day_key
from tallyhouse.jobs import streams
from tallyhouse.jobs.deliveries import DAILY_ORDERS_SCHEMA, ORDER_FILE_LAYOUT
from tallyhouse.jobs.upkeep import city_days, get_latest_corrections
from tallyhouse.operators.compaction import (
    SMALL_FILE_BYTES,
    TARGET_FILE_BYTES,
    compact,
    compact_database,
)
from tallyhouse.operators.rewrites import backfill, upsert_rows, move_misplaced_rows
from tallyhouse.quoting import identifier
from tallyhouse.sources.catalog import create_table
from tallyhouse.sources.filesystem import Partition, list_partition_folders
from tallyhouse.sources.listing import FolderSize
from tallyhouse.sources.loads import (
    QUARANTINE_SCHEMA,
    load_daily_partitions,
    load_daily_partitions_with_quarantine,
)
from tallyhouse.sources.versions import DayPartitionedTable, VersionedTable

STREAMS = {
    "order_files": streams.follow_order_files,
    "entries": streams.follow_entries,
    "payment_counts": streams.follow_payment_counts,
    "organic_entries": streams.follow_organic_entries,
    "hourly_entries": streams.follow_hourly_entries,
    "high_revenue": streams.follow_high_revenue,
}


def load_delivery(
    spark: SparkSession, delivery: str, table: str, quarantine: str | None = None
) -> None:
    """Overwrite the order table's daily partitions found in a delivery, optionally quarantining invalid lines."""
    if not list_partition_folders(spark, delivery, "dt"):
        raise ValueError(f"{delivery} holds no dt= folder")
    create_table(spark, table, DAILY_ORDERS_SCHEMA, partition_by=["dt"])
    if quarantine:
        create_table(
            spark, quarantine, f"{QUARANTINE_SCHEMA}, dt STRING", partition_by=["dt"]
        )
        load_daily_partitions_with_quarantine(
            spark, delivery, table, quarantine, ORDER_FILE_LAYOUT
        )
    else:
        load_daily_partitions(spark, delivery, table, ORDER_FILE_LAYOUT)


def merge_corrections(spark: SparkSession, lines_table: str, table: str) -> list[str]:
    """Upsert the latest corrections from ``lines_table`` into an order table and return the rewritten days."""
    return sorted(
        upsert_rows(
            DayPartitionedTable(spark, table),
            get_latest_corrections(spark.table(lines_table)),
            ["id"],
        )
    )


def refile_table(
    spark: SparkSession, table: str, time_column: str = "sub_time"
) -> list[str]:
    """Move each row to the daily partition that matches its ``time_column`` and return the rewritten days."""
    return sorted(
        move_misplaced_rows(
            DayPartitionedTable(spark, table), to_day_key(col(identifier(time_column)))
        )
    )


def backfill_summary(
    spark: SparkSession, orders_table: str, table: str, begin: str, end: str
) -> list[str]:
    """Backfill the days missing from the daily city summary within a date range and return them."""
    orders_df = spark.table(orders_table)
    create_table(spark, table, city_days(orders_df).schema, partition_by=["dt"])
    return sorted(
        backfill(
            DayPartitionedTable(spark, table),
            orders_df,
            city_days,
            DayRange(begin, end),
        )
    )


def compact_table(
    spark: SparkSession,
    table: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
    begin: str = ALL_DAYS.begin,
    end: str = ALL_DAYS.end,
) -> list[str]:
    """Compact a table's small files, optionally within a ``dt`` range, and return pre-compaction file statistics."""
    target = VersionedTable(spark, table)
    day_range = DayRange(begin, end)
    partitions = target.partitions()
    if day_range != ALL_DAYS:
        dt_index = target.info.partition_by.index("dt")
        partitions = {
            partition
            for partition in partitions
            if begin <= (partition[dt_index] or "") <= end
        }
    return _listed(
        table, compact(target, small_file_bytes, target_file_bytes, partitions)
    )


def sweep_database(
    spark: SparkSession,
    database: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact the small files of every table in a database and return pre-compaction file statistics."""
    sizes_by_table = compact_database(
        spark, database, small_file_bytes, target_file_bytes
    )
    return [
        line
        for table, sizes in sizes_by_table.items()
        for line in _listed(table, sizes)
    ]


def _listed(table: str, sizes: Mapping[Partition, FolderSize]) -> list[str]:
    names = ("/".join(map(str, (table, *partition))) for partition in sizes)
    return sorted(
        f"{name}: {size.n_files} files, {size.n_bytes} bytes"
        for name, size in zip(names, sizes.values())
    )


def follow_inbox(
    spark: SparkSession,
    stream: str,
    inbox: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
    cities_table: str = "cities",
) -> None:
    """Stream new files from an inbox folder into a table, either once or at a trigger interval such as "1 minute"."""
    if stream not in STREAMS:
        raise ValueError(
            f"unknown stream {stream!r}; choose one of {', '.join(STREAMS)}"
        )
    lookups = {"cities": spark.table(cities_table)} if stream == "high_revenue" else {}
    STREAMS[stream](
        spark, inbox, table, checkpoint, every=every, **lookups
    ).awaitTermination()
