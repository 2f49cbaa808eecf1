"""Streaming sinks with exactly-once semantics across restarts and failures."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import join_on_keys
from tallyhouse.plans.reuse import cached
from tallyhouse.quoting import quote_table_name
from tallyhouse.session import scoped_settings
from tallyhouse.sources.catalog import describe_table, set_partition_locations
from tallyhouse.sources.filesystem import (
    exists,
    list_folder_files,
    touch_file,
    make_folder,
    move_into,
    partition_path,
    list_leaf_partitions,
)
from tallyhouse.sources.versions import (
    DayPartitionedTable,
    VersionedTable,
    replace_table,
)

# Late data is never dropped, so there is no watermark and state is unbounded. RocksDB keeps it off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def for_each_batch(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_id)`` for each micro-batch.

    ``write_batch`` must be idempotent, since the last batch may be replayed. With a trigger interval in ``every``,
    such as ``"1 minute"``, the query keeps running; otherwise it stops after processing all available data.
    """
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def append_to_table(
    rows: DataFrame, table: str, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Start appending a stream to a regular table, which can be rewritten or compacted while the stream is paused."""
    spark = rows.sparkSession

    def write_batch(batch_df: DataFrame, number: int) -> None:
        append_batch(VersionedTable(spark, table), batch_df, number)

    return for_each_batch(rows, write_batch, checkpoint, every=every)


def append_batch(table: VersionedTable, rows: DataFrame, number: int) -> None:
    """Idempotently append the micro-batch with batch ID ``number`` to a table.

    Files are written to a staging folder, marked as complete, and then moved into their partitions. A retry
    finds the completion marker and moves only the remaining files.
    """
    spark = table.spark
    partition_by = table.info.partition_by
    staging_folder = f"{table.root}/_batches/{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{number}"
    if not (exists(spark, staging_folder) and list_folder_files(spark, staging_folder)):
        attempt_folder = f"{staging_folder}/{uuid.uuid4().hex}"
        table.write_files(rows, attempt_folder, rebalance=False)
        touch_file(spark, f"{attempt_folder}.complete")

    staged_locations = list_leaf_partitions(
        spark,
        list_folder_files(spark, staging_folder)[0].removesuffix(".complete"),
        partition_by,
    )
    existing_locations = table.folders(staged_locations)
    new_locations = {
        p: partition_path(table.root, partition_by, p)
        for p in staged_locations.keys() - existing_locations.keys()
    }
    set_partition_locations(spark, table.name, partition_by, new_locations)
    for partition, folder in (existing_locations | new_locations).items():
        make_folder(spark, folder)
        for path in list_folder_files(spark, staged_locations[partition]):
            if not path.endswith("/_SUCCESS"):
                move_into(spark, path, folder)
    spark.catalog.refreshTable(quote_table_name(table.name))


def upsert_aggregates(
    aggregates_df: DataFrame,
    table: str,
    keys: Sequence[str],
    checkpoint: str,
    *,
    present: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into a table, one row per key.

    Each micro-batch contains the new totals of the groups it updated. ``present`` transforms them into table
    rows; any group it filters out is deleted from the table. Because these are totals rather than deltas,
    replaying a batch after a failure is idempotent. ``state_partitions`` defaults to the session's shuffle
    partition count and cannot change after the first run. See ``for_each_batch`` for ``every``.
    """
    spark = aggregates_df.sparkSession

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            upsert(spark, table, updates_df.select(*keys), present(updates_df))

    # Changelog checkpointing makes frequent batches cheap, while snapshots make frequent restarts cheap.
    settings = STATE_SETTINGS | {
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": bool(
            every
        )
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = state_partitions
    with scoped_settings(spark, settings):
        return for_each_batch(aggregates_df, write_batch, checkpoint, every=every)


def upsert(
    spark: SparkSession, table: str, changed_keys: DataFrame, rows: DataFrame
) -> None:
    """Replace the table rows that match ``changed_keys`` with ``rows``, using null-safe key comparison.

    For a table partitioned by day, the keys must include the day column and only affected partitions are rewritten.
    """

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        return join_on_keys(
            existing_df, changed_keys, changed_keys.columns, "anti", nulls_match=True
        ).unionByName(rows)

    if describe_table(spark, table).partition_by:
        target = DayPartitionedTable(spark, table)
        days = target.days_of(changed_keys)
        target.replace(days, merge_updates(target.read(days)))
    else:
        replace_table(
            merge_updates(spark.table(quote_table_name(table))).hint("rebalance"), table
        )
