"""Load delimited text files into typed tables. Executors read the source files, which are left in place."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.quoting import identifier
from tallyhouse.sources.delimited import (
    STATUS_LOADED,
    LINE_COLUMN,
    STATUS_COLUMN,
    TextLayout,
    read_delimited,
)
from tallyhouse.sources.filesystem import list_partition_folders, qualify_path, upload
from tallyhouse.sources.tables import write_table
from tallyhouse.sources.versions import DayPartitionedTable
from tallyhouse.sources.workspace import new_folder_uri

QUARANTINE_SCHEMA = f"{LINE_COLUMN} STRING, {STATUS_COLUMN} STRING"


def load_files(
    spark: SparkSession,
    path: str,
    table: str,
    layout: TextLayout,
    *,
    overwrite: bool = False,
    partition: Mapping[str, object] | None = None,
    local: bool = False,
) -> None:
    """Append the files at a relative path, an absolute path or a URI to a table or one of its partitions.

    With ``overwrite``, the existing contents are replaced. With ``local``, the path is on the local file
    system, and the files are first staged in a shared folder that executors can read.
    """
    source_uri = stage_local_files(spark, path) if local else qualify_path(spark, path)
    write_table(
        read_delimited(spark, source_uri, layout),
        table,
        "overwrite" if overwrite else "append",
        partition,
    )


def stage_local_files(spark: SparkSession, local_path: str) -> str:
    """Copy a local file or folder to a new shared staging folder and return its URI."""
    staging_folder = new_folder_uri(spark, "upload")
    upload(spark, Path(local_path), staging_folder)
    return staging_folder


def load_daily_partitions(
    spark: SparkSession,
    root: str,
    table: str,
    layout: TextLayout,
    folders: Mapping[str, str] | None = None,
) -> None:
    """Overwrite each daily partition that has a source folder, all in one Spark job.

    Source folders are named ``<day column>=<day>``, and an empty folder truncates its partition. By default
    they are discovered directly under ``root``; pass ``folders``, keyed by day, to load more deeply nested ones.
    """
    target = DayPartitionedTable(spark, table)
    if folders is None:
        folders = list_partition_folders(spark, root, target.day_column)
    if folders:
        lines_df = _read_daily_lines(spark, root, folders, target.day_column)
        target.replace(
            folders.keys(),
            layout.decode(lines_df, keep=[target.day_column]),
            rebalance=False,
        )


def load_daily_partitions_with_quarantine(
    spark: SparkSession,
    root: str,
    table: str,
    quarantine_table: str,
    layout: TextLayout,
) -> None:
    """Load like ``load_daily_partitions``, but route lines that fail validation to a quarantine table.

    The quarantine table has the ``QUARANTINE_SCHEMA`` columns plus the day column. Its matching partitions
    are overwritten too, so reloading corrected files clears the previously rejected records.
    """
    target = DayPartitionedTable(spark, table)
    quarantine = DayPartitionedTable(spark, quarantine_table)
    folders = list_partition_folders(spark, root, target.day_column)
    if folders:
        validated_df = layout.check(
            _read_daily_lines(spark, root, folders, target.day_column)
        )
        quarantine.replace(
            folders.keys(), validated_df.filter(f"{STATUS_COLUMN} <> '{STATUS_LOADED}'")
        )
        target.replace(
            folders.keys(),
            validated_df.filter(f"{STATUS_COLUMN} = '{STATUS_LOADED}'"),
            rebalance=False,
        )


def _read_daily_lines(
    spark: SparkSession, root: str, folders: Mapping[str, str], day_column: str
) -> DataFrame:
    reader = spark.read.schema(f"{LINE_COLUMN} STRING, {identifier(day_column)} STRING")
    return reader.option("basePath", qualify_path(spark, root)).text(
        list(folders.values())
    )
