"""Find files superseded by table rewrites. This module never modifies or deletes anything.

The listed files are safe to delete once no writer is running and all readers that started earlier have finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nullif,
    replace,
    substring_index,
    url_decode,
)

from tallyhouse.sources.commits import VERSIONS_DIR, get_committed_folders
from tallyhouse.sources.filesystem import (
    NULL_PARTITION,
    exists,
    list_folder_files,
    list_leaf_partitions,
    list_subfolders,
)
from tallyhouse.sources.listing import list_files
from tallyhouse.sources.versions import VersionedTable


def superseded_paths(spark: SparkSession, table: str) -> list[str]:
    """Return the unreferenced files and folders under a table's root: old versions and failed writes.

    A partition's last committed folder is never included, even if the catalog no longer references it.
    """
    target = VersionedTable(spark, table)
    root = target.root
    partition_by = target.info.partition_by
    if not exists(spark, f"{root}/{VERSIONS_DIR}"):
        return []
    active_folders = {
        *target.folders().values(),
        *get_committed_folders(spark, root, partition_by).values(),
    }
    if partition_by:
        superseded = (
            set(list_leaf_partitions(spark, root, partition_by).values())
            - active_folders
        )
    else:
        superseded = (
            set() if root in active_folders else set(list_folder_files(spark, root))
        )
    for version_path in list_subfolders(spark, f"{root}/{VERSIONS_DIR}"):
        folders = set(list_leaf_partitions(spark, version_path, partition_by).values())
        superseded |= (
            folders - active_folders if folders & active_folders else {version_path}
        )
    return sorted(superseded)


def list_superseded_files(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per data file in :func:`superseded_paths`.

    The columns are the partition values as strings, ``path``, ``n_bytes`` and ``n_rows``.
    """
    target = VersionedTable(spark, table)
    paths = superseded_paths(spark, table)
    schema = target.read().drop(*target.info.partition_by).schema
    superseded_df = spark.read.load(
        paths,
        target.info.file_format,
        schema,
        recursiveFileLookup=True,
        **target.info.options,
    )
    row_counts_df = (
        superseded_df.groupBy("_metadata.file_path")
        .count()
        .select(_unescape(col("file_path")).alias("path"), "count")
    )
    partition_values = (
        _partition_value(column).alias(column) for column in target.info.partition_by
    )
    files_df = list_files(spark, paths).join(row_counts_df, "path", "left")
    return files_df.select(
        *partition_values,
        "path",
        col("length").alias("n_bytes"),
        expr("coalesce(count, 0) AS n_rows"),
    )


def _partition_value(column: str) -> Column:
    escaped_value = substring_index(substring_index("path", f"/{column}=", -1), "/", 1)
    return nullif(_unescape(escaped_value), lit(NULL_PARTITION))


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
