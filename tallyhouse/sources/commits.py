"""Commit log for table rewrites, stored alongside the table's data files.

A rewrite writes its files to ``<table>/_versions/<number>_<id>`` and is committed by an empty marker file of the
same name in ``<table>/_commits``. A partition's current data is in the latest committed version that contains it.
The table's state can therefore be recovered from the filesystem alone, even if its catalog entry is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import (
    Partition,
    exists,
    touch_file,
    list_entry_names,
    list_leaf_partitions,
)

VERSIONS_DIR = "_versions"
COMMITS_DIR = "_commits"


def get_table_root(location: str) -> str:
    """Return the table's root folder, given either the root or one of its version paths."""
    return location.partition(f"/{VERSIONS_DIR}/")[0]


def new_version_path(spark: SparkSession, root: str) -> str:
    """Return a unique path for the table's next version."""
    next_version = 1 + max(
        (int(name.partition("_")[0]) for name in _list_committed_versions(spark, root)),
        default=0,
    )
    return f"{root}/{VERSIONS_DIR}/{next_version:010d}_{uuid.uuid4().hex}"


def commit_version(spark: SparkSession, version_path: str) -> None:
    """Write the commit marker for a completed version. This is idempotent."""
    touch_file(
        spark,
        f"{get_table_root(version_path)}/{COMMITS_DIR}/{version_path.rpartition('/')[2]}",
    )


def get_committed_folders(
    spark: SparkSession, root: str, partition_by: Sequence[str]
) -> dict[Partition, str]:
    """Return the latest committed folder of each rewritten partition. An unpartitioned table uses the key ``()``."""
    folders = {}
    for name in _list_committed_versions(spark, root):
        if exists(spark, version_path := f"{root}/{VERSIONS_DIR}/{name}"):
            folders |= list_leaf_partitions(spark, version_path, partition_by)
    return folders


def _list_committed_versions(spark: SparkSession, root: str) -> list[str]:
    return (
        sorted(list_entry_names(spark, f"{root}/{COMMITS_DIR}"))
        if exists(spark, f"{root}/{COMMITS_DIR}")
        else []
    )
