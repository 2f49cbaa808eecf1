"""List data files and their sizes from file system metadata, without opening any file."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


class FolderSize(NamedTuple):
    """The number and total size of a folder's data files."""

    n_files: int
    n_bytes: int


def list_files(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of each data file in ``paths``, excluding zero-byte files."""
    if not paths:
        return spark.range(0).selectExpr("'' AS path", "id AS length")
    return spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    ).select("path", "length")


def get_folder_sizes(
    spark: SparkSession, folders: Collection[str]
) -> dict[str, FolderSize]:
    """Return the size of each folder, given as a full URI. Files with no rows are counted, even zero-byte ones."""
    files_df = list_files(spark, folders)
    n_files = Counter(
        unquote(urlsplit(uri).path).rpartition("/")[0] for uri in files_df.inputFiles()
    )
    file_sizes_df = files_df.selectExpr(
        "regexp_replace(path, '/[^/]*$', '') AS folder", "length"
    )
    n_bytes = dict(file_sizes_df.groupBy("folder").sum("length").collect())
    return {
        folder: FolderSize(n_files[_extract_uri_path(folder)], n_bytes.get(folder, 0))
        for folder in folders
    }


def _extract_uri_path(uri: str) -> str:
    after_scheme = uri.partition(":")[2]
    return (
        after_scheme[after_scheme.index("/", 2) :]
        if after_scheme.startswith("//")
        else after_scheme
    )
