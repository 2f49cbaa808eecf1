"""File system operations on any Hadoop-compatible path, using Spark's Hadoop FileSystem client."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A table's partition column values as strings, and the placeholder for null in partition folder names.
Partition = tuple[str | None, ...]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The characters that Spark escapes in partition folder names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for a relative path, an absolute path or a URI."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted URIs of the immediate subfolders of ``folder``."""
    return sorted(
        status.getPath().toString()
        for status in _list_status(spark, folder)
        if status.isDirectory()
    )


def list_folder_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted URIs of the files directly inside ``folder``."""
    return sorted(
        status.getPath().toString()
        for status in _list_status(spark, folder)
        if status.isFile()
    )


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the files and folders directly inside ``folder``."""
    return [status.getPath().getName() for status in _list_status(spark, folder)]


def list_partition_folders(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    """Return the ``column=value`` folders directly inside ``folder``, keyed by partition value."""
    parsed = (
        (path.rpartition("/")[2].partition("="), path)
        for path in list_subfolders(spark, folder)
    )
    return {unquote(value): path for (name, _, value), path in parsed if name == column}


def list_leaf_partitions(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> dict[Partition, str]:
    """Return the leaf ``column=value`` folders under ``folder``, keyed by their partition values."""
    partition_paths = {(): folder}
    for column in columns:
        partition_paths = {
            (*parent_values, None if value == NULL_PARTITION else value): path
            for parent_values, parent in partition_paths.items()
            for value, path in list_partition_folders(spark, parent, column).items()
        }
    return partition_paths


def partition_path(folder: str, columns: Sequence[str], partition: Partition) -> str:
    """Return the path Spark would write a partition to under ``folder``."""
    escaped = (
        _ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value or NULL_PARTITION
        )
        for value in partition
    )
    return "/".join(
        [folder, *(f"{column}={value}" for column, value in zip(columns, escaped))]
    )


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders if the file does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder inside ``parent``, and delete only that folder when the context exits."""
    fs, hadoop_path = _resolve(spark, f"{parent}/temporary_{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    try:
        yield fs.makeQualified(hadoop_path).toString()
    finally:
        fs.delete(hadoop_path, True)


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder inside ``parent``, and delete only that folder when the application exits."""
    fs, hadoop_path = _resolve(spark, f"{parent}/step_{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or folder into an existing ``folder``, keeping its name."""
    fs, source_path = _resolve(spark, path)
    if not fs.rename(
        source_path, _resolve(spark, f"{folder}/{source_path.getName()}")[1]
    ):
        raise OSError(f"could not move {path} into {folder}")


def upload(spark: SparkSession, local_path: Path, folder: str) -> None:
    """Copy a local file or folder into ``folder``, keeping the original."""
    fs, target_path = _resolve(spark, folder)
    fs.mkdirs(target_path)
    fs.copyFromLocalFile(
        _resolve(spark, f"file://{local_path.resolve()}")[1], target_path
    )


def download(spark: SparkSession, path: str, local_file: Path) -> None:
    """Stream a file to the local file system."""
    fs, source_path = _resolve(spark, path)
    fs.copyToLocalFile(
        False, source_path, _resolve(spark, f"file://{local_file.resolve()}")[1], True
    )


def copy_into(spark: SparkSession, path: str, folder: str) -> None:
    """Copy a file into an existing ``folder``, keeping its name."""
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        *_resolve(spark, path),
        *_resolve(spark, folder),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def _list_status(spark: SparkSession, folder: str) -> Iterable[JavaObject]:
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{qualify_path(spark, folder)} does not exist")
    return fs.listStatus(hadoop_path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
