"""Fresh folders and databases in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.sources.catalog import create_database
from tallyhouse.sources.filesystem import qualify_path, make_session_folder


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder that all executors can access.

    It must be configured explicitly on a cluster. In local mode it defaults to a temporary folder
    that is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallyhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(f"file://{temp_dir.name}")
    return sc.getCheckpointDir()


def new_folder_uri(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder URI under the shared folder, without creating the folder."""
    return qualify_path(spark, f"{shared_folder(spark)}/{prefix}_{uuid.uuid4().hex}")


def new_temp_folder_uri(spark: SparkSession) -> str:
    """Like :func:`new_folder_uri`, but for intermediate results that are deleted when the application exits."""
    return f"{make_session_folder(spark, shared_folder(spark))}/rows"


def new_local_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique local export path, under the shared folder if it is local, else under the working directory."""
    scheme, _, path = new_folder_uri(spark, prefix).partition(":")
    return path if scheme == "file" else str(Path.cwd() / Path(path).name)


def create_unique_database(spark: SparkSession, prefix: str) -> str:
    """Create an empty database in a new folder and return its name."""
    folder = new_folder_uri(spark, prefix)
    name = folder.rpartition("/")[2]
    create_database(spark, name, location=folder)
    return name
