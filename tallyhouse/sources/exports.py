"""Export query results to a shared folder or the driver's local filesystem."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.plans.inputs import get_input_paths
from tallyhouse.sources.delimited import TextLayout, read_delimited, write_delimited
from tallyhouse.sources.filesystem import (
    download,
    exists,
    list_folder_files,
    list_entry_names,
    qualify_path,
    temporary_folder,
)
from tallyhouse.sources.formats import build_file_writer
from tallyhouse.sources.loads import stage_local_files
from tallyhouse.sources.workspace import shared_folder

# Filename prefixes of an export's data files, markers and checksums.
_EXPORT_FILE_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")
_LOCAL_PART_PATTERN = re.compile(r"\.?part-[0-9]{6,}\.tsv")


def export_folder(
    rows: DataFrame, folder: str, file_format: str = "parquet", by: Sequence[str] = ()
) -> None:
    """Overwrite the export in a shared folder, writing one file per task, partitioned by the ``by`` columns.

    Spark clears the folder first, so this raises if the folder contains anything other than a previous
    export or overlaps the query's input paths.
    """
    spark = rows.sparkSession
    target = qualify_path(spark, folder)
    for source in get_input_paths(rows):
        if f"{source}/".startswith(f"{target}/") or target.startswith(f"{source}/"):
            raise ValueError(f"cannot overwrite {target}: the query reads {source}")
    if exists(spark, target):
        allowed_prefixes = (*_EXPORT_FILE_PREFIXES, *(f"{name}=" for name in by))
        _check_no_unexpected_files(
            target,
            (
                name
                for name in list_entry_names(spark, target)
                if not name.startswith(allowed_prefixes)
            ),
        )
    build_file_writer(rows, file_format).option("maxRecordsPerFile", 0).partitionBy(
        *by
    ).mode("overwrite").save(target)


def export_local(rows: DataFrame, local_folder: str) -> None:
    """Overwrite the export in a local folder on the driver, writing one TSV file per task.

    Executors cannot access the driver's disk, so they write to the shared folder and the files are
    streamed from there. The previous export is kept until all downloads finish; its files are then replaced,
    and any leftover ones are truncated. Raises if the folder contains anything other than a previous export.
    """
    spark = rows.sparkSession
    folder = Path(local_folder)
    folder.mkdir(parents=True, exist_ok=True)
    _check_no_unexpected_files(
        local_folder,
        (
            name
            for name in os.listdir(folder)
            if not _LOCAL_PART_PATTERN.fullmatch(name)
        ),
    )

    with temporary_folder(spark, shared_folder(spark)) as staging_folder:
        write_delimited(
            rows, f"{staging_folder}/rows", TextLayout.lossless(rows.schema)
        )
        part_files = [
            path
            for path in list_folder_files(spark, f"{staging_folder}/rows")
            if path.endswith(".txt")
        ]
        downloads = {
            folder / f"part-{index:06d}.tsv": path
            for index, path in enumerate(part_files)
        }
        for target, path in downloads.items():
            download(spark, path, target.with_name(f".{target.name}"))
    for target in sorted({*downloads, *folder.glob("part-*.tsv")}):
        if target in downloads:
            target.with_name(f".{target.name}").replace(target)
        else:
            target.write_bytes(b"")


def read_local_export(
    spark: SparkSession, local_folder: str, schema: StructType | str
) -> DataFrame:
    """Read the files written by ``export_local`` into a DataFrame."""
    return read_delimited(
        spark, stage_local_files(spark, local_folder), TextLayout.lossless(schema)
    )


def _check_no_unexpected_files(folder: str, names: Iterable[str]) -> None:
    if unexpected_names := sorted(names):
        raise FileExistsError(
            f"{folder} holds more than an earlier export: {', '.join(unexpected_names[:5])}"
        )
