"""Read an input folder as a streaming file source."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.plans.sizing import get_core_count
from tallyhouse.quoting import identifier, string_literal
from tallyhouse.sources.filesystem import make_folder, move_into
from tallyhouse.sources.workspace import new_folder_uri

# Default limit on input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024**2


def read_file_stream(
    spark: SparkSession,
    input_folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream files from ``input_folder`` recursively, reading each once regardless of its modification time.

    Writers must publish each file by moving it into the folder after it is fully written.
    """
    batch_bytes = batch_bytes or BATCH_BYTES_PER_CORE * get_core_count(spark)
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "36500d",
    }
    return spark.readStream.load(input_folder, file_format, schema, **options)


def with_partition_value(df: DataFrame, column: str) -> DataFrame:
    """Add ``column`` from the ``column=value`` segment of each row's file path, or null if there is none."""
    path = "_metadata.file_path"
    segment_prefix = string_literal(f"/{column}=")
    value_expr = (
        f"substring_index(substring_index({path}, {segment_prefix}, -1), '/', 1)"
    )
    return df.selectExpr(
        "*",
        f"IF(contains({path}, {segment_prefix}), {value_expr}, NULL) AS {identifier(column)}",
    )


def replay_arrivals(
    spark: SparkSession,
    source_folders: Sequence[str],
    run_stream: Callable[[str, str], None],
    folder: str | None = None,
) -> None:
    """Move source folders into an input folder one by one, calling ``run_stream(input_folder, checkpoint)`` after each.

    The stream stops between folders, like a scheduled job, and resumes from the checkpoint. It still runs
    once if ``source_folders`` is empty. Calls that pass the same ``folder`` resume the same stream.
    """
    folder = folder or new_folder_uri(spark, "stream")
    input_folder = f"{folder}/inbox"
    checkpoint = f"{folder}/checkpoint"
    make_folder(spark, input_folder)
    for source_folder in source_folders:
        move_into(spark, source_folder, input_folder)
        run_stream(input_folder, checkpoint)
    if not source_folders:
        run_stream(input_folder, checkpoint)
