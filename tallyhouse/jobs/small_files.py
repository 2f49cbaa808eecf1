"""Jobs that efficiently scan or compact logs stored as many small files."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.payments import RESULT_SUCCESS
from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.compaction import (
    SMALL_FILE_BYTES,
    TARGET_FILE_BYTES,
    compact,
    compact_database,
    get_partition_sizes,
    run_with_split_size,
)
from tallyhouse.operators.joins import join_on_keys
from tallyhouse.plans.sizing import spread, choose_task_count
from tallyhouse.sources.catalog import create_table
from tallyhouse.sources.filesystem import Partition, copy_into, list_folder_files
from tallyhouse.sources.formats import read_files
from tallyhouse.sources.listing import FolderSize
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import (
    FILE_ROW_COLUMN,
    SCHEMAS,
    read_table,
    with_file_row_index,
)
from tallyhouse.sources.workspace import create_unique_database, new_folder_uri

# Maximum number of rows a log collector writes before rolling over to a new file.
ROWS_PER_LOG_FILE = 200_000
N_COLLECTORS = 4


def scan_small_files(
    spark: SparkSession,
    data_dir: str,
    split_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 200,
) -> DataFrame:
    """Write the payment log as many small files, then aggregate it using combined input splits."""
    payments = read_table(spark, data_dir, "payment_events")
    rows_per_file = min(ROWS_PER_LOG_FILE, max(1, payments.count() // min_files))
    folder = new_folder_uri(spark, "payment_events")
    spread(payments).write.option("maxRecordsPerFile", rows_per_file).parquet(folder)

    small_files_df = read_files(spark, folder, SCHEMAS["payment_events"])
    summary = aggregate_by_keys(
        small_files_df,
        ["dt", "method"],
        n_rows="count(1)",
        n_success=f"count_if(result = {RESULT_SUCCESS})",
    )
    return run_with_split_size(summary, split_bytes)


SCAN_SMALL_FILES_SQL = """
SELECT dt, method, count(*) AS n_rows, count(*) FILTER (result = 1) AS n_success FROM payment_events GROUP BY ALL
"""


def _write_small_files(
    log_df: DataFrame, table_name: str, partition_by: Sequence[str]
) -> VersionedTable:
    """Write a log round-robin to simulate ``N_COLLECTORS`` writers, giving each partition that many files or more."""
    spark = log_df.sparkSession
    n_writers = N_COLLECTORS * math.ceil(choose_task_count(log_df) / N_COLLECTORS)
    writer_id_expr = f"spark_partition_id() * {N_COLLECTORS} + monotonically_increasing_id() % {N_COLLECTORS}"
    sorted_df = with_file_row_index(log_df).sortWithinPartitions(
        *partition_by, FILE_ROW_COLUMN
    )
    repartitioned = sorted_df.selectExpr(
        "*", f"CAST({writer_id_expr} AS INT) AS writer"
    ).repartitionById(n_writers, "writer")
    folder = new_folder_uri(spark, "log")
    repartitioned.select(*log_df.columns).write.option(
        "maxRecordsPerFile", ROWS_PER_LOG_FILE
    ).parquet(folder, None, partition_by)
    create_table(
        spark, table_name, log_df.schema, partition_by=partition_by, location=folder
    )
    return VersionedTable(spark, table_name)


def _add_empty_files(table: VersionedTable) -> None:
    """Add a zero-row Parquet file to every partition to simulate an idle collector."""
    spark = table.spark
    folder = new_folder_uri(table.spark, "idle")
    table.read().drop(*table.info.partition_by).limit(0).write.parquet(folder)
    (empty_file,) = (
        path for path in list_folder_files(spark, folder) if path.endswith(".parquet")
    )
    for partition_folder in table.folders().values():
        copy_into(spark, empty_file, partition_folder)
    spark.catalog.refreshTable(table.name)


def _build_compaction_report(
    table: VersionedTable, sizes_before: Mapping[Partition, FolderSize], **measures: str
) -> DataFrame:
    """Return one row per partition with its partition columns, ``measures``, ``files_before`` and ``files_after``."""
    sizes_after = get_partition_sizes(table)
    partition_by = table.info.partition_by
    file_counts = {
        "_values": pa.array(list(sizes_after), pa.list_(pa.string())),
        "files_before": pa.array(
            [sizes_before[partition].n_files for partition in sizes_after], pa.int64()
        ),
        "files_after": pa.array(
            [size.n_files for size in sizes_after.values()], pa.int64()
        ),
    }
    join_key_expr = f"CAST(array({', '.join(f'string({column})' for column in partition_by)}) AS ARRAY<STRING>) AS _values"
    partition_stats = aggregate_by_keys(
        table.read(), partition_by, **measures
    ).selectExpr("*", join_key_expr)
    return join_on_keys(
        partition_stats, table.spark.createDataFrame(pa.table(file_counts)), ["_values"]
    ).drop("_values")


def compact_small_files(
    spark: SparkSession,
    data_dir: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write the entry log as small files partitioned by day, compact it, and report daily row and file counts."""
    table_name = f"{create_unique_database(spark, 'upkeep')}.entry_events"
    table = _write_small_files(
        read_table(spark, data_dir, "entry_events"), table_name, ["dt"]
    )
    return _build_compaction_report(
        table,
        compact(table, small_file_bytes, target_file_bytes),
        n_rows="count(1)",
        n_log_ids="count(DISTINCT log_id)",
        detail_chars="coalesce(sum(length(entry_detail)), 0)",
    )


def compact_database_tables(
    spark: SparkSession,
    data_dir: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write two logs as small and empty files, compact their database, and report per-partition statistics."""
    database = create_unique_database(spark, "upkeep")
    for log_name, partition_by in {
        "payment_events": ["dt", "result"],
        "access_logs": [],
    }.items():
        _add_empty_files(
            _write_small_files(
                read_table(spark, data_dir, log_name),
                f"{database}.{log_name}",
                partition_by,
            )
        )
    sizes_before = compact_database(
        spark, database, small_file_bytes, target_file_bytes
    )

    def build_report(log_name: str, user_column: str) -> DataFrame:
        table = VersionedTable(spark, f"{database}.{log_name}")
        report = _build_compaction_report(
            table,
            sizes_before[log_name],
            n_rows="count(1)",
            n_users=f"count(DISTINCT {user_column})",
        )
        return report.selectExpr(f"'{log_name}' AS table_name", "*")

    return build_report("payment_events", "user_id").unionByName(
        build_report("access_logs", "id"), allowMissingColumns=True
    )
