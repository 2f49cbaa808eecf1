"""Export jobs for downstream systems: fan-out to multiple sinks, and sorted or sharded files.

If ``folder`` is omitted, a new directory is used. If ``files`` is omitted, the file count scales with the input size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.days import validate_day_key
from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.fan_out import Branch, fan_out, store_distinct_values
from tallyhouse.operators.layout import (
    SHARD_COLUMN,
    distribute_by,
    assign_shards,
    sort_across_partitions,
    sort_each_partition,
    with_file_positions,
    with_folder_row_numbers,
)
from tallyhouse.operators.ordering import desc
from tallyhouse.plans.sizing import choose_task_count
from tallyhouse.sources.exports import export_folder, export_local, read_local_export
from tallyhouse.sources.formats import read_files
from tallyhouse.sources.tables import store_table
from tallyhouse.sources.warehouse import (
    FILE_ROW_COLUMN,
    read_table,
    with_file_row_index,
)
from tallyhouse.sources.workspace import (
    create_unique_database,
    new_folder_uri,
    new_local_folder_path,
)


def _export_and_read_back(
    df: DataFrame, folder: str | None, by: Sequence[str] = ()
) -> DataFrame:
    folder = folder or new_folder_uri(df.sparkSession, "export")
    export_folder(df, folder, by=by)
    return read_files(df.sparkSession, folder, df.schema)


def distinct_ids_and_names(
    spark: SparkSession, data_dir: str, after: str = "20171101"
) -> DataFrame:
    """Overwrite one table of distinct ids and one of distinct names from a single scan of recent access logs."""
    database = create_unique_database(spark, "exports")
    tables = {"id": f"{database}.ids", "name": f"{database}.names"}
    store_distinct_values(
        read_table(spark, data_dir, "access_logs").filter(
            col("dt") > validate_day_key(after)
        ),
        tables,
    )
    ids_df = spark.table(tables["id"]).selectExpr("'ids' AS target", "id")
    names_df = spark.table(tables["name"]).selectExpr("'names' AS target", "name")
    return ids_df.unionByName(names_df, allowMissingColumns=True)


DISTINCT_IDS_AND_NAMES_SQL = """
SELECT 'ids' AS target, id, NULL AS name FROM access_logs WHERE dt > '20171101'
UNION SELECT 'names', NULL, name FROM access_logs WHERE dt > '20171101'
"""


def delivery_bands_to_three_sinks(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    folder: str | None = None,
    local_folder: str | None = None,
) -> DataFrame:
    """Write per-channel metrics for fast, medium and slow deliveries to three separate sinks.

    The count of fast deliveries goes to a table, the mean duration of medium ones to a directory, and the total
    duration of slow ones to a local directory. Orders are scanned once and pre-aggregated into counts per channel
    and duration, which feed all three outputs.
    """
    table = table or f"{create_unique_database(spark, 'exports')}.fast_deliveries"
    folder = folder or new_folder_uri(spark, "medium_deliveries")
    local_folder = local_folder or new_local_folder_path(spark, "slow_deliveries")

    def build_band_transform(
        condition: str, **aggregations: str
    ) -> Callable[[DataFrame], DataFrame]:
        return lambda counts_df: aggregate_by_keys(
            counts_df.filter(f"delivery_minutes {condition}"),
            ["channel"],
            **aggregations,
        )

    total_minutes_expr = "sum(n * delivery_minutes)"
    fan_out(
        aggregate_by_keys(
            read_table(spark, data_dir, "order_facts"),
            ["channel", "delivery_minutes"],
            n="count(1)",
        ),
        [
            Branch(
                build_band_transform("<= 20", n_rows="sum(n)"),
                lambda df: store_table(df, table),
            ),
            Branch(
                build_band_transform(
                    "BETWEEN 21 AND 30", mean_minutes=f"{total_minutes_expr} / sum(n)"
                ),
                lambda df: export_folder(df, folder),
            ),
            Branch(
                build_band_transform("> 30", total_minutes=total_minutes_expr),
                lambda df: export_local(df, local_folder),
            ),
        ],
    )
    outputs = {
        "table": spark.table(table),
        "directory": read_files(spark, folder, "channel STRING, mean_minutes DOUBLE"),
        "local_directory": read_local_export(
            spark, local_folder, "channel STRING, total_minutes BIGINT"
        ),
    }
    labelled_dfs = (
        df.selectExpr(f"'{sink}' AS sink", "*") for sink, df in outputs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


DELIVERY_BANDS_TO_THREE_SINKS_SQL = """
SELECT 'table' AS sink, channel, count(*) AS n_rows, NULL AS mean_minutes, NULL AS total_minutes
FROM order_facts WHERE delivery_minutes <= 20 GROUP BY channel
UNION ALL SELECT 'directory', channel, NULL, avg(delivery_minutes), NULL
FROM order_facts WHERE delivery_minutes > 20 AND delivery_minutes <= 30 GROUP BY channel
UNION ALL SELECT 'local_directory', channel, NULL, NULL, CAST(sum(delivery_minutes) AS BIGINT)
FROM order_facts WHERE delivery_minutes > 30 GROUP BY channel
"""


def export_orders_sorted(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export all orders by descending price, globally sorted across the output files."""
    orders_df = with_file_row_index(read_table(spark, data_dir, "order_facts")).select(
        "id", "original_price", "dt", FILE_ROW_COLUMN
    )
    sorted_df = sort_across_partitions(
        orders_df, [desc("original_price"), "id", "dt", FILE_ROW_COLUMN], files
    )
    return with_folder_row_numbers(
        _export_and_read_back(sorted_df.drop(FILE_ROW_COLUMN), folder)
    )


EXPORT_ORDERS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY original_price DESC NULLS LAST, id NULLS FIRST, dt) AS row_no, id, original_price, dt
FROM order_facts
"""


def sort_within_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the payment log sorted by event time within each file, without a global sort."""
    payments_df = read_table(spark, data_dir, "payment_events").select(
        "log_id", "event_epoch"
    )
    return with_file_positions(
        _export_and_read_back(sort_each_partition(payments_df, ["event_epoch"]), folder)
    )


def user_timelines_in_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export the entry log with each user's full history in a single file, sorted by event time.

    Each file is written by one task, so the file with the most active user determines the runtime.
    """
    entries_df = read_table(spark, data_dir, "entry_events").select(
        "log_id", "user_id", "event_time"
    )
    timelines_df = distribute_by(
        entries_df,
        ["user_id"],
        ["event_time", "log_id"],
        files or choose_task_count(entries_df),
    )
    return with_file_positions(_export_and_read_back(timelines_df, folder))


def user_timelines_across_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export the entry log sorted by user and time in evenly sized files; a user may span consecutive files."""
    entries_df = with_file_row_index(read_table(spark, data_dir, "entry_events"))
    sort_keys = ["user_id", "event_time", "log_id", FILE_ROW_COLUMN]
    sorted_df = sort_across_partitions(entries_df.select(*sort_keys), sort_keys, files)
    return with_folder_row_numbers(
        _export_and_read_back(sorted_df.drop(FILE_ROW_COLUMN), folder)
    )


USER_TIMELINES_ACROSS_FILES_SQL = """
SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, event_time NULLS FIRST, log_id) AS row_no,
       user_id, event_time, log_id
FROM entry_events
"""


def order_histories_newest_first(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export orders sorted by user, newest first within each user, for consumers that read recent history.

    Bucketed tables do not support descending sorts, so the files are range-partitioned by user instead. A lookup
    still skips all but a few files, and a very active user may span consecutive files.
    """
    orders_df = with_file_row_index(read_table(spark, data_dir, "order_facts")).select(
        "user_id", "sub_time", "id", FILE_ROW_COLUMN
    )
    sorted_df = sort_across_partitions(
        orders_df, ["user_id", desc("sub_time"), "id", FILE_ROW_COLUMN], files
    )
    return with_folder_row_numbers(
        _export_and_read_back(sorted_df.drop(FILE_ROW_COLUMN), folder)
    )


ORDER_HISTORIES_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, sub_time DESC NULLS LAST, id NULLS FIRST) AS row_no,
       user_id, sub_time, id
FROM order_facts
"""


def distribute_entries_by_merchant(
    spark: SparkSession, data_dir: str, folder: str | None = None, shards: int = 8
) -> DataFrame:
    """Export the entry log sharded by merchant, so all rows for a merchant are in the same shard."""
    entries_df = read_table(spark, data_dir, "entry_events").select("log_id", "poi_id")
    return _export_and_read_back(
        assign_shards(entries_df, ["poi_id"], shards), folder, by=[SHARD_COLUMN]
    ).select(SHARD_COLUMN, *entries_df.columns)


def cluster_logs_by_id(
    spark: SparkSession, data_dir: str, folder: str | None = None, shards: int = 8
) -> DataFrame:
    """Export the access log sharded and sorted by user id, so each user's rows are contiguous."""
    logs_df = read_table(spark, data_dir, "access_logs")
    clustered_df = assign_shards(
        with_file_row_index(logs_df), ["id"], shards, sort_by=["id", FILE_ROW_COLUMN]
    ).drop(FILE_ROW_COLUMN)
    numbered_df = with_folder_row_numbers(
        _export_and_read_back(clustered_df, folder, by=[SHARD_COLUMN]),
        within=[SHARD_COLUMN],
    )
    return numbered_df.select(SHARD_COLUMN, "row_no", *logs_df.columns)
