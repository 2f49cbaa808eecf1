"""Load delivered files into tables, or query them in place as external tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.days import validate_day_key
from tallyhouse.jobs.deliveries import (
    DAILY_ORDERS_SCHEMA,
    DELIVERED_LINES_SQL,
    ORDER_FILE_LAYOUT,
    list_delivery_folders,
    unpack_deliveries,
)
from tallyhouse.jobs.measures import REVENUE
from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.sources.catalog import create_table
from tallyhouse.sources.delimited import (
    STATUS_LOADED,
    NULL_MARKER,
    STATUS_COLUMN,
    TextLayout,
)
from tallyhouse.sources.exports import export_local
from tallyhouse.sources.filesystem import make_folder, list_partition_folders
from tallyhouse.sources.loads import (
    QUARANTINE_SCHEMA,
    load_daily_partitions,
    load_daily_partitions_with_quarantine,
    load_files,
)
from tallyhouse.sources.tables import store_table
from tallyhouse.sources.text_tables import create_text_table, refresh_text_table
from tallyhouse.sources.warehouse import read_table
from tallyhouse.sources.workspace import (
    create_unique_database,
    new_folder_uri,
    new_local_folder_path,
)


def _load_each_delivery(
    spark: SparkSession, data_dir: str, overwrite: bool
) -> DataFrame:
    table = f"{create_unique_database(spark, 'loading')}.orders"
    create_table(spark, table, ORDER_FILE_LAYOUT.schema)
    for delivery_path in list_delivery_folders(
        spark, unpack_deliveries(spark, data_dir, ["batch_no"])
    ):
        load_files(spark, delivery_path, table, ORDER_FILE_LAYOUT, overwrite=overwrite)
    return spark.table(table)


def load_files_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries in order, overwriting the whole table each time so only the last one remains."""
    return _load_each_delivery(spark, data_dir, overwrite=True)


LOAD_FILES_OVERWRITE_SQL = f"""
SELECT id, poi_id, city_id, original_price, remark FROM ({DELIVERED_LINES_SQL}) QUALIFY batch_no = max(batch_no) OVER ()
"""


def load_files_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all deliveries to one table. Every line becomes a row, with null for unparseable fields.

    Each load uses ``load_files``, which accepts a relative path, an absolute path or a URI.
    """
    return _load_each_delivery(spark, data_dir, overwrite=False)


LOAD_FILES_APPEND_SQL = f"""
SELECT id, poi_id, city_id, original_price, remark FROM ({DELIVERED_LINES_SQL})
"""


def load_files_into_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries in order, overwriting only the daily partitions present in each delivery."""
    table = f"{create_unique_database(spark, 'loading')}.orders"
    create_table(spark, table, DAILY_ORDERS_SCHEMA, partition_by=["dt"])
    for delivery_path in list_delivery_folders(
        spark, unpack_deliveries(spark, data_dir)
    ):
        load_daily_partitions(spark, delivery_path, table, ORDER_FILE_LAYOUT)
    return spark.table(table)


LOAD_FILES_INTO_PARTITIONS_SQL = f"""
SELECT id, poi_id, city_id, original_price, remark, dt FROM ({DELIVERED_LINES_SQL})
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY dt)
"""


def archive_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every delivery, including superseded ones, by appending each to its ``batch_no`` partition."""
    table = f"{create_unique_database(spark, 'loading')}.delivered_orders"
    create_table(
        spark,
        table,
        f"{ORDER_FILE_LAYOUT.schema}, batch_no INT",
        partition_by=["batch_no"],
    )
    root = unpack_deliveries(spark, data_dir, ["batch_no"])
    for batch_no, delivery_path in list_partition_folders(
        spark, root, "batch_no"
    ).items():
        load_files(
            spark,
            delivery_path,
            table,
            ORDER_FILE_LAYOUT,
            partition={"batch_no": batch_no},
        )
    return spark.table(table)


ARCHIVE_DELIVERIES_SQL = f"""
SELECT id, poi_id, city_id, original_price, remark, batch_no FROM ({DELIVERED_LINES_SQL})
"""


def load_files_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines, quarantine the rest with a reason, and return line counts and revenue by day and status."""
    database = create_unique_database(spark, "loading")
    table = f"{database}.orders"
    quarantine_table = f"{database}.quarantine"
    create_table(spark, table, DAILY_ORDERS_SCHEMA, partition_by=["dt"])
    create_table(
        spark, quarantine_table, f"{QUARANTINE_SCHEMA}, dt STRING", partition_by=["dt"]
    )
    load_daily_partitions_with_quarantine(
        spark,
        unpack_deliveries(spark, data_dir, ["dt"]),
        table,
        quarantine_table,
        ORDER_FILE_LAYOUT,
    )

    loaded_lines = spark.table(table).withColumn(STATUS_COLUMN, lit(STATUS_LOADED))
    all_lines = loaded_lines.unionByName(
        spark.table(quarantine_table), allowMissingColumns=True
    )
    return aggregate_by_keys(
        all_lines, ["dt", STATUS_COLUMN], n_lines="count(1)", amount=REVENUE
    )


LOAD_FILES_VALIDATED_SQL = f"""
SELECT dt, verdict, count(*) AS n_lines,
       CAST(sum(original_price) FILTER (verdict = 'loaded') AS DECIMAL(28,2)) AS amount
FROM ({DELIVERED_LINES_SQL}) GROUP BY dt, verdict
"""


def attach_text_table(
    spark: SparkSession,
    data_dir: str,
    delimiter: str = "\t",
    null_marker: str = NULL_MARKER,
) -> DataFrame:
    """Create an external table over the delivered files, then write the last batch and refresh the table."""
    lines = read_table(spark, data_dir, "order_file_lines")
    all_batch_numbers = sorted(
        batch_no for (batch_no,) in lines.select("batch_no").distinct().collect()
    )
    folder = new_folder_uri(spark, "deliveries")
    table = f"{create_unique_database(spark, 'loading')}.delivered_orders"

    def write_batches(batch_numbers: list[int]) -> None:
        for batch_no in batch_numbers:
            batch_df = lines.filter(col("batch_no") == batch_no).select(
                "line_text", "dt"
            )
            batch_df.write.mode("append").partitionBy("dt").text(folder)

    make_folder(spark, folder)
    write_batches(all_batch_numbers[:-1])
    create_text_table(
        spark,
        table,
        replace(ORDER_FILE_LAYOUT, delimiter=delimiter, null_marker=null_marker),
        folder,
        ["dt"],
    )
    write_batches(all_batch_numbers[-1:])
    refresh_text_table(spark, table)
    return spark.table(table)


ATTACH_TEXT_TABLE_SQL = f"""
SELECT id, poi_id, city_id, original_price, remark, dt FROM ({DELIVERED_LINES_SQL})
"""


def load_local_into_subpartitions(
    spark: SparkSession,
    data_dir: str,
    day: str = "20180715",
    append_result: int = 0,
    overwrite_result: int = 1,
) -> DataFrame:
    """Load two local deliveries into a day's ``result`` subpartitions, appending to one and overwriting another.

    The first appends late-arriving ``sendevent`` events; the second overwrites its partition with deduplicated rows.
    """
    payments = read_table(spark, data_dir, "payment_events")
    is_target_day = col("dt") == validate_day_key(day)
    is_late = (
        is_target_day
        & (col("result") == append_result)
        & (col("method") == "sendevent")
    ).eqNullSafe(True)
    table = f"{create_unique_database(spark, 'loading')}.payment_events"
    store_table(payments.filter(~is_late), table, partition_by=["dt", "result"])

    def export_and_load(df: DataFrame, result: int, overwrite: bool) -> None:
        folder = new_local_folder_path(spark, "payments")
        export_df = df.drop("dt", "result")
        export_local(export_df, folder)
        layout = TextLayout.lossless(export_df.schema)
        partition = {"dt": day, "result": result}
        load_files(
            spark,
            folder,
            table,
            layout,
            overwrite=overwrite,
            partition=partition,
            local=True,
        )

    export_and_load(payments.filter(is_late), append_result, overwrite=False)
    export_and_load(
        payments.filter(is_target_day & (col("result") == overwrite_result)).distinct(),
        overwrite_result,
        overwrite=True,
    )
    return spark.table(table)


LOAD_LOCAL_INTO_SUBPARTITIONS_SQL = """
SELECT log_id, user_id, method, paytype, amount_text, event_epoch, dt, result FROM payment_events
QUALIFY dt <> '20180715' OR result IS DISTINCT FROM 1 OR row_number() OVER (PARTITION BY log_id) = 1
"""
