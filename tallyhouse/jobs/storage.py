"""Store the raw tables as managed, external, partitioned, bucketed and text tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.days import validate_day_key
from tallyhouse.jobs.measures import ORDER_COUNT
from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.buckets import query_buckets, with_bucket_no
from tallyhouse.plans.sizing import spread, choose_task_count
from tallyhouse.sources.catalog import BucketSpec, create_table, drop_external_table
from tallyhouse.sources.delimited import TextLayout, read_delimited, write_delimited
from tallyhouse.sources.exports import export_folder
from tallyhouse.sources.formats import FORMATS
from tallyhouse.sources.tables import store_table, write_table
from tallyhouse.sources.warehouse import SCHEMAS, read_table
from tallyhouse.sources.workspace import create_unique_database, new_folder_uri

MERCHANT_COLUMNS = """
    poi_id BIGINT COMMENT 'Merchant id, unique',
    poi_name STRING COMMENT 'Name as the merchant entered it',
    city_id BIGINT COMMENT 'Home city',
    geohash STRING COMMENT 'Map cell; null or empty if unknown',
    category STRING COMMENT 'Kind of food or goods'
"""


def create_merchants_table(spark: SparkSession, table: str) -> None:
    """Create the merchants table with table and column comments. Idempotent, so safe to call on every run."""
    create_table(spark, table, MERCHANT_COLUMNS, comment="The merchant master table")


def create_managed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a managed merchants table with comments; creating it again is a no-op."""
    table = f"{create_unique_database(spark, 'storage')}.merchants"
    create_merchants_table(spark, table)
    write_table(read_table(spark, data_dir, "merchants"), table)
    create_merchants_table(spark, table)
    return spark.table(table)


CREATE_MANAGED_TABLE_SQL = """
SELECT * FROM merchants
"""


def attach_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external table over daily order files, drop it, and recreate it over the same files."""
    folder = new_folder_uri(spark, "orders")
    read_table(spark, data_dir, "order_facts").hint(
        "rebalance", "dt"
    ).write.partitionBy("dt").parquet(folder)
    table = f"{create_unique_database(spark, 'storage')}.orders"
    create_table(
        spark, table, SCHEMAS["order_facts"], partition_by=["dt"], location=folder
    )
    drop_external_table(spark, table)
    create_table(
        spark, table, SCHEMAS["order_facts"], partition_by=["dt"], location=folder
    )
    return spark.table(table)


ATTACH_EXTERNAL_TABLE_SQL = """
SELECT * FROM order_facts
"""


def partition_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment log with dynamic partitioning by day and result."""
    table = f"{create_unique_database(spark, 'storage')}.payment_events"
    return store_table(
        read_table(spark, data_dir, "payment_events"),
        table,
        partition_by=["dt", "result"],
    )


PARTITION_PAYMENTS_SQL = """
SELECT log_id, user_id, method, paytype, amount_text, event_epoch, dt, result FROM payment_events
"""


def read_day_partitions(
    spark: SparkSession, data_dir: str, after: str = "20171101"
) -> DataFrame:
    """Write the entry log partitioned by day, then read the days later than ``after`` using partition pruning."""
    table = f"{create_unique_database(spark, 'storage')}.entry_events"
    entries = store_table(
        read_table(spark, data_dir, "entry_events"), table, partition_by=["dt"]
    )
    return entries.filter(col("dt") > validate_day_key(after)).select(
        "log_id", "poi_id", "entry_event_id", "dt"
    )


READ_DAY_PARTITIONS_SQL = """
SELECT log_id, poi_id, entry_event_id, dt FROM entry_events WHERE dt > '20171101'
"""


def bucket_orders_by_user(
    spark: SparkSession, data_dir: str, buckets: int = 32
) -> DataFrame:
    """Write orders bucketed by user and sorted by submission time, and return each with its bucket number."""
    orders = read_table(spark, data_dir, "order_facts").select(
        "id", "user_id", "sub_time", "original_price"
    )
    table = f"{create_unique_database(spark, 'storage')}.orders"
    return with_bucket_no(
        store_table(
            orders,
            table,
            buckets=BucketSpec(buckets, ["user_id"], sort_by=["sub_time"]),
        )
    )


def bucketed_user_order_match(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Compare each user's booked and submitted order counts by joining two identically bucketed tables.

    Only buckets skewed by a high-volume user are shuffled. The default bucket count scales with the order data.
    """
    orders = read_table(spark, data_dir, "order_facts")
    daily_orders = read_table(spark, data_dir, "user_daily_orders")
    bucket_spec = BucketSpec(buckets or choose_task_count(orders), ["user_id"])
    database = create_unique_database(spark, "storage")
    store_table(orders, f"{database}.orders", buckets=bucket_spec)
    store_table(daily_orders, f"{database}.daily_orders", buckets=bucket_spec)

    def join_order_counts(orders: DataFrame, daily_orders: DataFrame) -> DataFrame:
        submitted = aggregate_by_keys(
            daily_orders, ["user_id"], n_submitted="sum(ord_num)"
        )
        return aggregate_by_keys(orders, ["user_id"], n_booked=ORDER_COUNT).join(
            submitted.hint("merge"), "user_id"
        )

    return query_buckets(
        spark, [f"{database}.orders", f"{database}.daily_orders"], join_order_counts
    )


BUCKETED_USER_ORDER_MATCH_SQL = """
SELECT * FROM (SELECT user_id, count(id) AS n_booked FROM order_facts GROUP BY user_id)
JOIN (SELECT user_id, CAST(sum(ord_num) AS BIGINT) AS n_submitted FROM user_daily_orders GROUP BY user_id)
USING (user_id)
"""


def delimited_text_round_trip(
    spark: SparkSession, data_dir: str, delimiter: str = "\t"
) -> DataFrame:
    """Write the orders as delimited text and read them back losslessly."""
    layout = TextLayout.lossless(SCHEMAS["order_facts"], delimiter)
    folder = new_folder_uri(spark, "orders")
    write_delimited(spread(read_table(spark, data_dir, "order_facts")), folder, layout)
    return read_delimited(spark, folder, layout)


DELIMITED_TEXT_ROUND_TRIP_SQL = """
SELECT * FROM order_facts
"""


def file_format_round_trip(
    spark: SparkSession, data_dir: str, file_formats: Sequence[str] = tuple(FORMATS)
) -> DataFrame:
    """Write the merchants to one table per file format and return the union. Every format yields the same rows."""
    merchants = read_table(spark, data_dir, "merchants")
    database = create_unique_database(spark, "storage")

    def round_trip(file_format: str) -> DataFrame:
        folder = new_folder_uri(spark, "merchants")
        table = f"{database}.merchants_{file_format}"
        export_folder(merchants, folder, file_format)
        create_table(
            spark, table, SCHEMAS["merchants"], file_format=file_format, location=folder
        )
        return spark.table(table).select(lit(file_format).alias("file_format"), "*")

    return reduce(DataFrame.union, map(round_trip, file_formats))


FILE_FORMAT_ROUND_TRIP_SQL = """
SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format, * FROM merchants
"""
