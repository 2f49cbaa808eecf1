"""Nightly pipeline that loads delivered order files and writes a report on top merchants."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.days import ALL_DAYS, validate_day_key
from tallyhouse.jobs.deliveries import (
    DAILY_ORDERS_SCHEMA,
    DELIVERED_LINES_SQL,
    ORDER_FILE_LAYOUT,
    get_latest_day_folders,
    unpack_deliveries,
)
from tallyhouse.jobs.measures import HIGH_REVENUE, sum_amounts_sql
from tallyhouse.jobs.revenue import assign_merchant_quintiles
from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.sources.catalog import create_database, create_table
from tallyhouse.sources.loads import load_daily_partitions
from tallyhouse.sources.versions import DayPartitionedTable, replace_table
from tallyhouse.sources.workspace import create_unique_database


def daily_report(orders: DataFrame) -> DataFrame:
    """Compute the loaded row count, top-quintile revenue and number of high-revenue merchants per day."""
    return aggregate_by_keys(
        assign_merchant_quintiles(orders),
        ["dt"],
        n_lines="sum(n_rows)",
        top_amount=sum_amounts_sql("IF(fifth = 1, amount, NULL)"),
        n_high_revenue=f"count_if(amount > {HIGH_REVENUE})",
    )


def run_nightly(
    spark: SparkSession, deliveries: str, database: str, since: str = ALL_DAYS.begin
) -> DataFrame:
    """Load each day's latest delivery into ``<database>.orders`` and rebuild ``<database>.daily_report``.

    Days before ``since`` are neither loaded nor reported again, so a night's work need not grow with
    the history; keeping them needs a catalog that outlives the session. Both steps replace data only
    once its successor is complete, so after a stop the run is simply started again.
    """
    validate_day_key(since)
    paths_by_day = {
        day: path
        for day, path in get_latest_day_folders(spark, deliveries).items()
        if day >= since
    }
    orders_table = f"{database}.orders"
    report_table = f"{database}.daily_report"
    create_database(spark, database)
    database_location = unquote(spark.catalog.getDatabase(database).locationUri)
    create_table(
        spark,
        orders_table,
        DAILY_ORDERS_SCHEMA,
        partition_by=["dt"],
        location=f"{database_location}/orders",
    )
    load_daily_partitions(
        spark, deliveries, orders_table, ORDER_FILE_LAYOUT, paths_by_day
    )

    is_recent = col("dt") >= since
    recent_report = daily_report(
        DayPartitionedTable(spark, orders_table).read().filter(is_recent)
    )
    create_table(
        spark,
        report_table,
        recent_report.schema,
        location=f"{database_location}/daily_report",
    )
    replace_table(
        spark.table(report_table).filter(~is_recent).union(recent_report), report_table
    )
    return spark.table(report_table)


def nightly_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline on the archived deliveries: load each day's latest files, then build the report."""
    return run_nightly(
        spark,
        unpack_deliveries(spark, data_dir),
        create_unique_database(spark, "nightly"),
    )


NIGHTLY_LOAD_AND_REPORT_SQL = f"""
WITH loaded AS (SELECT * FROM ({DELIVERED_LINES_SQL}) QUALIFY batch_no = max(batch_no) OVER (PARTITION BY dt)),
ranked AS (
    SELECT dt, count(*) AS n_rows, sum(original_price) AS amount,
           ntile(5) OVER (PARTITION BY dt, city_id ORDER BY count(id) DESC, poi_id NULLS FIRST) AS fifth
    FROM loaded GROUP BY dt, city_id, poi_id
)
SELECT dt, CAST(sum(n_rows) AS BIGINT) AS n_lines, CAST(sum(amount) FILTER (fifth = 1) AS DECIMAL(28,2)) AS top_amount,
       count(*) FILTER (amount > 10000) AS n_high_revenue
FROM ranked GROUP BY dt
"""
