"""Maintenance jobs that correct order tables by overwriting them, as their files support no update or delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_diff, lit

from tallyhouse.functions.days import (
    ALL_DAYS,
    DayRange,
    validate_day_key,
    day_key_to_date,
    to_day_key,
)
from tallyhouse.jobs.deliveries import DELIVERED_LINES_SQL, ORDER_FILE_LAYOUT
from tallyhouse.jobs.measures import ORDER_COUNT, REVENUE
from tallyhouse.operators.aggregates import (
    get_latest_per_key,
    sorted_set,
    aggregate_by_keys,
)
from tallyhouse.operators.fan_out import Branch, fan_out
from tallyhouse.operators.rewrites import backfill, upsert_rows, move_misplaced_rows
from tallyhouse.sources.catalog import create_table, drop_external_table
from tallyhouse.sources.delimited import STATUS_LOADED, LINE_COLUMN, STATUS_COLUMN
from tallyhouse.sources.retention import list_superseded_files
from tallyhouse.sources.tables import store_table, write_table
from tallyhouse.sources.versions import (
    DayPartitionedTable,
    VersionedTable,
    replace_table,
)
from tallyhouse.sources.warehouse import read_table
from tallyhouse.sources.workspace import create_unique_database, new_folder_uri

# Grouping key for each grain of the daily summary table.
SUMMARY_KEYS = {"city": "city_id", "merchant": "poi_id", "user": "user_id"}
SUMMARY_SCHEMA = (
    "key_id BIGINT, n_orders BIGINT, amount DECIMAL(28,2), dt STRING, grain STRING"
)


def _write_partitioned_by_day(orders: DataFrame) -> DayPartitionedTable:
    table = f"{create_unique_database(orders.sparkSession, 'upkeep')}.orders"
    store_table(orders, table, partition_by=["dt"])
    return DayPartitionedTable(orders.sparkSession, table)


def overwrite_table_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove orders with a null id or an invalid price by overwriting the table with a query on itself."""
    table = f"{create_unique_database(spark, 'upkeep')}.orders"
    orders = store_table(read_table(spark, data_dir, "order_facts"), table)
    replace_table(orders.filter("id IS NOT NULL AND original_price >= 0"), table)
    return spark.table(table)


OVERWRITE_TABLE_IN_PLACE_SQL = """
SELECT * FROM order_facts WHERE id IS NOT NULL AND original_price >= 0
"""


def overwrite_one_day(
    spark: SparkSession, data_dir: str, day: str = "20171101"
) -> DataFrame:
    """Overwrite one day's partition with its deduplicated rows, leaving other partitions untouched."""
    orders = read_table(spark, data_dir, "order_facts")
    distinct_rows = orders.filter(col("dt") == validate_day_key(day)).distinct()
    table = _write_partitioned_by_day(orders)
    write_table(distinct_rows, table.name, "overwrite", partition={"dt": day})
    return table.read()


OVERWRITE_ONE_DAY_SQL = """
SELECT DISTINCT * FROM order_facts WHERE dt = '20171101' UNION ALL SELECT * FROM order_facts WHERE dt <> '20171101'
"""


def get_latest_corrections(lines: DataFrame) -> DataFrame:
    """Return the latest well-formed line for each order id, ordered by delivery batch and then line id."""
    corrections = (
        ORDER_FILE_LAYOUT.check(lines)
        .filter(col(STATUS_COLUMN) == STATUS_LOADED)
        .drop(LINE_COLUMN, STATUS_COLUMN)
    )
    return get_latest_per_key(corrections, ["id"], newest_by=["batch_no", "line_id"])


def merge_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered corrections and new orders into the orders table, rewriting only the affected partitions."""
    table = _write_partitioned_by_day(
        read_table(spark, data_dir, "order_facts").select(
            *ORDER_FILE_LAYOUT.names, "dt"
        )
    )
    upsert_rows(
        table,
        get_latest_corrections(read_table(spark, data_dir, "order_file_lines")),
        ["id"],
    )
    return table.read()


MERGE_ORDER_CORRECTIONS_SQL = f"""
WITH winners AS (
    SELECT id, poi_id, city_id, original_price, remark, dt FROM ({DELIVERED_LINES_SQL}) WHERE verdict = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, line_id DESC) = 1
)
SELECT id, poi_id, city_id, original_price, remark, dt FROM order_facts ANTI JOIN winners USING (id)
UNION ALL SELECT * FROM winners
"""


def late_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by load day and days late, showing how far back late data affects partitions."""
    days_late = date_diff(day_key_to_date(col("dt")), col("sub_time").cast("date"))
    orders = read_table(spark, data_dir, "order_facts").withColumn(
        "days_late", days_late
    )
    return aggregate_by_keys(
        orders, ["dt", "days_late"], n_orders=ORDER_COUNT, amount=REVENUE
    )


LATE_ORDER_PROFILE_SQL = """
SELECT dt, CAST(CAST(strptime(dt, '%Y%m%d') AS DATE) - CAST(sub_time AS DATE) AS INTEGER) AS days_late,
       count(id) AS n_orders, CAST(sum(original_price) AS DECIMAL(28,2)) AS amount
FROM order_facts GROUP BY ALL
"""


def refile_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move late-arriving orders from their load-day partition to their submission-day partition."""
    table = _write_partitioned_by_day(read_table(spark, data_dir, "order_facts"))
    move_misplaced_rows(table, to_day_key(col("sub_time")))
    return table.read()


REFILE_LATE_ORDERS_SQL = """
SELECT * REPLACE (coalesce(strftime(sub_time, '%Y%m%d'), dt) AS dt) FROM order_facts
"""


def city_days(orders: DataFrame) -> DataFrame:
    """Aggregate order count, distinct merchant count and revenue by day and city."""
    return aggregate_by_keys(
        orders,
        ["dt", "city_id"],
        n_orders=ORDER_COUNT,
        n_merchants="count(DISTINCT poi_id)",
        amount=REVENUE,
    )


def backfill_city_days(
    spark: SparkSession,
    data_dir: str,
    begin: str = ALL_DAYS.begin,
    end: str = ALL_DAYS.end,
    first_run_through: str = "20171101",
) -> DataFrame:
    """Backfill a daily city summary in two runs: a partial run, then one that processes only the missing days."""
    orders = read_table(spark, data_dir, "order_facts")
    schema = city_days(orders).schema
    table_name = f"{create_unique_database(spark, 'upkeep')}.city_days"
    create_table(spark, table_name, schema, partition_by=["dt"])
    if begin <= validate_day_key(first_run_through) < end:
        backfill(
            DayPartitionedTable(spark, table_name),
            orders,
            city_days,
            DayRange(begin, first_run_through),
        )
    backfill(
        DayPartitionedTable(spark, table_name), orders, city_days, DayRange(begin, end)
    )
    return spark.table(table_name).select(*schema.names)


BACKFILL_CITY_DAYS_SQL = """
SELECT dt, city_id, count(id) AS n_orders, count(DISTINCT poi_id) AS n_merchants,
       CAST(sum(original_price) AS DECIMAL(28,2)) AS amount
FROM order_facts GROUP BY ALL
"""


def refresh_summaries(orders: DataFrame, table: str, days: DayRange) -> None:
    """Overwrite the summary partitions for ``days`` at every grain, using a single scan of the orders."""
    create_table(
        orders.sparkSession, table, SUMMARY_SCHEMA, partition_by=["dt", "grain"]
    )
    target = VersionedTable(orders.sparkSession, table)
    stale_partitions = [
        (day, grain)
        for day, grain in target.partitions()
        if days.begin <= day <= days.end
    ]

    def build_branch(grain: str, key: str) -> Branch:
        def aggregate_grain(source: DataFrame) -> DataFrame:
            keyed = source.withColumns({"grain": lit(grain), "key_id": col(key)})
            return aggregate_by_keys(
                keyed, ["dt", "grain", "key_id"], n_orders=ORDER_COUNT, amount=REVENUE
            )

        grain_partitions = [
            partition for partition in stale_partitions if partition[1] == grain
        ]
        return Branch(
            aggregate_grain,
            lambda df: target.replace_partitions(grain_partitions, df, others=True),
        )

    source = orders.filter(days.covers()).select(
        "dt", "id", "original_price", *SUMMARY_KEYS.values()
    )
    fan_out(source, [build_branch(grain, key) for grain, key in SUMMARY_KEYS.items()])


def refresh_summary_partitions(
    spark: SparkSession, data_dir: str, begin: str = "20171101", end: str = "20171101"
) -> DataFrame:
    """Build daily city, merchant and user summaries, then recompute a date range from deduplicated orders."""
    orders = read_table(spark, data_dir, "order_facts")
    table = f"{create_unique_database(spark, 'upkeep')}.summaries"
    refresh_summaries(orders, table, ALL_DAYS)
    refresh_summaries(orders.distinct(), table, DayRange(begin, end))
    return spark.table(table).select("dt", "grain", "key_id", "n_orders", "amount")


REFRESH_SUMMARY_PARTITIONS_SQL = f"""
SELECT dt, grain, key_id, count(id) AS n_orders, CAST(sum(original_price) AS DECIMAL(28,2)) AS amount
FROM (
    SELECT *, unnest(['city', 'merchant', 'user']) AS grain, unnest([city_id, poi_id, user_id]) AS key_id
    FROM ({OVERWRITE_ONE_DAY_SQL})
) GROUP BY dt, grain, key_id
"""


def superseded_table_files(
    spark: SparkSession, data_dir: str, begin: str = "20171101", end: str = "20171107"
) -> DataFrame:
    """Rewrite order partitions twice, then list each day's superseded files that a retention job may delete.

    The first rewrite drops orders with a null id from the date range; the second drops orders with a null
    price from its first day.
    """
    orders = read_table(spark, data_dir, "order_facts")
    days = DayRange(begin, end)
    table_name = f"{create_unique_database(spark, 'upkeep')}.orders"
    folder = new_folder_uri(spark, "orders")
    create_table(spark, table_name, orders.schema, partition_by=["dt"], location=folder)
    write_table(orders, table_name)
    table = DayPartitionedTable(spark, table_name)
    days_to_clean = [day for day in table.days() if days.begin <= day <= days.end]
    table.replace(
        days_to_clean,
        table.read(days_to_clean).filter("id IS NOT NULL"),
        rebalance=False,
    )
    table.replace(
        [begin],
        table.read([begin]).filter("original_price IS NOT NULL"),
        rebalance=False,
    )

    # A retention job need not share the writer's catalog: the table folder alone determines the current version.
    drop_external_table(spark, table_name)
    create_table(spark, table_name, orders.schema, partition_by=["dt"], location=folder)
    live_counts = aggregate_by_keys(spark.table(table_name), ["dt"], n_live="count(1)")
    return aggregate_by_keys(
        list_superseded_files(spark, table_name).unionByName(
            live_counts, allowMissingColumns=True
        ),
        ["dt"],
        file_paths=sorted_set("path"),
        superseded_bytes="coalesce(sum(n_bytes), 0)",
        superseded_rows="coalesce(sum(n_rows), 0)",
        live_rows="coalesce(sum(n_live), 0)",
    )
