"""Global rankings of the order table, computed without shuffling it into a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.ordering import desc
from tallyhouse.operators.paging import page, get_top_rows
from tallyhouse.operators.windows import (
    dense_rank,
    ntile,
    rank,
    row_number,
    with_windows,
)
from tallyhouse.sources.warehouse import (
    FILE_ROW_COLUMN,
    read_table,
    with_file_row_index,
)

NEWEST_FIRST_ORDER = [desc("sub_time"), "id", "user_id", FILE_ROW_COLUMN]
_NEWEST_FIRST_SQL = (
    "ORDER BY sub_time DESC NULLS LAST, id NULLS FIRST, user_id NULLS FIRST"
)


def _read_order_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_file_row_index(read_table(spark, data_dir, "order_facts")).select(
        "id", "user_id", "sub_time", FILE_ROW_COLUMN
    )


def largest_orders(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` orders by price, numbered from 1."""
    priced_orders = read_table(spark, data_dir, "order_facts").filter(
        "original_price IS NOT NULL"
    )
    orders = priced_orders.select("id", "poi_id", "dt", "original_price")
    return get_top_rows(
        orders, [desc("original_price"), "id", "poi_id", "dt"], limit, "row_no"
    )


LARGEST_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY original_price DESC, id NULLS FIRST, poi_id NULLS FIRST, dt) AS row_no,
       id, poi_id, dt, original_price
FROM order_facts WHERE original_price IS NOT NULL QUALIFY row_no <= 100
"""


def order_page(
    spark: SparkSession, data_dir: str, page_number: int = 7, page_size: int = 100
) -> DataFrame:
    """Return one page of orders, newest first. Consecutive pages neither overlap nor skip rows."""
    return page(
        _read_order_submissions(spark, data_dir),
        NEWEST_FIRST_ORDER,
        page_number,
        page_size,
        "row_num",
    ).drop(FILE_ROW_COLUMN)


ORDER_PAGE_SQL = f"""
SELECT row_number() OVER ({_NEWEST_FIRST_SQL}) AS row_num, id, user_id, sub_time
FROM order_facts QUALIFY row_num BETWEEN 601 AND 700
"""


def number_orders_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to all orders, newest first."""
    numbered_orders = with_windows(
        _read_order_submissions(spark, data_dir),
        order_by=NEWEST_FIRST_ORDER,
        row_num=row_number(),
    )
    return numbered_orders.select("row_num", "id", "user_id", "sub_time")


NUMBER_ORDERS_NEWEST_FIRST_SQL = f"""
SELECT row_number() OVER ({_NEWEST_FIRST_SQL}) AS row_num, id, user_id, sub_time FROM order_facts
"""


def order_time_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to a quartile by submission time, newest first."""
    return with_windows(
        _read_order_submissions(spark, data_dir),
        order_by=NEWEST_FIRST_ORDER,
        quartile=ntile(4),
    ).drop(FILE_ROW_COLUMN)


ORDER_TIME_QUARTILES_SQL = f"""
SELECT id, user_id, sub_time, CAST(ntile(4) OVER ({_NEWEST_FIRST_SQL}) AS INTEGER) AS quartile FROM order_facts
"""


def rank_orders_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank and dense rank of every order, sorted by user id."""
    orders = read_table(spark, data_dir, "order_facts").select("id", "user_id")
    return with_windows(
        orders, order_by=["user_id"], user_rank=rank(), den_rank=dense_rank()
    )


RANK_ORDERS_BY_USER_SQL = """
SELECT id, user_id, rank() OVER by_user AS user_rank, dense_rank() OVER by_user AS den_rank
FROM order_facts WINDOW by_user AS (ORDER BY user_id NULLS FIRST)
"""
