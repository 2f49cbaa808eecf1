"""Per-user order reports over time. Rows with a null ``user_id`` form one group unless a report says otherwise."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.days import shift_day_key
from tallyhouse.jobs.measures import ORDER_COUNT, REVENUE, sum_amounts_sql
from tallyhouse.operators.aggregates import sorted_set, aggregate_by_keys
from tallyhouse.operators.commands import Command, transform
from tallyhouse.operators.frames import WindowFrame, with_row_frames
from tallyhouse.operators.user_code import reduce_groups
from tallyhouse.operators.windows import (
    running_sum,
    remaining_sum,
    running_sum_by_group,
    running_sum_by_row,
    with_windows,
)
from tallyhouse.sources.warehouse import (
    FILE_ROW_COLUMN,
    read_table,
    with_file_row_index,
)

DAILY_ROW_ORDER = ["ord_time", "dt", "ord_num", FILE_ROW_COLUMN]

_NUMBERED_DAILY_ROWS_SQL = """
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ord_time NULLS FIRST, dt, ord_num NULLS FIRST) AS place
    FROM user_daily_orders
"""


def _read_user_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_file_row_index(read_table(spark, data_dir, "user_daily_orders")).select(
        "user_id", *DAILY_ROW_ORDER
    )


def weekly_running_orders(
    spark: SparkSession,
    data_dir: str,
    begin: str = "20171101",
    include_begin: bool = False,
) -> DataFrame:
    """Compute each user's running total of submitted orders in the week after ``begin``.

    The load date ``dt`` must be strictly between ``begin`` and ``begin`` + 7 days, and ``ord_time`` must be in
    the same range, inclusive. ``include_begin`` adds the rows loaded on ``begin``, giving seven full days.
    """
    end = shift_day_key(begin, 7)
    loaded_in_week = col("dt").between(
        begin if include_begin else shift_day_key(begin), shift_day_key(end, -1)
    )
    ordered_in_week = col("ord_time").between(
        date.fromisoformat(begin), date.fromisoformat(end)
    )
    week_df = (
        read_table(spark, data_dir, "user_daily_orders")
        .filter(loaded_in_week & ordered_in_week)
        .drop("dt")
    )
    totals_df = with_windows(
        week_df,
        partition_by=["user_id"],
        order_by=["ord_time"],
        ord_num_7=running_sum("ord_num"),
    )
    return totals_df.drop("ord_num")


WEEKLY_RUNNING_ORDERS_SQL = """
SELECT user_id, ord_time, CAST(sum(ord_num) OVER (PARTITION BY user_id ORDER BY ord_time) AS BIGINT) AS ord_num_7
FROM user_daily_orders
WHERE dt > '20171101' AND dt < '20171108' AND ord_time BETWEEN DATE '2017-11-01' AND DATE '2017-11-08'
"""


def trailing_week_orders(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """For each non-null user and date, sum the orders in the ``days`` calendar days ending on that date.

    Orders are pre-aggregated by day, so even a heavily skewed user's window partition has at most one row per date.
    """
    valid_df = read_table(spark, data_dir, "user_daily_orders").filter(
        "user_id IS NOT NULL AND ord_time IS NOT NULL"
    )
    window_spec = f"PARTITION BY user_id ORDER BY unix_date(ord_time) RANGE {days - 1:d} PRECEDING"
    daily_df = aggregate_by_keys(
        valid_df, ["user_id", "ord_time"], day_orders="coalesce(sum(ord_num), 0)"
    )
    return daily_df.selectExpr(
        "*", f"sum(day_orders) OVER ({window_spec}) AS week_orders"
    )


TRAILING_WEEK_ORDERS_SQL = """
WITH daily AS (
    SELECT user_id, ord_time, CAST(sum(coalesce(ord_num, 0)) AS BIGINT) AS day_orders
    FROM user_daily_orders WHERE user_id IS NOT NULL AND ord_time IS NOT NULL GROUP BY ALL
)
SELECT d.user_id, d.ord_time, d.day_orders, CAST(sum(e.day_orders) AS BIGINT) AS week_orders
FROM daily d JOIN daily e ON d.user_id = e.user_id AND e.ord_time BETWEEN d.ord_time - 6 AND d.ord_time
GROUP BY ALL
"""


def user_moving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving sums of each user's orders over the last four rows, with and without the following row."""
    return with_row_frames(
        _read_user_daily_orders(spark, data_dir),
        partition_by=["user_id"],
        order_by=DAILY_ROW_ORDER,
        last_four=WindowFrame("sum", "ord_num", preceding=3),
        last_four_and_next=WindowFrame("sum", "ord_num", preceding=3, following=1),
    ).drop(FILE_ROW_COLUMN)


USER_MOVING_ORDERS_SQL = f"""
SELECT user_id, ord_time, dt, ord_num,
       CAST(sum(ord_num) OVER (history ROWS 3 PRECEDING) AS BIGINT) AS last_four,
       CAST(sum(ord_num) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 FOLLOWING) AS BIGINT) AS last_four_and_next
FROM ({_NUMBERED_DAILY_ROWS_SQL}) WINDOW history AS (PARTITION BY user_id ORDER BY place)
"""


def user_orders_before_and_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's cumulative orders up to the current row, from it onwards, and through its date."""
    return with_windows(
        _read_user_daily_orders(spark, data_dir),
        partition_by=["user_id"],
        order_by=DAILY_ROW_ORDER,
        so_far=running_sum_by_row("ord_num"),
        from_here=remaining_sum("ord_num"),
        through_date=running_sum_by_group("ord_num", n_keys=1),
    ).drop(FILE_ROW_COLUMN)


USER_ORDERS_BEFORE_AND_AFTER_SQL = f"""
SELECT user_id, ord_time, dt, ord_num,
       CAST(sum(ord_num) OVER (PARTITION BY user_id ORDER BY place) AS BIGINT) AS so_far,
       CAST(sum(ord_num) OVER (PARTITION BY user_id ORDER BY place DESC) AS BIGINT) AS from_here,
       CAST(sum(ord_num) OVER (PARTITION BY user_id ORDER BY ord_time NULLS FIRST) AS BIGINT) AS through_date
FROM ({_NUMBERED_DAILY_ROWS_SQL})
"""


def longest_streak(user_id: int, days: Iterator[tuple]) -> Iterator[tuple]:
    """Reduce a user's date-sorted rows to an active day count and longest streak; ties go to the earliest streak."""
    n_active_days = streak = max_streak = 0
    prev_date = streak_start = max_streak_start = None
    for day in days:
        if day.ord_num <= 0 or day.ord_time == prev_date:
            continue
        if prev_date is None or (day.ord_time - prev_date).days > 1:
            streak, streak_start = 0, day.ord_time
        n_active_days = n_active_days + 1
        streak = streak + 1
        prev_date = day.ord_time
        if streak > max_streak:
            max_streak = streak
            max_streak_start = streak_start
    if n_active_days:
        yield user_id, n_active_days, max_streak, max_streak_start


def reduce_user_order_streaks(
    spark: SparkSession,
    data_dir: str,
    reducer: Callable[[int, Iterator[tuple]], Iterable[tuple]] = longest_streak,
    columns: str = "user_id BIGINT, n_active_days BIGINT, longest_streak BIGINT, streak_start DATE",
) -> DataFrame:
    """Apply a Python reducer to each non-null user's daily rows; the default finds the longest order streak.

    ``reducer(user_id, rows)`` receives every row with a non-null date and count, including duplicates, in date order,
    and yields rows with the schema ``columns``. A user's rows are streamed through one task in constant memory.
    """
    valid_df = read_table(spark, data_dir, "user_daily_orders").dropna(
        subset=["user_id", "ord_time", "ord_num"]
    )
    return reduce_groups(
        valid_df, reducer, columns, keys=["user_id"], order_by=["ord_time"]
    )


REDUCE_USER_ORDER_STREAKS_SQL = """
WITH active AS (
    SELECT user_id, ord_time,
           ord_time - CAST(row_number() OVER (PARTITION BY user_id ORDER BY ord_time) AS INTEGER) AS run
    FROM user_daily_orders WHERE user_id IS NOT NULL AND ord_time IS NOT NULL AND ord_num > 0
    GROUP BY user_id, ord_time
), runs AS (SELECT user_id, count(*) AS n_days, min(ord_time) AS first_day FROM active GROUP BY user_id, run)
SELECT user_id, CAST(sum(n_days) AS BIGINT) AS n_active_days, max(n_days) AS longest_streak,
       first(first_day ORDER BY n_days DESC, first_day) AS streak_start
FROM runs GROUP BY user_id
"""


def user_channel_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct channels and cities of each user's orders into sorted arrays."""
    orders_df = read_table(spark, data_dir, "order_facts")
    return aggregate_by_keys(
        orders_df,
        ["user_id"],
        channels=sorted_set("channel"),
        city_ids=sorted_set("city_id"),
    )


USER_CHANNEL_SETS_SQL = """
SELECT user_id, list_sort(list_distinct(list(channel))) AS channels, list_sort(list_distinct(list(city_id))) AS city_ids
FROM order_facts GROUP BY user_id
"""


def orders_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users and their total spend for each order count, excluding null users."""
    orders_df = read_table(spark, data_dir, "order_facts").filter("user_id IS NOT NULL")
    user_totals_df = aggregate_by_keys(
        orders_df, ["user_id"], n_orders=ORDER_COUNT, amount=REVENUE
    )
    return aggregate_by_keys(
        user_totals_df,
        ["n_orders"],
        n_users="count(1)",
        amount=sum_amounts_sql("amount"),
    )


ORDERS_PER_USER_HISTOGRAM_SQL = """
SELECT n_orders, count(*) AS n_users, CAST(sum(spent) AS DECIMAL(28,2)) AS amount
FROM (
    SELECT count(id) AS n_orders, sum(original_price) AS spent
    FROM order_facts WHERE user_id IS NOT NULL GROUP BY user_id
) GROUP BY n_orders
"""


def transform_logs_by_command(
    spark: SparkSession,
    data_dir: str,
    command_line: str = "LC_ALL=C tr a-z A-Z",
    columns: str = "id BIGINT, upper_name STRING, dt STRING",
) -> DataFrame:
    """Pipe the access log through a shell command; the default uppercases ASCII letters in nicknames."""
    return transform(
        read_table(spark, data_dir, "access_logs"), Command(command_line, columns)
    )


TRANSFORM_LOGS_BY_COMMAND_SQL = """
SELECT id, translate(name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS upper_name, dt
FROM access_logs
"""
