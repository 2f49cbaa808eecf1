"""Totals, statistics, joins and data-quality profiles of the order table."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.days import add_days, subtract_interval
from tallyhouse.jobs.measures import MEAN_PRICE, REVENUE
from tallyhouse.operators.aggregates import compute_integer_moments, aggregate_by_keys
from tallyhouse.operators.frames import WindowFrame, with_range_frames
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.percentiles import (
    DEFAULT_ACCURACY,
    bounded_percentiles,
    exact_percentiles,
    explode_percentiles,
)
from tallyhouse.operators.profiling import profile_text
from tallyhouse.sources.warehouse import read_table


def order_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the order table in one row: row count, non-null counts, revenue and price statistics."""
    return aggregate_by_keys(
        read_table(spark, data_dir, "order_facts"),
        [],
        n_rows="count(*)",
        n_ids="count(id)",
        n_prices="count(original_price)",
        n_remarks="count(remark)",
        amount=REVENUE,
        mean_price=MEAN_PRICE,
        min_price="min(original_price)",
        max_price="max(original_price)",
    )


ORDER_TABLE_TOTALS_SQL = """
SELECT count(*) AS n_rows, count(id) AS n_ids, count(original_price) AS n_prices, count(remark) AS n_remarks,
       CAST(sum(original_price) AS DECIMAL(28,2)) AS amount, avg(original_price) AS mean_price,
       min(original_price) AS min_price, max(original_price) AS max_price
FROM order_facts
"""


def delivery_time_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of delivery minutes per city, including outliers."""
    orders = read_table(spark, data_dir, "order_facts")
    city_percentiles = exact_percentiles(
        orders, ["city_id"], "delivery_minutes", [percent / 100 for percent in percents]
    )
    percentile_exprs = [
        f"percentiles[{index}] AS p{percent:d}"
        for index, percent in enumerate(percents)
    ]
    return city_percentiles.selectExpr("city_id", "n_values", *percentile_exprs)


DELIVERY_TIME_PERCENTILES_SQL = """
SELECT city_id, count(delivery_minutes) AS n_values, quantile_cont(delivery_minutes, 0.5) AS p50,
       quantile_cont(delivery_minutes, 0.9) AS p90, quantile_cont(delivery_minutes, 0.99) AS p99
FROM order_facts GROUP BY city_id
"""


def delivery_time_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of delivery times per city and channel."""
    orders = read_table(spark, data_dir, "order_facts")
    return compute_integer_moments(
        orders, ["city_id", "channel"], "delivery_minutes"
    ).withColumnRenamed("mean", "mean_minutes")


DELIVERY_TIME_VARIANCE_SQL = """
SELECT city_id, channel, count(delivery_minutes) AS n_values, avg(delivery_minutes) AS mean_minutes,
       var_pop(delivery_minutes) AS population_variance, var_samp(delivery_minutes) AS sample_variance
FROM order_facts GROUP BY ALL
"""


def price_percentiles_approx(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (50, 90, 99),
    bins: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Compute price percentiles per channel: exact for fewer than ``bins`` distinct prices, otherwise approximate."""
    priced_orders = read_table(spark, data_dir, "order_facts").filter(
        "original_price IS NOT NULL"
    )
    channel_percentiles = bounded_percentiles(
        priced_orders,
        ["channel"],
        "original_price",
        [percent / 100 for percent in percents],
        bins,
    )
    percentile_rows = explode_percentiles(channel_percentiles, percents, "price")
    return percentile_rows.selectExpr("channel", "pct", "n_values AS n_prices", "price")


def price_band_averages(
    spark: SparkSession, data_dir: str, max_price_diff: Decimal = Decimal("5.00")
) -> DataFrame:
    """For each order, average the price and delivery time of same-city orders within ``max_price_diff`` of its price."""
    return with_range_frames(
        read_table(spark, data_dir, "order_facts").select(
            "id", "city_id", "original_price", "delivery_minutes"
        ),
        partition_by=["city_id"],
        order_by="original_price",
        n_rows=WindowFrame("count", None, max_price_diff, max_price_diff),
        mean_price=WindowFrame("avg", "original_price", max_price_diff, max_price_diff),
        mean_minutes=WindowFrame(
            "avg", "delivery_minutes", max_price_diff, max_price_diff
        ),
    ).drop("delivery_minutes")


PRICE_BAND_AVERAGES_SQL = """
SELECT id, city_id, original_price, count(*) OVER band AS n_rows, avg(original_price) OVER band AS mean_price,
       avg(delivery_minutes) OVER band AS mean_minutes
FROM order_facts WINDOW band AS (
    PARTITION BY city_id ORDER BY CAST(original_price AS DECIMAL(20,2)) RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING
)
"""


def orders_with_merchant_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its merchant's same-day snapshot. Duplicate join keys on either side cause fan-out."""
    orders = read_table(spark, data_dir, "order_facts").select(
        "id", "poi_id", "dt", "original_price"
    )
    return skew_join(
        orders, read_table(spark, data_dir, "merchant_days"), ["poi_id", "dt"]
    )


ORDERS_WITH_MERCHANT_DAY_SQL = """
SELECT id, poi_id, dt, original_price, first_time, is_open FROM order_facts JOIN merchant_days USING (poi_id, dt)
"""


def orders_with_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose user opened the merchant's page that day, with the entry count and first entry time.

    Entry events are aggregated before the join to avoid fan-out for highly active users.
    """
    join_keys = ["user_id", "poi_id", "dt"]
    entries = read_table(spark, data_dir, "entry_events")
    entry_stats = aggregate_by_keys(
        entries, join_keys, n_entries="count(1)", first_entry_time="min(event_time)"
    )
    return skew_join(
        read_table(spark, data_dir, "order_facts").select("id", *join_keys),
        entry_stats,
        join_keys,
    )


ORDERS_WITH_ENTRY_COUNTS_SQL = """
SELECT id, user_id, poi_id, dt, n_entries, first_entry_time
FROM order_facts JOIN (
    SELECT user_id, poi_id, dt, count(*) AS n_entries, min(event_time) AS first_entry_time
    FROM entry_events GROUP BY ALL
) USING (user_id, poi_id, dt)
"""


def null_and_blank_profile(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("channel", "remark")
) -> DataFrame:
    """Count null, empty, blank and populated values per day in the order table's text columns."""
    return profile_text(read_table(spark, data_dir, "order_facts"), ["dt"], columns)


NULL_AND_BLANK_PROFILE_SQL = """
SELECT dt, column_name, count(*) FILTER (v IS NULL) AS n_null, count(*) FILTER (v = '') AS n_empty,
       count(*) FILTER (regexp_full_match(v, ' +')) AS n_spaces, count(*) FILTER (regexp_matches(v, '[^ ]')) AS n_other,
       n_null + n_empty AS n_missing, CAST(max(length(v)) AS INTEGER) AS max_length
FROM (
    SELECT dt, 'channel' AS column_name, channel AS v FROM order_facts
    UNION ALL SELECT dt, 'remark', remark FROM order_facts
) GROUP BY dt, column_name
"""


def shift_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's comparison dates: ``dt`` plus 7 days, and ``sub_time`` minus a week, a month and 12 hours."""
    submit_time = col("sub_time")
    return read_table(spark, data_dir, "order_facts").select(
        "id",
        "dt",
        submit_time,
        add_days(col("dt"), 7).alias("dt_plus_7"),
        subtract_interval(submit_time, 1, "week").cast("date").alias("week_before"),
        subtract_interval(submit_time, 1, "month").cast("date").alias("month_before"),
        subtract_interval(submit_time, 12, "hour").alias("hours_before"),
    )


SHIFT_ORDER_DATES_SQL = """
SELECT id, dt, sub_time, strftime(try_strptime(dt, '%Y%m%d') + INTERVAL 7 DAY, '%Y%m%d') AS dt_plus_7,
       CAST(sub_time - INTERVAL 7 DAY AS DATE) AS week_before,
       CAST(sub_time - INTERVAL 1 MONTH AS DATE) AS month_before, sub_time - INTERVAL 12 HOUR AS hours_before
FROM order_facts
"""
