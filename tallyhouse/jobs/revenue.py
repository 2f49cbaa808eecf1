"""Revenue by merchant, city and period.

Order rows are not deduplicated, and a null city or merchant forms its own group unless a
report states otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.days import DayRange, validate_day_key
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.jobs.measures import (
    HIGH_REVENUE,
    MEAN_PRICE,
    ORDER_COUNT,
    REVENUE,
    sum_amounts_sql,
)
from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordering import desc
from tallyhouse.operators.percentiles import explode_percentiles, approx_percentiles
from tallyhouse.operators.windows import cume_dist, ntile, with_windows
from tallyhouse.plans.reuse import store_step
from tallyhouse.sources.warehouse import read_table, run_statement

MERCHANT_DAY_KEYS = ["dt", "city_id", "poi_id"]


def assign_merchant_quintiles(orders: DataFrame) -> DataFrame:
    """Aggregate orders by day, city and merchant, and add a quintile column, ``fifth``, where 1 has the most orders.

    Ties are broken by ascending merchant id. The top quintile's size is rounded up, so every city has a top merchant.
    """
    merchant_totals = store_step(
        aggregate_by_keys(
            orders,
            MERCHANT_DAY_KEYS,
            n_rows="count(1)",
            n_orders=ORDER_COUNT,
            amount=REVENUE,
        )
    )
    sort_keys = [desc("n_orders"), "poi_id"]
    return with_windows(
        merchant_totals,
        partition_by=["dt", "city_id"],
        order_by=sort_keys,
        fifth=ntile(5),
    )


def top_quintile_revenue(
    spark: SparkSession, data_dir: str, day: str = "20171101"
) -> DataFrame:
    """Sum one day's revenue across the top quintile of each city's merchants by order count."""
    orders = read_table(spark, data_dir, "order_facts").filter(
        col("dt") == validate_day_key(day)
    )
    top_merchants = assign_merchant_quintiles(orders).filter("fifth = 1")
    return aggregate_by_keys(
        top_merchants, [], top_amount=sum_amounts_sql("amount"), n_merchants="count(1)"
    )


TOP_QUINTILE_REVENUE_SQL = """
SELECT CAST(sum(amount) AS DECIMAL(28,2)) AS top_amount, count(*) AS n_merchants
FROM (
    SELECT sum(original_price) AS amount,
           ntile(5) OVER (PARTITION BY city_id ORDER BY count(id) DESC, poi_id NULLS FIRST) AS fifth
    FROM order_facts WHERE dt = '20171101' GROUP BY city_id, poi_id
) WHERE fifth = 1
"""


def top_quintile_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration per city and day as the revenue share of the top merchant quintile."""
    daily_city_totals = aggregate_by_keys(
        assign_merchant_quintiles(read_table(spark, data_dir, "order_facts")),
        ["dt", "city_id"],
        n_merchants="count(1)",
        n_top="count_if(fifth = 1)",
        top_amount=sum_amounts_sql("IF(fifth = 1, amount, NULL)"),
        amount=sum_amounts_sql("amount"),
    )
    return daily_city_totals.withColumn(
        "top_share", safe_divide(col("top_amount"), col("amount"))
    )


TOP_QUINTILE_BY_CITY_DAY_SQL = """
WITH ranked AS (
    SELECT dt, city_id, sum(original_price) AS revenue,
           ntile(5) OVER (PARTITION BY dt, city_id ORDER BY count(id) DESC, poi_id NULLS FIRST) AS fifth
    FROM order_facts GROUP BY dt, city_id, poi_id
)
SELECT dt, city_id, count(*) AS n_merchants, count(*) FILTER (fifth = 1) AS n_top,
       CAST(sum(revenue) FILTER (fifth = 1) AS DECIMAL(28,2)) AS top_amount,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS amount,
       CAST(top_amount AS DOUBLE) / nullif(CAST(amount AS DOUBLE), 0) AS top_share
FROM ranked GROUP BY dt, city_id
"""


def high_revenue_merchants(
    spark: SparkSession,
    data_dir: str,
    day: str = "20171101",
    threshold: Decimal | int = HIGH_REVENUE,
) -> DataFrame:
    """Return merchants whose revenue in a city exceeds ``threshold`` on the given day."""
    orders = read_table(spark, data_dir, "order_facts").filter(
        col("dt") == validate_day_key(day)
    )
    return aggregate_by_keys(orders, MERCHANT_DAY_KEYS, amount=REVENUE).filter(
        col("amount") > threshold
    )


HIGH_REVENUE_MERCHANTS_SQL = """
SELECT dt, city_id, poi_id, CAST(sum(original_price) AS DECIMAL(28,2)) AS amount
FROM order_facts WHERE dt = '20171101' GROUP BY ALL HAVING amount > 10000
"""


def merchant_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and price statistics per day, city and merchant."""
    return aggregate_by_keys(
        read_table(spark, data_dir, "order_facts"),
        MERCHANT_DAY_KEYS,
        n_orders=ORDER_COUNT,
        amount=REVENUE,
        mean_price=MEAN_PRICE,
        min_price="min(original_price)",
        max_price="max(original_price)",
    )


MERCHANT_DAY_SUMMARY_SQL = """
SELECT dt, city_id, poi_id, count(id) AS n_orders, CAST(sum(original_price) AS DECIMAL(28,2)) AS amount,
       avg(original_price) AS mean_price, min(original_price) AS min_price, max(original_price) AS max_price
FROM order_facts GROUP BY ALL
"""


def merchant_revenue_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution (``cume_dist``) of listed merchants' revenue per day and home city.

    Merchants without orders are included with a revenue of 0. Snapshots and orders are unioned and
    aggregated together, so the join input has at most one row per merchant and day.
    """
    listings = read_table(spark, data_dir, "merchant_days").selectExpr(
        "dt", "poi_id", "true AS listed"
    )
    orders = read_table(spark, data_dir, "order_facts").select(
        "dt", "poi_id", "original_price"
    )
    merchant_totals = aggregate_by_keys(
        listings.unionByName(orders, allowMissingColumns=True),
        ["dt", "poi_id"],
        listed="bool_or(listed)",
        revenue=f"coalesce({REVENUE}, 0)",
    )
    totals_with_city = merchant_totals.filter("listed").join(
        read_table(spark, data_dir, "merchants"), "poi_id"
    )
    revenues = store_step(totals_with_city.select("dt", "poi_id", "city_id", "revenue"))
    return with_windows(
        revenues,
        partition_by=["dt", "city_id"],
        order_by=["revenue"],
        standing=cume_dist(),
    )


MERCHANT_REVENUE_STANDING_SQL = """
SELECT dt, poi_id, m.city_id, CAST(sum(coalesce(original_price, 0)) AS DECIMAL(28,2)) AS revenue,
       cume_dist() OVER (PARTITION BY dt, m.city_id ORDER BY sum(coalesce(original_price, 0))) AS standing
FROM (SELECT DISTINCT dt, poi_id FROM merchant_days)
JOIN merchants m USING (poi_id)
LEFT JOIN order_facts USING (dt, poi_id)
GROUP BY dt, poi_id, m.city_id
"""


def merchant_revenue_cutoffs_approx(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Compute approximate percentiles of daily merchant revenue per city, defaulting to the quintile cutoffs."""
    priced_orders = read_table(spark, data_dir, "order_facts").filter(
        "original_price IS NOT NULL"
    )
    merchant_totals = aggregate_by_keys(
        priced_orders, MERCHANT_DAY_KEYS, amount=REVENUE
    )
    city_percentiles = approx_percentiles(
        merchant_totals, ["city_id"], "amount", [percent / 100 for percent in percents]
    )
    cutoffs = explode_percentiles(city_percentiles, percents, "cutoff")
    return cutoffs.selectExpr("city_id", "pct", "n_values AS n_totals", "cutoff")


def top_merchants_per_city(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` merchants by revenue in each delivery city, including ties, with their names.

    Spark applies the rank limit within each task before the shuffle, so only top-N candidates reach the final window.
    """
    orders = read_table(spark, data_dir, "order_facts").filter(
        "city_id IS NOT NULL AND poi_id IS NOT NULL AND original_price IS NOT NULL"
    )
    top_merchants = (
        aggregate_by_keys(orders, ["city_id", "poi_id"], amount=REVENUE)
        .selectExpr(
            "*", "rank() OVER (PARTITION BY city_id ORDER BY amount DESC) AS place"
        )
        .filter(col("place") <= top_n)
    )
    merchants_with_names = top_merchants.join(
        read_table(spark, data_dir, "merchants").select("poi_id", "poi_name"),
        "poi_id",
        "left",
    )
    return merchants_with_names.selectExpr(
        "city_id", "poi_id", "poi_name", "amount", "CAST(place AS BIGINT) AS city_rank"
    )


TOP_MERCHANTS_PER_CITY_SQL = """
SELECT t.city_id, poi_id, poi_name, amount, city_rank
FROM (
    SELECT city_id, poi_id, CAST(sum(original_price) AS DECIMAL(28,2)) AS amount,
           rank() OVER (PARTITION BY city_id ORDER BY sum(original_price) DESC) AS city_rank
    FROM order_facts
    WHERE city_id IS NOT NULL AND poi_id IS NOT NULL AND original_price IS NOT NULL
    GROUP BY city_id, poi_id
) t LEFT JOIN merchants USING (poi_id)
WHERE city_rank <= 3
"""


def period_report(
    spark: SparkSession, data_dir: str, begin: str = "20171101", end: str = "20171107"
) -> DataFrame:
    """Compute order count and revenue per city over a date range, labelled ``begin~end``."""
    period = DayRange(begin, end)
    orders = read_table(spark, data_dir, "order_facts").filter(period.covers())
    city_totals = aggregate_by_keys(
        orders, ["city_id"], n_orders=ORDER_COUNT, amount=REVENUE
    )
    return city_totals.select(lit(period.label).alias("dt_time"), "*")


PERIOD_REPORT_SQL = """
SELECT '20171101~20171107' AS dt_time, city_id, count(id) AS n_orders,
       CAST(sum(original_price) AS DECIMAL(28,2)) AS amount
FROM order_facts WHERE dt BETWEEN '20171101' AND '20171107' GROUP BY city_id
"""


NAMED_CITY_REVENUE_STATEMENT = """
SELECT c.city_id, c.city_name, o.n_orders, o.amount
FROM (
    SELECT city_id, count(id) AS n_orders, sum(original_price) AS amount
    FROM order_facts WHERE dt BETWEEN :begin AND :end GROUP BY city_id
) o, cities c
WHERE o.city_id = c.city_id
"""


def named_city_revenue(
    spark: SparkSession, data_dir: str, begin: str = "20171101", end: str = "20171107"
) -> DataFrame:
    """Return each known city's name, order count and revenue over a date range, using a parameterized SQL query."""
    return run_statement(
        spark, data_dir, NAMED_CITY_REVENUE_STATEMENT, asdict(DayRange(begin, end))
    )


NAMED_CITY_REVENUE_SQL = """
SELECT city_id, city_name, count(id) AS n_orders, CAST(sum(original_price) AS DECIMAL(28,2)) AS amount
FROM order_facts JOIN cities USING (city_id) WHERE dt BETWEEN '20171101' AND '20171107' GROUP BY ALL
"""


def province_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order count and revenue per province, excluding orders with no match in ``cities``.

    Orders are pre-aggregated by city, so the join input has one row per day and city.
    """
    orders = read_table(spark, data_dir, "order_facts")
    daily_city_totals = aggregate_by_keys(
        orders, ["dt", "city_id"], n_orders=ORDER_COUNT, amount=REVENUE
    )
    totals_with_province = skew_join(
        daily_city_totals,
        read_table(spark, data_dir, "cities").select("city_id", "province"),
        ["city_id"],
    )
    return aggregate_by_keys(
        totals_with_province,
        ["dt", "province"],
        n_orders="sum(n_orders)",
        amount=sum_amounts_sql("amount"),
    )


PROVINCE_DAILY_REVENUE_SQL = """
SELECT dt, province, count(id) AS n_orders, CAST(sum(original_price) AS DECIMAL(28,2)) AS amount
FROM order_facts JOIN cities USING (city_id) GROUP BY ALL
"""
