"""Merchant reports: sign-ups, penetration, geohash cells and display labels."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.functions.days import DayRange, add_days, shift_day_key, is_epoch_in_day
from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.joins import generate_self_join_pairs, with_group_totals
from tallyhouse.sources.warehouse import read_table

_SIGNED_THAT_DAY_SQL = "floor(first_time / 86400) = CAST(strptime(dt, '%Y%m%d') AS DATE) - DATE '1970-01-01'"


def first_signup_flag(
    spark: SparkSession, data_dir: str, utc_offset_hours: float = 0.0
) -> DataFrame:
    """Return every snapshot row, with ``first_signup_poi_id`` set only on the day of the merchant's first contract.

    Timestamps stored as 0 or in milliseconds are not corrected, so they do not match the snapshot day.
    """
    is_signup_day = is_epoch_in_day(col("first_time"), col("dt"), utc_offset_hours)
    signup_poi_id = when(is_signup_day, col("poi_id")).alias("first_signup_poi_id")
    return read_table(spark, data_dir, "merchant_days").select(
        "dt", "poi_id", signup_poi_id
    )


FIRST_SIGNUP_FLAG_SQL = f"""
SELECT dt, poi_id, CASE WHEN {_SIGNED_THAT_DAY_SQL} THEN poi_id END AS first_signup_poi_id FROM merchant_days
"""


def new_merchants_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed merchants, new sign-ups and cumulative sign-ups per day and home city.

    Merchants missing from the master table are grouped under a null city. The running total is computed
    after aggregation, over one row per city and day.
    """
    listings = aggregate_by_keys(
        first_signup_flag(spark, data_dir),
        ["dt", "poi_id"],
        is_new="count(first_signup_poi_id) > 0",
    )
    listings_with_city = listings.join(
        read_table(spark, data_dir, "merchants"), "poi_id", "left"
    )
    daily_city_counts = aggregate_by_keys(
        listings_with_city,
        ["dt", "city_id"],
        n_listed="count(1)",
        n_new="count_if(is_new)",
    )
    return daily_city_counts.selectExpr(
        "*", "sum(n_new) OVER (PARTITION BY city_id ORDER BY dt) AS n_new_so_far"
    )


NEW_MERCHANTS_PER_CITY_DAY_SQL = f"""
SELECT *, CAST(sum(n_new) OVER (PARTITION BY city_id ORDER BY dt) AS BIGINT) AS n_new_so_far
FROM (
    SELECT dt, city_id, count(DISTINCT poi_id) AS n_listed,
           count(DISTINCT poi_id) FILTER ({_SIGNED_THAT_DAY_SQL}) AS n_new
    FROM merchant_days LEFT JOIN merchants USING (poi_id) GROUP BY dt, city_id
)
"""


def merchant_penetration(
    spark: SparkSession, data_dir: str, begin: str = "20171101", end: str = "20171107"
) -> DataFrame:
    """Compute the share of each city's listed merchants that received an order in the date range."""
    period = DayRange(begin, end)
    listings = read_table(spark, data_dir, "merchant_days").filter(period.covers())
    orders = read_table(spark, data_dir, "order_facts").filter(period.covers())
    listings_and_orders = listings.selectExpr("poi_id", "false AS ordered").union(
        orders.selectExpr("poi_id", "true AS ordered")
    )
    merchant_flags = aggregate_by_keys(
        listings_and_orders,
        ["poi_id"],
        listed="bool_or(NOT ordered)",
        active="bool_or(ordered)",
    )
    listings_with_city = merchant_flags.filter("listed").join(
        read_table(spark, data_dir, "merchants"), "poi_id"
    )
    city_counts = aggregate_by_keys(
        listings_with_city,
        ["city_id"],
        n_listed="count(1)",
        n_active="count_if(active)",
    )
    return city_counts.select(
        lit(period.label).alias("dt_time"),
        "*",
        expr("n_active / n_listed AS penetration"),
    )


MERCHANT_PENETRATION_SQL = """
SELECT '20171101~20171107' AS dt_time, city_id, count(*) AS n_listed,
       count(*) FILTER (poi_id IN (SELECT poi_id FROM order_facts WHERE dt BETWEEN '20171101' AND '20171107'))
           AS n_active,
       n_active / n_listed AS penetration
FROM merchants WHERE poi_id IN (SELECT poi_id FROM merchant_days WHERE dt BETWEEN '20171101' AND '20171107')
GROUP BY city_id
"""


def merchant_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that were added, removed, opened or closed by joining consecutive daily snapshots.

    Days with no snapshot for the previous calendar day are skipped.
    """
    snapshots = read_table(spark, data_dir, "merchant_days")
    days = sorted(day for (day,) in snapshots.select("dt").distinct().collect())
    comparable_days = [
        day
        for previous_day, day in pairwise(days)
        if shift_day_key(previous_day) == day
    ]

    state_expr = "CASE bool_or(is_open) WHEN true THEN 'open' WHEN false THEN 'closed' ELSE 'unknown' END"
    current_states = aggregate_by_keys(
        snapshots, ["dt", "poi_id"], state_after=state_expr
    )
    previous_states = current_states.withColumn(
        "dt", add_days(col("dt"), 1)
    ).withColumnRenamed("state_after", "state_before")
    transitions = previous_states.join(current_states, ["dt", "poi_id"], "full").fillna(
        "absent", ["state_before", "state_after"]
    )
    return transitions.filter(col("dt").isin(comparable_days)).filter(
        "state_before <> state_after"
    )


MERCHANT_DAY_CHANGES_SQL = """
WITH states AS (
    SELECT CAST(strptime(dt, '%Y%m%d') AS DATE) AS day, poi_id,
           CASE WHEN bool_or(is_open) THEN 'open' WHEN count(is_open) > 0 THEN 'closed' ELSE 'unknown' END AS state
    FROM merchant_days GROUP BY dt, poi_id
), pairs AS (
    SELECT coalesce(b.day, a.day + 1) AS day, coalesce(a.poi_id, b.poi_id) AS poi_id,
           coalesce(a.state, 'absent') AS state_before, coalesce(b.state, 'absent') AS state_after
    FROM states a FULL JOIN states b ON a.poi_id = b.poi_id AND a.day + 1 = b.day
)
SELECT strftime(day, '%Y%m%d') AS dt, poi_id, state_before, state_after FROM pairs
WHERE state_before <> state_after AND day IN (SELECT day FROM states) AND day - 1 IN (SELECT day FROM states)
"""


def merchants_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant with the merchant count of its geohash cell. Null and empty geohashes are separate groups."""
    merchants = read_table(spark, data_dir, "merchants").select("poi_id", "geohash")
    return with_group_totals(merchants, ["geohash"], all_poi_num="count(1)")


MERCHANTS_PER_CELL_SQL = """
SELECT poi_id, geohash, count(*) OVER (PARTITION BY geohash) AS all_poi_num FROM merchants
"""


def neighbour_merchant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of merchants that share a non-empty geohash, with their categories."""
    geocoded_merchants = (
        read_table(spark, data_dir, "merchants")
        .filter("geohash <> ''")
        .select("poi_id", "geohash", "category")
    )
    pairs = generate_self_join_pairs(geocoded_merchants, ["geohash"], "poi_id")
    return pairs.select("poi_id_a", "poi_id_b", "geohash", "category_a", "category_b")


NEIGHBOUR_MERCHANT_PAIRS_SQL = """
SELECT a.poi_id AS poi_id_a, b.poi_id AS poi_id_b, geohash, a.category AS category_a, b.category AS category_b
FROM merchants a JOIN merchants b USING (geohash) WHERE a.poi_id < b.poi_id AND geohash <> ''
"""


def merchant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's non-null display name, ``name;geohash`` label and name length."""
    return read_table(spark, data_dir, "merchants").selectExpr(
        "poi_id",
        "coalesce(poi_name, category, 'unknown') AS display_name",
        "concat(poi_name, ';', geohash) AS label",
        "length(poi_name) AS name_length",
    )


MERCHANT_LABELS_SQL = """
SELECT poi_id, coalesce(poi_name, category, 'unknown') AS display_name, poi_name || ';' || geohash AS label,
       CAST(length(poi_name) AS INTEGER) AS name_length
FROM merchants
"""
