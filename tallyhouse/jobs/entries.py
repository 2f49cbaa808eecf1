"""Reports on merchant page traffic, including organic (non-ad) traffic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.days import DayRange
from tallyhouse.functions.json_values import is_json_string, with_json_values
from tallyhouse.operators.aggregates import approx_distinct_count, aggregate_by_keys
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.sizing import spread
from tallyhouse.sources.warehouse import read_table

# Event ids of the two UI controls used to measure organic traffic.
TRACKED_EVENT_IDS = ("b_IWSaX", "b_MdbaO")

_ENTRY_ATTRIBUTES_SQL = """
    SELECT *, TRY_CAST(TRY_CAST(entry_detail AS JSON) ->> '$.attribute' AS JSON) AS attributes FROM entry_events
"""

ORGANIC_ROWS_SQL = f"""
    SELECT * FROM ({_ENTRY_ATTRIBUTES_SQL})
    WHERE entry_event_id IN ('b_IWSaX', 'b_MdbaO')
      AND coalesce(attributes ->> '$.ad', '') = ''
      AND regexp_full_match(CAST(attributes -> '$.poi_id' AS VARCHAR), '-?[0-9]+|"[0-9]+"')
      AND TRY_CAST(attributes ->> '$.poi_id' AS BIGINT) = poi_id
"""


def with_attributes(
    entries_df: DataFrame, paths: Mapping[str, str], *, scalars: bool = False
) -> DataFrame:
    """Extract ``attribute`` (an object or a JSON-encoded string) from ``entry_detail``, then ``paths`` from it."""
    parsed_df = with_json_values(
        spread(entries_df), "entry_detail", {"attribute": "attribute"}
    )
    return with_json_values(parsed_df, "attribute", paths, scalars=scalars)


def filter_organic_entries(
    entries_df: DataFrame, event_ids: Sequence[str] = TRACKED_EVENT_IDS
) -> DataFrame:
    """Keep entries with the given event ids that have no ad marker and whose JSON ``poi_id`` matches the row's.

    The ad marker must be absent, null or empty; a space or ``false`` counts as a marker. The JSON ``poi_id``
    must be an integer or a string of digits. Entries with malformed JSON are excluded.
    """
    tracked_df = entries_df.filter(col("entry_event_id").isin(*event_ids)).filter(
        "poi_id IS NOT NULL"
    )
    poi_id_is_string = is_json_string("attribute", "poi_id")
    return (
        with_attributes(tracked_df, {"_ad": "ad", "_poi": "poi_id"})
        .filter("coalesce(_ad, '') = '' AND try_cast(_poi AS BIGINT) = poi_id")
        .filter(rf"_poi RLIKE r'\A[0-9]+\z' OR NOT {poi_id_is_string}")
        .drop("attribute", "_ad", "_poi")
    )


def organic_entries(
    spark: SparkSession,
    data_dir: str,
    begin: str = "20171101",
    end: str = "20171107",
    event_ids: Sequence[str] = TRACKED_EVENT_IDS,
) -> DataFrame:
    """Count organic (non-ad) entries per day and merchant."""
    entries_df = read_table(spark, data_dir, "entry_events").filter(
        DayRange(begin, end).covers()
    )
    return aggregate_by_keys(
        filter_organic_entries(entries_df, event_ids),
        ["dt", "poi_id"],
        n_entries="count(1)",
    )


ORGANIC_ENTRIES_SQL = f"""
SELECT dt, poi_id, count(*) AS n_entries FROM ({ORGANIC_ROWS_SQL})
WHERE dt BETWEEN '20171101' AND '20171107' GROUP BY ALL
"""


def organic_entry_conversion(
    spark: SparkSession, data_dir: str, event_ids: Sequence[str] = TRACKED_EVENT_IDS
) -> DataFrame:
    """Compute the same-day conversion rate of identified organic visitors per day and merchant.

    Entries and orders are unioned and aggregated rather than joined, so partial aggregation removes duplicates
    before the shuffle.
    """
    visit_keys = ["dt", "poi_id", "user_id"]
    entries_df = filter_organic_entries(
        read_table(spark, data_dir, "entry_events").filter("user_id IS NOT NULL"),
        event_ids,
    )
    orders_df = read_table(spark, data_dir, "order_facts").filter(
        "user_id IS NOT NULL AND poi_id IS NOT NULL"
    )
    events_df = entries_df.selectExpr(*visit_keys, "false AS ordered").union(
        orders_df.selectExpr(*visit_keys, "true AS ordered")
    )
    visitors_df = aggregate_by_keys(
        events_df, visit_keys, entered="bool_or(NOT ordered)", bought="bool_or(ordered)"
    ).filter("entered")
    daily_counts_df = aggregate_by_keys(
        visitors_df,
        ["dt", "poi_id"],
        n_visitors="count(1)",
        n_buyers="count_if(bought)",
    )
    return daily_counts_df.selectExpr("*", "n_buyers / n_visitors AS conversion")


ORGANIC_ENTRY_CONVERSION_SQL = f"""
SELECT dt, poi_id, count(DISTINCT e.user_id) AS n_visitors, count(DISTINCT o.user_id) AS n_buyers,
       n_buyers / n_visitors AS conversion
FROM ({ORGANIC_ROWS_SQL}) e
LEFT JOIN (SELECT DISTINCT dt, poi_id, user_id FROM order_facts) o USING (dt, poi_id, user_id)
WHERE e.user_id IS NOT NULL GROUP BY dt, poi_id
"""


def flatten_entry_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ad marker, merchant id and slot from each entry's JSON as string columns."""
    entries_df = read_table(spark, data_dir, "entry_events").select(
        "log_id", "entry_detail"
    )
    paths = {"ad_text": "ad", "poi_text": "poi_id", "slot_text": "slot"}
    return with_attributes(entries_df, paths).select("log_id", *paths)


FLATTEN_ENTRY_ATTRIBUTES_SQL = f"""
SELECT log_id, attributes ->> '$.ad' AS ad_text, attributes ->> '$.poi_id' AS poi_text,
       attributes ->> '$.slot' AS slot_text
FROM ({_ENTRY_ATTRIBUTES_SQL})
"""


def entry_ad_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per ad marker. Markers that are objects or arrays are treated as null."""
    entries_df = read_table(spark, data_dir, "entry_events").select("entry_detail")
    return aggregate_by_keys(
        with_attributes(entries_df, {"ad_scalar": "ad"}, scalars=True),
        ["ad_scalar"],
        n_entries="count(1)",
    )


ENTRY_AD_SCALARS_SQL = f"""
SELECT CASE WHEN json_type(attributes, '$.ad') NOT IN ('OBJECT', 'ARRAY') THEN attributes ->> '$.ad' END AS ad_scalar,
       count(*) AS n_entries
FROM ({_ENTRY_ATTRIBUTES_SQL}) GROUP BY ALL
"""


def entries_with_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join entries with merchant details, handling skewed join keys."""
    entries_df = read_table(spark, data_dir, "entry_events").select(
        "log_id", "poi_id", "dt"
    )
    merchants_df = read_table(spark, data_dir, "merchants").select(
        "poi_id", "poi_name", "category", "city_id"
    )
    return skew_join(entries_df, merchants_df, ["poi_id"])


ENTRIES_WITH_MERCHANT_SQL = """
SELECT log_id, poi_id, dt, poi_name, category, city_id FROM entry_events JOIN merchants USING (poi_id)
"""


def merchant_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entry count, exact distinct visitor count, and first and last entry times per merchant.

    Pre-aggregating by merchant and user avoids skew by distributing a hot merchant across all tasks.
    """
    visitors_df = aggregate_by_keys(
        read_table(spark, data_dir, "entry_events"),
        ["poi_id", "user_id"],
        n_entries="count(1)",
        first_time="min(event_time)",
        last_time="max(event_time)",
    )
    return aggregate_by_keys(
        visitors_df,
        ["poi_id"],
        n_entries="sum(n_entries)",
        n_users="count(user_id)",
        first_entry_time="min(first_time)",
        last_entry_time="max(last_time)",
    )


MERCHANT_TRAFFIC_TOTALS_SQL = """
SELECT poi_id, count(*) AS n_entries, count(DISTINCT user_id) AS n_users,
       min(event_time) AS first_entry_time, max(event_time) AS last_entry_time
FROM entry_events GROUP BY poi_id
"""


def daily_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and approximate distinct visitors per day and event id, without shuffling user ids."""
    entries_df = read_table(spark, data_dir, "entry_events")
    approx_users_expr = approx_distinct_count("user_id")
    return aggregate_by_keys(
        entries_df,
        ["dt", "entry_event_id"],
        n_entries="count(1)",
        approx_users=approx_users_expr,
    )


def drop_reloaded_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the entry log, removing exact duplicates caused by files being loaded twice."""
    return read_table(spark, data_dir, "entry_events").distinct()


DROP_RELOADED_ENTRIES_SQL = """
SELECT DISTINCT * FROM entry_events
"""
