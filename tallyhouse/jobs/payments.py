"""Reports on the payment risk-check event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.days import validate_day_key, format_epoch
from tallyhouse.functions.numbers import parse_bigint, parse_decimal
from tallyhouse.sources.warehouse import read_table

# Default monitoring filter: successful events with this method and a payment type above the threshold.
MONITORED_METHOD = "sendevent"
MONITORED_PAYTYPE_THRESHOLD = 31
RESULT_SUCCESS = 1


def is_monitored_payment_event(
    method: str = MONITORED_METHOD,
    paytype_threshold: int = MONITORED_PAYTYPE_THRESHOLD,
    result: int = RESULT_SUCCESS,
) -> Column:
    """Return a predicate matching events with the given method and result and a payment type above the threshold."""
    return (
        (col("method") == method)
        & (col("paytype") > paytype_threshold)
        & (col("result") == result)
    )


def payment_event_count(
    spark: SparkSession,
    data_dir: str,
    day: str = "20180715",
    method: str = MONITORED_METHOD,
    paytype_threshold: int = MONITORED_PAYTYPE_THRESHOLD,
    result: int = RESULT_SUCCESS,
) -> DataFrame:
    """Count one day's events with the given method and result and a payment type above the threshold."""
    events = read_table(spark, data_dir, "payment_events").filter(
        col("dt") == validate_day_key(day)
    )
    return events.filter(
        is_monitored_payment_event(method, paytype_threshold, result)
    ).selectExpr("count(1) AS n_events")


PAYMENT_EVENT_COUNT_SQL = """
SELECT count(*) AS n_events FROM payment_events
WHERE dt = '20180715' AND method = 'sendevent' AND paytype > 31 AND result = 1
"""


def convert_payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text amounts as a decimal, an integer and truncated whole units, with null where conversion fails."""
    amount_text = col("amount_text")
    amounts = read_table(spark, data_dir, "payment_events").select(
        "log_id",
        amount_text,
        parse_decimal(amount_text).alias("as_decimal"),
        parse_bigint(amount_text).alias("as_bigint"),
    )
    return amounts.selectExpr("*", "CAST(as_decimal AS BIGINT) AS whole_units")


CONVERT_PAYMENT_AMOUNTS_SQL = """
SELECT log_id, amount_text,
       CASE WHEN regexp_full_match(amount_text, ' *[+-]?[0-9]+([.][0-9]+)? *')
            THEN TRY_CAST(amount_text AS DECIMAL(18,2)) END AS as_decimal,
       CASE WHEN regexp_full_match(amount_text, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(amount_text AS BIGINT) END AS as_bigint,
       CAST(trunc(as_decimal) AS BIGINT) AS whole_units
FROM payment_events
"""


def format_payment_times(
    spark: SparkSession,
    data_dir: str,
    day_format: str = "yyyyMMdd",
    time_format: str = "yyyy-MM-dd HH:mm:ss",
    local_timezone: str = "+08:00",
) -> DataFrame:
    """Format each event's epoch seconds as a UTC day, a UTC time and a local day; out-of-range values become null."""
    epoch = col("event_epoch")
    return read_table(spark, data_dir, "payment_events").select(
        "log_id",
        epoch,
        format_epoch(epoch, day_format).alias("day_utc"),
        format_epoch(epoch, time_format).alias("time_utc"),
        format_epoch(epoch, day_format, local_timezone).alias("day_local"),
    )


FORMAT_PAYMENT_TIMES_SQL = """
SELECT log_id, event_epoch, strftime(utc, '%Y%m%d') AS day_utc, strftime(utc, '%Y-%m-%d %H:%M:%S') AS time_utc,
       strftime(utc + INTERVAL 8 HOUR, '%Y%m%d') AS day_local
FROM (
    SELECT *, make_timestamp(CASE WHEN event_epoch BETWEEN 0 AND 99999999999 THEN event_epoch END * 1000000) AS utc
    FROM payment_events
)
"""
