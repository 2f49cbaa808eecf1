"""Tests for date, number and text functions, run in a session time zone that observes daylight saving time."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import days, numbers, text
from tallyhouse.session import scoped_settings
from tests.helpers import assert_same_rows, make_df

VALUE_COLUMN = "value"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def assert_function_output(func, data_type, expected):
        with scoped_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            df = make_df(spark, zip(expected), f"{VALUE_COLUMN} {data_type}")
            assert_same_rows(
                df.select(VALUE_COLUMN, func(col(VALUE_COLUMN))), expected.items()
            )

    return assert_function_output


@pytest.mark.parametrize(
    "day",
    [
        "2017-11-01",
        "2017111",
        "20171131",
        "20171101\n",
        "２0171101",
        "",
        None,
        20171101,
    ],
)
def test_day_range_rejects_malformed_day_keys(day):
    with pytest.raises(ValueError, match="not a day key"):
        days.DayRange(day, "20991231")


def test_day_range_rejects_end_before_begin():
    with pytest.raises(ValueError, match="ends before it begins"):
        days.DayRange("20171102", "20171101")


def test_add_days_to_day_key(check):
    expected = {
        "20240228": "20240306",
        "20171008": "20171015",
        "20230229": None,
        "2024011": None,
        "": None,
        None: None,
    }
    check(lambda day: days.add_days(day, 7), "STRING", expected)


def test_subtract_month_and_hour_intervals(check):
    check(
        lambda day: days.subtract_interval(day, 1, "month"),
        "DATE",
        {date(2024, 3, 31): datetime(2024, 2, 29), None: None},
    )
    dst_gap_case = {datetime(2017, 10, 15, 12, 30): datetime(2017, 10, 15, 0, 30)}
    check(
        lambda time: days.subtract_interval(time, 12, "hour"),
        "TIMESTAMP_NTZ",
        dst_gap_case,
    )


def test_format_epoch_seconds(check):
    expected_utc = {
        1508027400: "2017-10-15 00:30",
        0: "1970-01-01 00:00",
        -1: None,
        10**11: None,
        2**63 - 1: None,
        None: None,
    }
    check(
        lambda epoch: days.format_epoch(epoch, "yyyy-MM-dd HH:mm"),
        "BIGINT",
        expected_utc,
    )
    expected_local = {1704139200: ' Jan 2, "24" '}
    check(
        lambda epoch: days.format_epoch(epoch, ' MMM d, "yy" ', "Asia/Shanghai"),
        "BIGINT",
        expected_local,
    )


def test_is_epoch_in_day_with_utc_offset(check):
    expected = {
        1704124799: False,
        1704124800: True,
        1704211199: True,
        1704211200: False,
        -(2**63): False,
        None: None,
    }
    check(
        lambda epoch: days.is_epoch_in_day(epoch, lit("20240102"), utc_offset_hours=8),
        "BIGINT",
        expected,
    )


def test_parse_numeric_strings(check):
    tiny = "0." + "0" * 60 + "9"
    padded = "0" * 60 + "1"
    amounts = {
        " -1.005 ": Decimal("-1.01"),
        tiny: 0,
        padded: 1,
        "9" * 17: None,
        "1e2": None,
        "1\n": None,
        "": None,
    }
    check(numbers.parse_decimal, "STRING", amounts)
    check(
        numbers.parse_bigint,
        "STRING",
        {"+7": 7, padded: 1, "1.9": None, str(-(2**63)): -(2**63), str(2**63): None},
    )


def test_strict_parsing_reports_invalid_value(check):
    check(
        lambda value: numbers.parse_bigint(value, strict=True),
        "STRING",
        {"7": 7, None: None},
    )
    with pytest.raises(Exception, match="not a bigint: 1.9"):
        check(
            lambda value: numbers.parse_bigint(value, strict=True),
            "STRING",
            {"1.9": None},
        )


def test_null_empty_and_blank_string_checks(check):
    check(text.is_missing, "STRING", {None: True, "": True, " ": False, "null": False})
    check(
        text.is_spaces, "STRING", {"": False, "  ": True, "\t": False, "\u3000": False}
    )
