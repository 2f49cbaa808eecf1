"""Helpers for day keys (``yyyyMMdd`` strings), epoch seconds and wall-clock timestamps.

Spark's ``date_format``, ``date_trunc`` and ``from_unixtime`` depend on the session time zone, even
for ``timestamp_ntz`` values. The functions in this module do not.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    hour,
    lit,
    replace,
    struct,
    substring,
    timestamp_add,
    timestamp_seconds,
    to_csv,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400

# Larger epoch values are past the year 5000 and are almost certainly in milliseconds.
MAX_VALID_EPOCH = 99_999_999_999

TIME_UNITS = (
    "year",
    "quarter",
    "month",
    "week",
    "day",
    "hour",
    "minute",
    "second",
    "microsecond",
)


def validate_day_key(day_key: str) -> str:
    """Return the day key unchanged, or raise ``ValueError`` if it is not a valid ``yyyyMMdd`` date."""
    if not (isinstance(day_key, str) and re.fullmatch(r"[0-9]{8}", day_key)):
        raise ValueError(f"{day_key!r} is not a day key written yyyyMMdd")
    try:
        date.fromisoformat(day_key)
    except ValueError as error:
        raise ValueError(f"{day_key!r} is not a day key: {error}") from None
    return day_key


def shift_day_key(day_key: str, days: int = 1) -> str:
    """Shift a day key forward by ``days``, or backward if negative."""
    return (
        (date.fromisoformat(validate_day_key(day_key)) + timedelta(days))
        .isoformat()
        .replace("-", "")
    )


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of day keys from ``begin`` to ``end``."""

    begin: str
    end: str

    def __post_init__(self) -> None:
        if validate_day_key(self.begin) > validate_day_key(self.end):
            raise ValueError(f"the range {self.label} ends before it begins")

    @property
    def label(self) -> str:
        return f"{self.begin}~{self.end}"

    def covers(self, column: str = "dt") -> Column:
        """Return a range filter as a plain string comparison, allowing partition pruning and predicate pushdown."""
        return col(column).between(self.begin, self.end)


ALL_DAYS = DayRange("00010101", "99991231")


def to_day_key(timestamp: Column) -> Column:
    """Convert a date or ``timestamp_ntz`` to a day key."""
    return replace(timestamp.cast("date").cast("string"), lit("-"))


def day_key_to_date(day_key: Column) -> Column:
    """Parse a day key as a date, returning null if it is invalid."""
    iso_date = concat_ws(
        "-",
        substring(day_key, 1, 4),
        substring(day_key, 5, 2),
        substring(day_key, 7, 2),
    )
    return when(day_key.rlike(r"\A[0-9]{8}\z"), iso_date.try_cast("date"))


def add_days(day_key: Column, days: int) -> Column:
    """Add ``days`` to a day key, returning null if the key is invalid."""
    return to_day_key(date_add(day_key_to_date(day_key), days))


def subtract_interval(timestamp: Column, amount: int, unit: str) -> Column:
    """Subtract an interval from a date or ``timestamp_ntz``, returning a ``timestamp_ntz``.

    If the target month is too short, the result is clamped to its last day.
    """
    if unit not in TIME_UNITS:
        raise ValueError(
            f"unknown unit {unit!r}; choose one of {', '.join(TIME_UNITS)}"
        )
    return timestamp_add(unit, lit(-amount), timestamp.cast("timestamp_ntz"))


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return timestamp_add(
        "hour", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def is_epoch_in_day(
    epoch: Column, day_key: Column, utc_offset_hours: float = 0
) -> Column:
    """Check whether epoch seconds fall within a day. ``epoch`` is only compared, so it cannot overflow."""
    start_epoch = unix_date(day_key_to_date(day_key)).cast(
        "bigint"
    ) * SECONDS_PER_DAY - round(utc_offset_hours * 3600)
    return (epoch >= start_epoch) & (epoch < start_epoch + SECONDS_PER_DAY)


def format_epoch(epoch: Column, pattern: str, time_zone: str = "UTC") -> Column:
    """Format epoch seconds with a Spark datetime pattern, in a named time zone or an offset such as ``+08:00``.

    Returns null for negative or implausibly large values. Uses ``to_csv`` because it accepts an explicit
    time zone.
    """
    timestamp = timestamp_seconds(epoch)
    options = {
        "timestampFormat": pattern,
        "timeZone": time_zone,
        "sep": "\x01",
        "quote": "\x02",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return when(epoch.between(0, MAX_VALID_EPOCH), to_csv(struct(timestamp), options))
