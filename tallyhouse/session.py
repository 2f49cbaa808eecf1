"""Spark session creation and configuration.

Every job also runs on a caller-provided session; none depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sketch and set aggregates would otherwise fall back to sort-based aggregation beyond 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply settings for the duration of a ``with`` block, then restore the previous values.

    Spark reads them when an action runs, so the action itself must be inside the block.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_size_setting(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``10MB``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)i?b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
