"""Aggregates over bounded window frames that scale to partitions of any size.

Each partition is split into blocks of consecutive positions. Rows near a block boundary are replicated
to the adjacent block so that every frame fits within one block. The replicas are dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide
from pyspark.sql.types import DateType, DecimalType, IntegralType

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordering import SortOrder
from tallyhouse.operators.windows import row_number, with_windows
from tallyhouse.plans.reuse import store_step
from tallyhouse.quoting import identifier, quote_identifiers

# Small enough for Spark's window operator to keep a block in memory.
BLOCK_POSITIONS = 2048

# Maps each supported aggregate to the function that merges its partial results.
_MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}


@dataclass(frozen=True)
class WindowFrame:
    """An aggregate function over a column, from ``preceding`` before the current row to ``following`` after it.

    Without a column, ``count`` counts rows.
    """

    function: str
    column: str | None = None
    preceding: int | Decimal = 0
    following: int | Decimal = 0

    def __post_init__(self) -> None:
        if self.preceding < 0 or self.following < 0:
            raise ValueError("a frame must include its own row")

    @property
    def aggregate(self) -> str:
        return f"{self.function}({identifier(self.column) if self.column else 1})"


def with_row_frames(
    df: DataFrame,
    *,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
    **frames: WindowFrame,
) -> DataFrame:
    """Add one column per ``ROWS`` frame. ``order_by`` should end in a tie-breaker."""
    numbered_df = with_windows(
        df, order_by=order_by, partition_by=partition_by, _position=row_number()
    )
    return _evaluate_frames_by_block(numbered_df, partition_by, frames)


def with_range_frames(
    df: DataFrame,
    *,
    order_by: str,
    partition_by: Sequence[str] = (),
    **frames: WindowFrame,
) -> DataFrame:
    """Add one column per ``RANGE`` frame, using exact offsets on an integer, decimal or date (in days) column.

    Rows with a null ``order_by`` value appear only in each other's frames. Rows with equal values share
    a frame, so it is computed once per distinct value and joined back. ``avg`` returns a double.
    """
    partial_frames, avg_columns = {}, {}
    for name, frame in frames.items():
        if frame.function == "avg":
            partial_frames |= {
                name: replace(frame, function="sum"),
                f"_n_{name}": replace(frame, function="count"),
            }
            avg_columns[name] = try_divide(
                col(identifier(name)).cast("double"), col(identifier(f"_n_{name}"))
            )
        elif frame.function in _MERGE_FUNCTIONS:
            partial_frames[name] = frame
        else:
            raise ValueError(
                f"a range frame supports avg, {', '.join(_MERGE_FUNCTIONS)}, not {frame.function}"
            )
    position_sql, scale_factor = _position(df, order_by)

    keys = [*partition_by, order_by]
    per_value_df = df.groupBy(*map(identifier, keys)).agg(
        *(expr(frame.aggregate).alias(name) for name, frame in partial_frames.items())
    )
    merge_frames = {
        name: WindowFrame(
            _MERGE_FUNCTIONS[frame.function],
            name,
            int(frame.preceding * scale_factor),
            int(frame.following * scale_factor),
        )
        for name, frame in partial_frames.items()
    }
    windowed_df = _evaluate_frames_by_block(
        per_value_df.selectExpr("*", f"CAST({position_sql} AS BIGINT) AS _position"),
        partition_by,
        merge_frames,
    )
    result_df = windowed_df.withColumns(avg_columns).select(
        *map(identifier, [*keys, *frames])
    )
    return skew_join(df, store_step(result_df), keys, "left", nulls_match=True)


def _position(df: DataFrame, column: str) -> tuple[str, int]:
    """Return SQL that converts a column to integer positions, and the scale factor it applies."""
    data_type = df.schema[column].dataType
    quoted_name = identifier(column)
    if isinstance(data_type, DateType):
        return f"unix_date({quoted_name})", 1
    if isinstance(data_type, IntegralType):
        return quoted_name, 1
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return f"{quoted_name} * {10**data_type.scale}", 10**data_type.scale
    raise ValueError(
        f"a range frame needs an integer or a date, or a decimal of up to 18 digits; {column} is neither"
    )


def _evaluate_frames_by_block(
    df: DataFrame, partition_by: Sequence[str], frames: Mapping[str, WindowFrame]
) -> DataFrame:
    """Evaluate frames over ``_position``, which must be unique within each partition."""
    max_preceding = max(frame.preceding for frame in frames.values())
    max_following = max(frame.following for frame in frames.values())
    block_size = max(BLOCK_POSITIONS, 8 * (max_preceding + max_following))
    blocks_sql = f"sequence((_position - {max_following}) DIV {block_size}, (_position + {max_preceding}) DIV {block_size})"
    window_spec = f"PARTITION BY {quote_identifiers([*partition_by, '_block'])} ORDER BY _position"
    window_columns = {
        name: expr(
            f"{frame.aggregate} OVER ({window_spec} RANGE BETWEEN {frame.preceding} PRECEDING AND {frame.following} FOLLOWING)"
        )
        for name, frame in frames.items()
    }
    return (
        df.selectExpr("*", f"explode_outer({blocks_sql}) AS _block")
        .withColumns(window_columns)
        .filter(f"_block <=> _position DIV {block_size}")
        .drop("_position", "_block")
    )
