"""Tests that sliced windows and block-based frames match native Spark windows and avoid task skew."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.operators import windows
from tallyhouse.operators.frames import WindowFrame, with_range_frames, with_row_frames
from tallyhouse.operators.ordering import desc, to_sort_keys
from tallyhouse.operators.windows import with_windows
from tests.helpers import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_df,
    largest_share,
    get_query_plan,
    to_tuples,
)

SCHEMA = "id BIGINT, team STRING, unit INT, level INT, text STRING, time TIMESTAMP_NTZ, score DOUBLE, pay DECIMAL(18,2)"

TIE_AWARE_FUNCTIONS = {
    "rank() OVER w": windows.rank(),
    "dense_rank() OVER w": windows.dense_rank(),
    "percent_rank() OVER w": windows.percent_rank(),
    "cume_dist() OVER w": windows.cume_dist(),
    "sum(pay) OVER w": windows.running_sum("pay"),
    "sum(pay) OVER whole": windows.partition_sum("pay"),
}
ROW_BASED_FUNCTIONS = {
    "row_number() OVER w": windows.row_number(),
    "ntile(7) OVER w": windows.ntile(7),
    "ntile(5000) OVER w": windows.ntile(5000),
    "sum(pay) OVER so_far": windows.running_sum_by_row("pay"),
    "sum(pay) OVER from_here": windows.remaining_sum("pay"),
}


@pytest.fixture(scope="module")
def staff(spark):
    rng = random.Random(3)
    column_values = [
        [None, "", *["big"] * 30, *map(str, range(40))],
        [None, 1, 1, 2],
        [None, *[50] * 40, *range(80)],
        EDGE_CASE_TEXTS[:-1],
        [
            None,
            *(
                datetime(2017, 10, 15, 0, 30) + timedelta(microseconds=offset)
                for offset in range(9)
            ),
        ],
        [None, float("nan"), float("inf"), -0.0, 0.0, 0.1, -1e300],
        [
            None,
            None,
            None,
            Decimal("0.01"),
            Decimal("-5"),
            Decimal("9999999999999999.99"),
        ],
    ]
    return make_df(
        spark,
        [(row_id, *map(rng.choice, column_values)) for row_id in range(1500)],
        SCHEMA,
    )


def run_native_window_query(df, partition_by, order_by, expressions):
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    window_spec = f"{partition_clause} ORDER BY {', '.join(key.sql for key in to_sort_keys(order_by))}"
    named_windows = {
        "w": window_spec,
        "whole": partition_clause,
        "so_far": f"{window_spec} ROWS UNBOUNDED PRECEDING",
        "from_here": f"{window_spec} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING",
    }
    definitions = ", ".join(
        f"{name} AS ({definition})" for name, definition in named_windows.items()
    )
    return df.sparkSession.sql(
        f"SELECT *, {', '.join(expressions)} FROM {{rows}} WINDOW {definitions}",
        rows=df,
    )


def assert_matches_native(df, partition_by, order_by, functions):
    named_functions = {
        f"result{i}": function for i, function in enumerate(functions.values())
    }
    result = with_windows(
        df, partition_by=partition_by, order_by=order_by, **named_functions
    )
    assert_same_rows(
        result, run_native_window_query(df, partition_by, order_by, functions)
    )
    return result


@pytest.mark.parametrize(
    ("partition_by", "order_by"),
    [
        ([], ["level"]),
        ([], [desc("text"), desc("pay")]),
        (["team"], [desc("level")]),
        (["team"], [desc("score")]),
        (["team", "unit"], [desc("time"), desc("unit")]),
    ],
)
@pytest.mark.parametrize("separate_ties", [False, True])
def test_sliced_partitions_match_native_windows(
    staff, as_if_large, partition_by, order_by, separate_ties
):
    if separate_ties:
        result = assert_matches_native(
            staff,
            partition_by,
            [*order_by, "id"],
            ROW_BASED_FUNCTIONS | TIE_AWARE_FUNCTIONS,
        )
    else:
        result = assert_matches_native(
            staff, partition_by, order_by, TIE_AWARE_FUNCTIONS
        )
    assert "_slice" in get_query_plan(result)


def test_small_partitions_are_not_sliced(staff):
    result = assert_matches_native(
        staff, ["team"], ["level", "id"], ROW_BASED_FUNCTIONS | TIE_AWARE_FUNCTIONS
    )
    assert get_query_plan(result).count(
        "Exchange hashpartitioning(team"
    ) >= 1 and "_slice" not in get_query_plan(result)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_empty_and_tiny_inputs_match_native_windows(staff, size):
    assert_matches_native(
        staff.filter(f"id < {size}"),
        [],
        ["id"],
        ROW_BASED_FUNCTIONS | TIE_AWARE_FUNCTIONS,
    )


def test_result_types_do_not_depend_on_query_plan(staff, any_size):
    functions = {
        "n": windows.rank(),
        "share": windows.cume_dist(),
        "tile": windows.ntile(2),
        "total": windows.remaining_sum("pay"),
    }
    result = with_windows(staff, partition_by=["team"], order_by=["id"], **functions)
    assert result.dtypes[-4:] == [
        ("n", "bigint"),
        ("share", "double"),
        ("tile", "int"),
        ("total", "decimal(28,2)"),
    ]


def test_duplicate_rows_get_consecutive_row_numbers(spark):
    duplicates_df = spark.range(3000).selectExpr("id % 3 AS value")
    numbered_df = with_windows(
        duplicates_df, order_by=["value"], place=windows.row_number()
    )
    assert sorted(to_tuples(numbered_df)) == [(i // 1000, i + 1) for i in range(3000)]


@pytest.mark.parametrize("partition_by", [[], ["team"]])
def test_skewed_partitions_and_large_ties_are_split_across_tasks(
    spark, as_if_large, partition_by
):
    df = spark.range(60_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 999) AS team", "IF(id % 2 = 0, 7, id) AS level"
    )
    cume_dist_df = with_windows(
        df, partition_by=partition_by, order_by=["level"], share=windows.cume_dist()
    )
    row_frame_df = with_row_frames(
        df,
        partition_by=partition_by,
        order_by=["level", "id"],
        total=WindowFrame("sum", "id", 3, 1),
    )
    row_number_df = with_windows(
        df,
        partition_by=partition_by,
        order_by=["level", "id"],
        place=windows.row_number(),
    )
    assert max(map(largest_share, (cume_dist_df, row_frame_df, row_number_df))) < 1 / 3


@pytest.mark.parametrize("partition_by", [[], ["team"]])
def test_row_frames_span_block_boundaries(spark, any_size, partition_by):
    level_expr = "IF(id % 50 < 12, NULL, id * 7 % 101) AS level"
    df = spark.range(9000).selectExpr("id", "nullif(id % 2, 0) AS team", level_expr)
    window_spec = f"{'PARTITION BY team' if partition_by else ''} ORDER BY id DESC"
    result = with_row_frames(
        df,
        partition_by=partition_by,
        order_by=[desc("id")],
        trailing=WindowFrame("sum", "level", preceding=3),
        around=WindowFrame("count", preceding=5, following=5),
        ahead=WindowFrame("avg", "level", following=2),
    )
    expected = df.selectExpr(
        "*",
        f"sum(level) OVER ({window_spec} ROWS 3 PRECEDING)",
        f"count(1) OVER ({window_spec} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)",
        f"avg(level) OVER ({window_spec} ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)",
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("partition_by", [[], ["team"]])
def test_range_frames_span_block_boundaries(spark, any_size, partition_by):
    level_expr = "IF(id % 9 = 0, NULL, id * 7 % 9001 - 4500) AS level"
    df = spark.range(12_000).selectExpr("id", "nullif(id % 2, 0) AS team", level_expr)
    window_spec = f"{'PARTITION BY team' if partition_by else ''} ORDER BY level"
    result = with_range_frames(
        df,
        partition_by=partition_by,
        order_by="level",
        n=WindowFrame("count", None, 5, 5),
        top=WindowFrame("max", "id", 9, 0),
    )
    expected = df.selectExpr(
        "*",
        f"count(1) OVER ({window_spec} RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)",
        f"max(id) OVER ({window_spec} RANGE 9 PRECEDING)",
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("partition_by", [[], ["team"]])
def test_running_sum_by_group_spans_slices(staff, any_size, partition_by):
    running_total = windows.running_sum_by_group("pay", n_keys=1)
    result = with_windows(
        staff,
        partition_by=partition_by,
        order_by=[desc("level"), "id"],
        through=running_total,
    )
    assert_same_rows(
        result,
        run_native_window_query(
            staff, partition_by, [desc("level")], ["sum(pay) OVER w"]
        ),
    )


def test_range_frame_over_dates_uses_day_offsets(spark):
    days = [
        date(2017, 10, 31),
        date(2017, 11, 1),
        date(2017, 11, 1),
        date(2017, 11, 7),
        None,
    ]
    result = with_range_frames(
        make_df(spark, zip(days), "day DATE"),
        order_by="day",
        week=WindowFrame("count", preceding=6),
    )
    assert_same_rows(result, zip(days, [1, 3, 3, 3, 1]))


def test_invalid_window_specs_raise_value_error(staff):
    with pytest.raises(ValueError, match="needs an order"):
        with_windows(staff, order_by=[], place=windows.row_number())
    with pytest.raises(ValueError, match="at least one tile"):
        windows.ntile(0)
    with pytest.raises(ValueError, match="its own row"):
        WindowFrame("sum", "pay", preceding=-1)
    with pytest.raises(ValueError, match="integer or a date"):
        with_range_frames(staff, order_by="score", n=WindowFrame("count"))
    with pytest.raises(ValueError, match="not median"):
        with_range_frames(staff, order_by="level", middle=WindowFrame("median", "pay"))
