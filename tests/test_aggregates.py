"""Tests for exact moments, latest-record selection and writing multiple outputs from one source."""

import random
import statistics

from tallyhouse.jobs.exports import delivery_bands_to_three_sinks
from tallyhouse.operators.aggregates import compute_integer_moments, get_latest_per_key
from tallyhouse.operators.fan_out import store_distinct_values
from tallyhouse.operators.user_code import map_rows
from tests.helpers import assert_same_rows, make_df, to_tuples


def test_moments_are_exact_and_independent_of_partitioning(spark):
    rng = random.Random(4)
    groups = {
        "spread": [rng.randrange(-(2**31), 2**31) for _ in range(500)],
        "huge and close": [10**15 + rng.randrange(3) for _ in range(500)],
        "constant": [-7] * 9,
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("one", 3),
        (None, None),
    ]
    df = make_df(spark, rows, "key STRING, value BIGINT")
    first, second = (
        set(
            to_tuples(
                compute_integer_moments(
                    df.repartition(num_partitions), ["key"], "value"
                )
            )
        )
        for num_partitions in (1, 7)
    )

    stat_funcs = (statistics.mean, statistics.pvariance, statistics.variance)
    expected = [
        (key, len(values), *(float(func(values)) for func in stat_funcs))
        for key, values in groups.items()
    ]
    assert first == second
    assert_same_rows(
        first, [*expected, ("one", 1, 3.0, 0.0, None), (None, 0, None, None, None)]
    )


def test_get_latest_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        [(1, 1, 9, "old"), (1, 2, 1, "mid"), (1, 2, 2, None)],
        "id INT, batch INT, line INT, v STRING",
    )
    assert to_tuples(get_latest_per_key(df, ["id"], ["batch", "line"])) == [
        (1, 2, 2, None)
    ]


def test_store_distinct_values_overwrites_both_tables_in_one_scan(spark, database):
    tables = {"id": f"{database}.ids", "name": f"{database}.names"}
    schema = "id INT, name STRING"
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        yield row

    store_distinct_values(make_df(spark, [(9, "gone")], schema), tables)
    source_df = make_df(spark, [(1, "x"), (1, "y"), (None, "x"), (2, None)], schema)
    store_distinct_values(map_rows(source_df, count_row, schema), tables)

    assert rows_read.value == 4
    assert_same_rows(spark.table(tables["id"]), zip([1, 2, None]))
    assert_same_rows(spark.table(tables["name"]), zip(["x", "y", None]))


def test_writing_to_three_sinks_is_idempotent(spark, odd_dir, database, tmp_path):
    sinks = {
        "table": f"{database}.fast",
        "folder": str(tmp_path / "shared"),
        "local_folder": str(tmp_path / "local"),
    }
    first_run = to_tuples(delivery_bands_to_three_sinks(spark, odd_dir, **sinks))
    assert_same_rows(delivery_bands_to_three_sinks(spark, odd_dir, **sinks), first_run)
