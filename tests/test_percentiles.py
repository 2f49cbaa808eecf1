"""Test exact percentiles against NumPy and approximate aggregates against their error bounds."""

import math
import random

import numpy as np
import pytest

from tallyhouse.jobs.entries import daily_visitors_approx
from tallyhouse.jobs.orders import price_percentiles_approx
from tallyhouse.jobs.revenue import merchant_revenue_cutoffs_approx
from tallyhouse.operators.aggregates import approx_distinct_count, aggregate_by_keys
from tallyhouse.operators.percentiles import (
    bounded_percentiles,
    exact_percentiles,
    approx_percentiles,
)
from tests.helpers import run_duckdb_query, make_df, to_tuples

FRACTIONS = [0, 0.001, 1 / 3, 0.5, 0.99, 1]


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(2)
    return {
        "four": [1, 2, 3, 4, None],
        "one": [-7],
        "none": [None],
        None: [rng.choice([5, 5, 5, rng.randrange(100)]) for _ in range(3000)],
        "wide": [rng.randrange(-(10**9), 10**9) for _ in range(30_000)],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    return make_df(
        spark,
        [(key, value) for key, group in groups.items() for value in group],
        "key STRING, value INT",
    )


def sorted_non_null_values(values):
    return sorted(float(value) for value in values if value is not None)


@pytest.mark.parametrize("percentiles", [exact_percentiles, bounded_percentiles])
def test_percentiles_use_linear_interpolation(values, groups, any_size, percentiles):
    result = {
        key: stats
        for key, *stats in to_tuples(percentiles(values, ["key"], "value", FRACTIONS))
    }
    assert result.keys() == groups.keys()
    count, actual = result.pop("none")
    assert count == 0 and not any(actual or [])
    for key, (count, actual) in result.items():
        non_null = sorted_non_null_values(groups[key])
        assert count == len(non_null)
        if key == "wide" and percentiles is bounded_percentiles:
            low, high = (
                np.quantile(non_null, np.clip(np.add(FRACTIONS, offset), 0, 1))
                for offset in (-0.001, 0.001)
            )
            assert (
                all(low <= actual)
                and all(actual <= high)
                and set(actual) <= set(non_null)
            )
        else:
            assert actual == pytest.approx(np.quantile(non_null, FRACTIONS), rel=1e-12)


@pytest.mark.parametrize(("bins", "median"), [(5, 2.5), (4, 2.0)])
def test_switches_to_sketch_at_distinct_value_threshold(spark, bins, median):
    assert to_tuples(bounded_percentiles(spark.range(1, 5), [], "id", [0.5], bins)) == [
        (4, [median])
    ]


@pytest.mark.parametrize("fractions", [[], [1.01], [-0.5]])
def test_rejects_empty_or_out_of_range_fractions(values, fractions):
    with pytest.raises(ValueError, match="from 0 to 1"):
        approx_percentiles(values, [], "value", fractions)


def test_price_percentiles_are_exact_at_low_cardinality(spark, data_dir):
    sql = "SELECT channel, list(original_price) FROM order_facts WHERE original_price IS NOT NULL GROUP BY 1"
    prices = {
        channel: sorted_non_null_values(group)
        for channel, group in to_tuples(run_duckdb_query(data_dir, sql))
    }
    result = to_tuples(price_percentiles_approx(spark, data_dir))
    assert len(result) == len({row[:2] for row in result}) == 3 * len(prices)
    for channel, percent, count, price in result:
        assert (count, price) == (
            len(prices[channel]),
            pytest.approx(np.percentile(prices[channel], percent)),
        )


def test_revenue_cutoffs_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT city_id, list(total) FROM (
        SELECT city_id, sum(original_price) AS total FROM order_facts GROUP BY dt, city_id, poi_id
    ) WHERE total IS NOT NULL GROUP BY 1"""
    totals = {
        city: sorted_non_null_values(group)
        for city, group in to_tuples(run_duckdb_query(data_dir, sql))
    }
    result = to_tuples(merchant_revenue_cutoffs_approx(spark, data_dir))
    assert len(result) == len({row[:2] for row in result}) == 4 * len(totals)
    for city, percent, count, cutoff in result:
        min_rank = max(1, math.floor((percent / 100 - 0.001) * count))
        max_rank = min(count, math.ceil((percent / 100 + 0.001) * count + 1))
        assert (
            count == len(totals[city])
            and totals[city][min_rank - 1] <= cutoff <= totals[city][max_rank - 1]
        )


def test_daily_visitors_are_within_five_percent(spark, data_dir):
    sql = "SELECT dt, entry_event_id, count(*), count(DISTINCT user_id) FROM entry_events GROUP BY ALL"
    exact = {row[:2]: row[2:] for row in to_tuples(run_duckdb_query(data_dir, sql))}
    result = to_tuples(daily_visitors_approx(spark, data_dir))
    assert len(result) == len(exact)
    for day, event_id, n_entries, estimate in result:
        assert (n_entries, estimate) == (
            exact[day, event_id][0],
            pytest.approx(exact[day, event_id][1], rel=0.05),
        )


def test_large_distinct_counts_are_within_five_percent(spark):
    df = spark.range(1, 2**20).selectExpr(
        "floor(log2(id + 0.5)) AS power", "nullif(id, 1) AS visitor"
    )
    estimates = dict(
        to_tuples(aggregate_by_keys(df, ["power"], n=approx_distinct_count("visitor")))
    )
    assert estimates == {0: 0} | {
        power: pytest.approx(2**power, rel=0.05) for power in range(1, 20)
    }
