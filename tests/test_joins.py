import pytest

from tallyhouse.operators.joins import (
    JOIN_TYPES,
    generate_self_join_pairs,
    skew_join,
    with_group_totals,
)
from tallyhouse.session import scoped_settings
from tests.helpers import assert_same_rows, largest_share, get_query_plan


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third of the rows are duplicates with key 1, and a sixth have a null key."""
    return spark.range(0, 30_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS event",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 <> 1 THEN id % 500 END AS key",
    )


@pytest.fixture(scope="module")
def details(spark):
    """Return details with INT join keys (events use BIGINT), including duplicate, missing and null keys."""
    return spark.range(420).selectExpr(
        "CAST(nullif(id % 400, 7) AS INT) AS key", "id AS detail"
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_unsalted_join(
    events, details, as_if_large, how, nulls_match
):
    result = skew_join(events, details, ["key"], how, nulls_match=nulls_match)
    join_condition = (
        events.key.eqNullSafe(details.key) if nulls_match else events.key == details.key
    )
    assert "_salt" in get_query_plan(result) and "Broadcast" not in get_query_plan(
        result
    )
    assert_same_rows(
        result, events.join(details, join_condition, how).drop(details.key)
    )


def test_salting_spreads_hot_key_across_partitions(events, details, as_if_large):
    assert largest_share(events.join(details, "key")) > 0.5
    assert largest_share(skew_join(events, details, ["key"])) < 0.25


def test_inner_join_spreads_hot_key_on_right_side(events, details, as_if_large):
    result = skew_join(details, events, ["key"])
    assert largest_share(result) < 0.25
    assert_same_rows(result, details.join(events, "key"))


def test_hot_key_on_both_sides_emits_each_pair_once(spark, as_if_large):
    left, right = (
        spark.range(600).selectExpr("IF(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    result = skew_join(left, right, ["key"])
    assert "_their_salt" in get_query_plan(result)
    assert_same_rows(result, left.join(right, "key"))


def test_uniformly_distributed_keys_are_not_salted(spark, details, as_if_large):
    assert "_salt" not in get_query_plan(
        skew_join(spark.range(30_000).toDF("key"), details, ["key"])
    )


@pytest.mark.parametrize(("threshold", "broadcasts"), [("1m", True), ("1k", False)])
def test_skew_join_respects_broadcast_threshold(
    spark, events, details, threshold, broadcasts
):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "BroadcastHashJoin" in get_query_plan(skew_join(events, details, ["key"]))
        ) == broadcasts


def test_rejects_outer_joins_incompatible_with_salting(events, details):
    with pytest.raises(ValueError, match="unknown join type"):
        skew_join(events, details, ["key"], "full")


def test_group_totals_match_window_aggregates(events, any_size):
    result = with_group_totals(events, ["key"], n="count(1)", last="max(event)")
    expected = events.selectExpr(
        "*", "count(1) OVER (PARTITION BY key)", "max(event) OVER (PARTITION BY key)"
    )
    assert_same_rows(result, expected)


def test_self_join_pairs_are_unique_and_spread_across_partitions(spark, any_size):
    df = spark.range(300).selectExpr(
        "id", "IF(id < 200, 0, nullif(id % 20, 7)) AS cell"
    )
    pairs = generate_self_join_pairs(df, ["cell"], "id", block_rows=25)
    cell_by_id = dict(df.collect())
    expected = [
        (a, cell_by_id[a], b)
        for a in cell_by_id
        for b in cell_by_id
        if a < b and cell_by_id[a] == cell_by_id[b] is not None
    ]
    assert_same_rows(pairs, expected)
    assert largest_share(pairs) < 0.7
