"""Test that results are unchanged when some map outputs of every shuffle are lost and recomputed."""

import pytest

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.windows import cume_dist, row_number, with_windows
from tests.helpers import assert_same_rows, drop_alternate_map_outputs


@pytest.mark.parametrize("shuffled", [False, True])
def test_salted_joins_and_windows_are_deterministic_on_stage_retry(
    spark, as_if_large, shuffled
):
    df = spark.range(0, 9000, 1, 6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 100) AS key"
    )
    df = df.repartition(5, "id") if shuffled else df
    for result in (
        skew_join(
            df, spark.range(100).selectExpr("id AS key", "-id AS detail"), ["key"]
        ),
        with_windows(df, order_by=["key"], share=cume_dist()),
        with_windows(df, order_by=["key", "id"], place=row_number()),
    ):
        expected = result.collect()
        drop_alternate_map_outputs(spark)
        assert_same_rows(result.collect(), expected)
        assert len(expected) == 9000
