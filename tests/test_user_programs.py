"""Tests for running external commands and Python functions as job steps."""

from datetime import date

import pytest

from tallyhouse.operators.commands import Command, map_reduce, transform
from tallyhouse.operators.ordering import desc
from tallyhouse.operators.user_code import OUTPUT_BATCH_ROWS, map_rows, reduce_groups
from tallyhouse.session import scoped_settings
from tests.helpers import EDGE_CASE_TEXTS, assert_same_rows, make_df


def test_edge_case_strings_round_trip_through_command(spark):
    schema = "head STRING, day DATE, tail STRING"
    rows = [
        (text, day, text)
        for text in EDGE_CASE_TEXTS
        for day in (None, date(2017, 10, 15))
    ]
    assert_same_rows(
        transform(make_df(spark, rows, schema), Command("cat", schema)), rows
    )


def test_command_can_drop_and_add_rows(spark):
    command = Command("while read -r n; do seq 1 ${n}; done", "n INT")
    assert_same_rows(transform(spark.range(3), command), [(1,), (1,), (2,)])


@pytest.mark.parametrize(
    "command_line", ["cat; exit 3", "no-such-program", "cat > /dev/null; kill -9 $$"]
)
def test_command_failure_fails_job(spark, command_line):
    with pytest.raises(Exception, match="Subprocess exited|Broken pipe|Stream closed"):
        transform(spark.range(10), Command(command_line, "n INT")).collect()


def test_reducer_input_is_grouped_by_key(spark):
    mapper = Command.python(
        spark,
        "import sys\nfor line in sys.stdin: print(int(line) % 7 or r'\\N')",
        "key INT",
    )
    reducer = Command(
        r"""uniq -c | while read -r n key; do printf '%s\t%s\n' "$key" "$n"; done""",
        "key INT, n INT",
    )
    assert_same_rows(
        map_reduce(spark.range(700), mapper, reducer, ["key"]),
        [(key or None, 100) for key in range(7)],
    )


def test_map_rows_emits_zero_or_more_rows_per_input(spark):
    def repeat_row(row):
        return ((row.n, i, None) for i in range(row.n))

    counts = [0, 1, 2 * OUTPUT_BATCH_ROWS + 1]
    result = map_rows(
        make_df(spark, zip(counts), "n INT"), repeat_row, "n INT, at INT, no DATE"
    )
    assert_same_rows(result, [(n, i, None) for n in counts for i in range(n)])


def test_map_rows_preserves_nulls_and_large_integers(spark):
    rows = [(text, number) for text in EDGE_CASE_TEXTS for number in (None, 2**63 - 1)]
    schema = "text STRING, n BIGINT"
    assert_same_rows(
        map_rows(make_df(spark, rows, schema), lambda row: [row], schema), rows
    )


def test_reduce_groups_preserves_grouping_and_order_across_arrow_batches(spark):
    def summarize_group(key, rows):
        ids = [row.id for row in rows]
        yield *key, len(ids), ids == sorted(ids, reverse=True)

    df = spark.range(1200).selectExpr("id", "nullif(id % 2, 0) AS a", "id % 3 AS b")
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        output_schema = "a INT, b INT, n INT, ordered BOOLEAN"
        result = reduce_groups(
            df, summarize_group, output_schema, keys=["a", "b"], order_by=[desc("id")]
        )
        assert_same_rows(
            result, [(a, b, 200, True) for a in (None, 1) for b in range(3)]
        )
