"""Test that jobs with unspecified row placement preserve all rows and their ordering guarantees."""

import os
from collections import defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import exports
from tallyhouse.jobs.small_files import compact_database_tables, compact_small_files
from tallyhouse.jobs.statuses import JSON_STATUS_FILTER_SQL, preview_matching_rows
from tallyhouse.jobs.storage import bucket_orders_by_user
from tallyhouse.jobs.upkeep import superseded_table_files
from tallyhouse.operators.ordering import desc
from tallyhouse.operators.paging import MAX_SHALLOW_ROWS, page
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    get_query_plan,
    to_tuples,
    write_warehouse,
)


def nulls_first_key(values):
    return [(value is not None, value) for value in values]


def group_rows_by_shard(df):
    """Return each shard's rows in stored order. The first two columns must be the shard and the row's position."""
    shards = defaultdict(list)
    for shard, position, *row in sorted(to_tuples(df), key=lambda row: row[:2]):
        shards[shard].append(tuple(row))
        assert position == len(shards[shard])
    assert len(shards) > 1
    return list(shards.values())


def read_rows_by_file(directory):
    return [
        rows
        for path in sorted(directory.glob("*.parquet"))
        if (rows := to_tuples(pq.ParquetFile(path).read()))
    ]


def assert_one_shard_per_key(key_shard_pairs):
    pairs = set(key_shard_pairs)
    assert (
        len(pairs) == len({key for key, _ in pairs})
        and len({shard for _, shard in pairs}) > 1
    )


def test_sorted_export_is_globally_ordered_across_balanced_files(
    spark, odd_dir, tmp_path
):
    numbered_rows = sorted(
        to_tuples(exports.export_orders_sorted(spark, odd_dir, str(tmp_path), files=8))
    )
    files = read_rows_by_file(tmp_path)
    assert [row for rows in files for row in rows] == [row[1:] for row in numbered_rows]
    assert max(map(len, files)) < len(numbered_rows) / 4


def test_rows_are_sorted_within_each_file(spark, data_dir, tmp_path):
    files = group_rows_by_shard(
        exports.sort_within_files(spark, data_dir, str(tmp_path))
    )
    assert files == read_rows_by_file(tmp_path)
    assert all(
        rows == sorted(rows, key=lambda row: nulls_first_key(row[1:])) for rows in files
    )
    assert_same_rows(
        sum(files, []),
        run_duckdb_query(data_dir, "SELECT log_id, event_epoch FROM payment_events"),
    )


def test_user_events_are_written_to_one_file_in_time_order(spark, data_dir, tmp_path):
    files = group_rows_by_shard(
        exports.user_timelines_in_files(spark, data_dir, str(tmp_path))
    )
    assert files == read_rows_by_file(tmp_path)
    assert all(
        rows == sorted(rows, key=lambda row: nulls_first_key([row[2], row[0]]))
        for rows in files
    )
    assert_one_shard_per_key(
        (row[1], shard) for shard, rows in enumerate(files) for row in rows
    )
    assert_same_rows(
        sum(files, []),
        run_duckdb_query(
            data_dir, "SELECT log_id, user_id, event_time FROM entry_events"
        ),
    )


def test_skewed_user_is_split_across_balanced_files(spark, tmp_path):
    entries = [
        (i, i if i % 3 else 3000, 7, None, None, None, "20171101") for i in range(6000)
    ]
    data_dir = write_warehouse(tmp_path / "data", {"entry_events": entries})
    exports.user_timelines_across_files(
        spark, data_dir, str(tmp_path / "timelines"), files=12
    )
    files = read_rows_by_file(tmp_path / "timelines")
    assert sum(files, []) == sorted(
        (user_id, None, log_id) for log_id, user_id, *_ in entries
    )
    assert max(map(len, files)) < len(entries) / 8


def test_each_merchant_is_assigned_to_one_shard(spark, data_dir):
    rows = to_tuples(exports.distribute_entries_by_merchant(spark, data_dir, shards=3))
    assert {shard for shard, _, _ in rows} == {0, 1, 2}
    assert_one_shard_per_key((poi_id, shard) for shard, _, poi_id in rows)
    assert_same_rows(
        [row[1:] for row in rows],
        run_duckdb_query(data_dir, "SELECT log_id, poi_id FROM entry_events"),
    )


def test_clustered_keys_are_contiguous_across_balanced_files(spark, data_dir, tmp_path):
    exports.cluster_logs_by_id(spark, data_dir, str(tmp_path), shards=5)
    shards = group_rows_by_shard(
        exports.cluster_logs_by_id(spark, data_dir, str(tmp_path), shards=3)
    )
    files = [
        read_rows_by_file(shard_dir)
        for shard_dir in sorted(tmp_path.glob("shard_no=*"))
    ]
    assert shards == [sum(shard_files, []) for shard_files in files]
    assert (
        max(len(rows) for shard_files in files for rows in shard_files)
        < sum(map(len, shards)) / 3
    )
    assert all(
        rows == sorted(rows, key=lambda row: nulls_first_key(row[:1]))
        for rows in shards
    )
    assert_one_shard_per_key(
        (row[0], shard) for shard, rows in enumerate(shards) for row in rows
    )
    assert_same_rows(
        sum(shards, []), run_duckdb_query(data_dir, "SELECT * FROM access_logs")
    )


def test_bucketing_assigns_one_bucket_per_user_and_sorts_each_file(spark, data_dir):
    table_df = bucket_orders_by_user(spark, data_dir, buckets=5)
    rows = sorted(
        to_tuples(table_df.select("_metadata.file_name", "_metadata.row_index", "*")),
        key=lambda row: row[:2],
    )
    assert {row[-1] for row in rows} == set(range(5))
    assert_one_shard_per_key((row[3], row[-1]) for row in rows)
    for _, file_rows in groupby(rows, key=lambda row: row[0]):
        times = nulls_first_key(row[4] for row in file_rows)
        assert times == sorted(times)
    expected = run_duckdb_query(
        data_dir, "SELECT id, user_id, sub_time, original_price FROM order_facts"
    )
    assert_same_rows([row[2:-1] for row in rows], expected)


def test_log_compaction_writes_one_file_per_day_and_preserves_rows(spark, data_dir):
    rows = to_tuples(compact_small_files(spark, data_dir))
    assert all(
        files_before >= 4 and files_after == 1 for *_, files_before, files_after in rows
    )
    sql = "SELECT dt, count(*), count(DISTINCT log_id), sum(length(entry_detail)) FROM entry_events GROUP BY dt"
    assert_same_rows([row[:4] for row in rows], run_duckdb_query(data_dir, sql))


def test_database_compaction_writes_one_file_per_partition_and_preserves_rows(
    spark, data_dir
):
    rows = to_tuples(compact_database_tables(spark, data_dir))
    assert all(
        files_before > min(n_rows, 4) and files_after == 1
        for *_, n_rows, _, files_before, files_after in rows
    )
    sql = """SELECT 'payment_events', dt, result, count(*), count(DISTINCT user_id) FROM payment_events GROUP BY ALL
        UNION ALL SELECT 'access_logs', NULL, NULL, count(*), count(DISTINCT id) FROM access_logs"""
    assert_same_rows([row[:5] for row in rows], run_duckdb_query(data_dir, sql))


def test_superseded_files_contain_rows_from_previous_versions(spark, data_dir):
    days = superseded_table_files(spark, data_dir).collect()
    for day in days:
        paths = [path.removeprefix("file:") for path in day.file_paths]
        assert day.superseded_bytes == sum(map(os.path.getsize, paths))
        assert day.superseded_rows == sum(
            pq.read_metadata(path).num_rows for path in paths
        )
    sql = """SELECT dt,
        CASE WHEN dt = '20171101' THEN count(*) + count(id) WHEN cleaned THEN count(*) ELSE 0 END,
        CASE WHEN dt = '20171101' THEN count(id) FILTER (original_price NOT NULL) WHEN cleaned THEN count(id)
            ELSE count(*) END
        FROM (SELECT *, dt BETWEEN '20171101' AND '20171107' AS cleaned FROM order_facts) GROUP BY dt, cleaned"""
    assert_same_rows(
        [(day.dt, day.superseded_rows, day.live_rows) for day in days],
        run_duckdb_query(data_dir, sql),
    )


@pytest.mark.parametrize("count", [2, 100_000])
def test_preview_returns_distinct_matching_rows(spark, odd_dir, count):
    matches = {
        (*row, "false")
        for row in to_tuples(run_duckdb_query(odd_dir, JSON_STATUS_FILTER_SQL))
    }
    preview = to_tuples(preview_matching_rows(spark, odd_dir, count=count))
    assert (
        len(preview) == len(set(preview)) == min(count, len(matches))
        and set(preview) <= matches
    )


def test_pagination_has_no_gaps_or_overlaps_when_query_plan_changes(spark):
    size = MAX_SHALLOW_ROWS
    pages = [
        page(spark.range(2 * size + 5), [desc("id")], page_number, size, "place")
        for page_number in (1, 2, 3, 4)
    ]
    assert ["TakeOrderedAndProject" in get_query_plan(df) for df in pages] == [
        True,
        False,
        False,
        False,
    ]
    assert "Coalesce" not in get_query_plan(pages[0])
    assert [row for df in pages for row in sorted(to_tuples(df))] == list(
        enumerate(range(2 * size + 4, -1, -1), 1)
    )
    with pytest.raises(ValueError, match="start at 1"):
        page(spark.range(1), ["id"], 0, 10, "place")
