"""Test that rewrites touch only affected partitions and that a crash at any point never loses or duplicates rows."""

import re
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.jobs.nightly import run_nightly
from tallyhouse.jobs.upkeep import refresh_summaries
from tallyhouse.operators.compaction import (
    compact,
    get_partition_sizes,
    run_with_split_size,
)
from tallyhouse.operators.rewrites import backfill, upsert_rows, move_misplaced_rows
from tallyhouse.session import scoped_settings
from tallyhouse.sources.catalog import BucketSpec, create_table, drop_external_table
from tallyhouse.sources.retention import list_superseded_files, superseded_paths
from tallyhouse.sources.tables import store_table, write_table
from tallyhouse.sources.versions import DayPartitionedTable, replace_table
from tallyhouse.sources.warehouse import read_table
from tests.helpers import (
    assert_same_rows,
    files_by_day,
    make_df,
    get_query_plan,
    stopping_at,
    to_tuples,
    write_lines,
)

SCHEMA = "id INT, note STRING, dt STRING"
MON = "20171106"
TUE = "20171107"
WED = "20171108"
THU = "20171109"

# Crash before recording the new version, between partition updates, before adding partitions, and at the last step.
FAILURE_POINTS = [
    ("SET TBLPROPERTIES", 0),
    ("SET LOCATION", 1),
    ("ADD PARTITION", 0),
    ("UNSET TBLPROPERTIES", 0),
]


@pytest.fixture
def by_day(spark, database):
    def make_table(rows):
        store_table(make_df(spark, rows, SCHEMA), f"{database}.t", ["dt"])
        return DayPartitionedTable(spark, f"{database}.t")

    return make_table


def test_self_overwrite_replaces_table_unless_query_fails(spark, database):
    table = f"{database}.t"
    original_df = store_table(spark.range(10), table)
    with pytest.raises(Exception, match="broken"):
        replace_table(
            original_df.filter("IF(id = 7, raise_error('broken'), true)"), table
        )
    assert spark.table(table).count() == 10

    for _ in range(2):
        replace_table(spark.table(table).filter("id < 2"), table)
        assert_same_rows(spark.table(table), [(0,), (1,)])
    assert original_df.count() == 10


def test_replace_rejects_rows_outside_target_partitions(spark, by_day):
    table = by_day([(1, "a", MON), (2, "b", TUE)])
    with pytest.raises(ValueError, match="outside the days"):
        table.replace([MON], make_df(spark, [(9, "z", MON), (9, "z", TUE)], SCHEMA))
    assert_same_rows(table.read(), [(1, "a", MON), (2, "b", TUE)])


def test_path_based_rewrite_rejects_bucketed_tables(spark, database):
    store_table(spark.range(3), f"{database}.t", buckets=BucketSpec(2, ["id"]))
    with pytest.raises(ValueError, match="bucketed"):
        replace_table(spark.range(1), f"{database}.t")
    with pytest.raises(ValueError, match="one partition column"):
        DayPartitionedTable(spark, f"{database}.t")


@pytest.mark.parametrize("partition_by", [[], ["dt"]])
def test_superseded_paths_cover_exactly_the_unreferenced_files(
    spark, database, tmp_path, partition_by
):
    table = f"{database}.t"
    location = tmp_path / "my table"
    create_table(
        spark, table, SCHEMA, partition_by=partition_by, location=str(location)
    )
    write_table(make_df(spark, [(1, "a", MON), (2, "b", TUE)], SCHEMA), table)
    assert superseded_paths(spark, table) == []
    for _ in range(2):
        if partition_by:
            DayPartitionedTable(spark, table).replace(
                [MON], spark.table(table).filter(f"dt = '{MON}'")
            )
        else:
            replace_table(spark.table(table), table)

    superseded = tuple(superseded_paths(spark, table))
    live_files = {
        path.name
        for path in location.rglob("*.parquet")
        if not f"file:{path}".startswith(superseded)
    }
    assert live_files == {
        name for (name,) in spark.table(table).select("_metadata.file_name").collect()
    }


@pytest.mark.parametrize("partition_by", [[], ["dt"], ["dt", "note"]])
def test_rewrites_persist_after_table_is_dropped_and_recreated(
    spark, database, tmp_path, partition_by
):
    table = f"{database}.t"
    location = str(tmp_path / "my table")
    create_table(spark, table, SCHEMA, partition_by=partition_by, location=location)
    write_table(make_df(spark, [(1, "a", MON), (2, None, TUE)], SCHEMA), table)
    replace_table(make_df(spark, [(3, "a", MON), (4, None, TUE)], SCHEMA), table)
    replace_table(make_df(spark, [(5, None, TUE), (6, "c", WED)], SCHEMA), table)
    with stopping_at(" SET TBLPROPERTIES"):
        replace_table(make_df(spark, [(7, "never committed", TUE)], SCHEMA), table)
    write_table(make_df(spark, [(8, "c", WED), (9, "d", THU)], SCHEMA), table)

    drop_external_table(spark, table)
    create_table(spark, table, SCHEMA, partition_by=partition_by, location=location)
    assert_same_rows(spark.table(table).select("id"), [(5,), (6,), (8,), (9,)])
    superseded = list_superseded_files(spark, table).collect()
    assert sum(file.n_rows for file in superseded) == 5
    assert_same_rows(
        spark.read.parquet(*(file.path for file in superseded)).select("id"),
        [(1,), (2,), (3,), (4,), (7,)],
    )


def test_committed_files_missing_from_catalog_are_not_superseded(
    spark, database, tmp_path
):
    create_table(
        spark, f"{database}.t", SCHEMA, partition_by=["dt"], location=str(tmp_path)
    )
    replace_table(make_df(spark, [(1, "a", MON)], SCHEMA), f"{database}.t")
    spark.sql(
        f"CREATE TABLE {database}.plain ({SCHEMA}) USING parquet PARTITIONED BY (dt) LOCATION '{tmp_path}'"
    )
    assert superseded_paths(spark, f"{database}.plain") == []
    assert list_superseded_files(spark, f"{database}.plain").count() == 0


def test_rejects_table_written_by_streaming_file_sink(spark, database, tmp_path):
    create_table(
        spark, f"{database}.t", SCHEMA, partition_by=["dt"], location=str(tmp_path)
    )
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="file sink"):
        DayPartitionedTable(spark, f"{database}.t")


EXISTING_ROWS = [
    (1, "a", MON),
    (1, "a", MON),
    (2, "b", TUE),
    (1, "c", TUE),
    (None, "d", TUE),
    (3, "e", WED),
    (4, "f", WED),
]
UPSERT_ROWS = [(1, None, THU), (3, "e", WED), (5, "", TUE)]
MERGED_ROWS = [(2, "b", TUE), (None, "d", TUE), (4, "f", WED), *UPSERT_ROWS]


def test_upsert_rewrites_only_changed_partitions(spark, by_day, any_size):
    table = by_day(EXISTING_ROWS)
    files_before = files_by_day(table.read())
    assert upsert_rows(table, make_df(spark, UPSERT_ROWS, SCHEMA), ["id"]) == {
        MON,
        TUE,
        THU,
    }
    assert_same_rows(table.read(), MERGED_ROWS)
    assert files_by_day(table.read())[WED] == files_before[WED]
    assert upsert_rows(table, make_df(spark, UPSERT_ROWS, SCHEMA), ["id"]) == set()


def test_upsert_reads_only_key_columns_in_full_table_scan(spark, by_day):
    table = by_day(EXISTING_ROWS)
    with mock.patch.object(table, "days_of", wraps=table.days_of) as days_of_spy:
        upsert_rows(table, make_df(spark, [(2, "new", TUE)], SCHEMA), ["id"])
    lookup_plan, diff_plan = (
        get_query_plan(call.args[0], "formatted") for call in days_of_spy.call_args_list
    )
    assert set(re.findall("ReadSchema: (.*)", lookup_plan)) == {"struct<id:int>"}
    assert TUE in re.search("PartitionFilters: .*", diff_plan)[0]


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_interrupted_upsert_completes_on_rerun(spark, by_day, stop):
    table = by_day(EXISTING_ROWS)
    with stopping_at(*stop):
        upsert_rows(table, make_df(spark, UPSERT_ROWS, SCHEMA), ["id"])
    upsert_rows(
        DayPartitionedTable(spark, table.name),
        make_df(spark, UPSERT_ROWS, SCHEMA),
        ["id"],
    )
    assert_same_rows(table.read(), MERGED_ROWS)


WRONG_PARTITION_ROWS = [
    (1, TUE, MON),
    (1, TUE, MON),
    (2, THU, TUE),
    (3, None, TUE),
    (4, WED, WED),
]
CORRECTED_PARTITION_ROWS = [
    (1, TUE, TUE),
    (1, TUE, TUE),
    (2, THU, THU),
    (3, None, TUE),
    (4, WED, WED),
]


def test_moves_misplaced_rows_and_empties_source_partition(by_day):
    table = by_day(WRONG_PARTITION_ROWS)
    files_before = files_by_day(table.read())
    assert move_misplaced_rows(table, col("note")) == {MON, TUE, THU}
    assert_same_rows(table.read(), CORRECTED_PARTITION_ROWS)
    assert files_by_day(table.read())[WED] == files_before[WED]
    assert move_misplaced_rows(table, col("note")) == set()


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_interrupted_move_does_not_lose_or_duplicate_rows(by_day, stop):
    table = by_day(WRONG_PARTITION_ROWS)
    with stopping_at(*stop):
        move_misplaced_rows(table, col("note"))
    move_misplaced_rows(table, col("note"))
    assert_same_rows(table.read(), CORRECTED_PARTITION_ROWS)


def test_insert_after_interrupted_move_is_preserved(spark, by_day):
    table = by_day(WRONG_PARTITION_ROWS)
    with stopping_at("SET LOCATION", 1):
        move_misplaced_rows(table, col("note"))
    write_table(make_df(spark, [(9, None, TUE)], SCHEMA), table.name)
    assert_same_rows(
        DayPartitionedTable(spark, table.name).read(),
        [*CORRECTED_PARTITION_ROWS, (9, None, TUE)],
    )


def test_backfill_retries_incomplete_partition_and_skips_completed_ones(spark, by_day):
    rows = [(i, "x", day) for i, day in enumerate([MON, TUE, WED, THU])]
    table = by_day([])
    source_df = make_df(spark, rows, SCHEMA)
    with stopping_at(" SET TBLPROPERTIES", after=1):
        backfill(table, source_df, lambda df: df, ALL_DAYS, days_per_step=1)
    files_before = files_by_day(table.read())
    assert list(files_before) == [MON]

    assert backfill(table, source_df, lambda df: df, DayRange(MON, WED)) == {TUE, WED}
    assert_same_rows(table.read(), rows[:3])
    assert files_by_day(table.read())[MON] == files_before[MON]


@pytest.fixture
def fragmented(spark, database, tmp_path):
    """Create a table with a few small files on Monday, many small files on Tuesday and two large files on Wednesday."""
    for day, n_rows, n_files in [(MON, 40, 4), (TUE, 30_000, 30), (WED, 30_000, 2)]:
        spark.range(0, n_rows, 1, n_files).selectExpr(
            "xxhash64(id DIV 2) AS n"
        ).write.parquet(f"{tmp_path}/dt={day}")
    create_table(
        spark,
        f"{database}.t",
        "n BIGINT, dt STRING",
        partition_by=["dt"],
        location=str(tmp_path),
    )
    return DayPartitionedTable(spark, f"{database}.t")


def test_compaction_merges_small_files_up_to_target_size(fragmented):
    rows = to_tuples(fragmented.read())
    files_before = files_by_day(fragmented.read())
    sizes = {
        day: size.n_bytes
        for (day,), size in compact(fragmented, 20_000, 60_000).items()
    }
    files_after = files_by_day(fragmented.read())

    assert_same_rows(fragmented.read(), rows)
    assert (len(files_after[MON]), len(files_after[TUE]), files_after[WED]) == (
        1,
        -(-sizes[TUE] // 60_000),
        files_before[WED],
    )
    compact(fragmented, 20_000, 60_000)
    assert files_by_day(fragmented.read()) == files_after


def test_compaction_gets_sizes_without_opening_files_and_drops_empty_files(
    spark, database, tmp_path
):
    for i in range(5):
        write_lines(tmp_path / "my table" / f"dt={MON}" / f"empty{i}.json")
    write_lines(tmp_path / "my table" / f"dt={MON}" / "rows.json", '{"n":1}')
    # These synthetic files are deliberately corrupted, so any attempt to open one would fail.
    for i in range(2):
        write_lines(tmp_path / "my table" / f"dt={TUE}" / f"{i}.json.gz", "no gzip")
    table_options = {
        "partition_by": ["dt"],
        "file_format": "json",
        "location": str(tmp_path / "my table"),
    }
    create_table(spark, f"{database}.t", "n INT, dt STRING", **table_options)
    table = DayPartitionedTable(spark, f"{database}.t")

    assert compact(table, partitions=[(MON,)]) == {(MON,): (6, 8)}
    assert get_partition_sizes(table) == {(MON,): (1, 8), (TUE,): (2, 16)}
    assert to_tuples(table.read([MON])) == [(1, MON)]


def test_readers_see_each_row_once_after_interrupted_compaction(spark, fragmented):
    rows = to_tuples(fragmented.read())
    with stopping_at("SET LOCATION", 1):
        compact(fragmented)
    assert_same_rows(spark.table(fragmented.name), rows)


def test_split_size_controls_files_per_task(spark, fragmented):
    tasks_df = (
        fragmented.read([TUE]).selectExpr("spark_partition_id() AS task").distinct()
    )
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        assert (
            run_with_split_size(tasks_df, 1_000_000).count(),
            run_with_split_size(tasks_df).count(),
        ) == (30, 1)


@pytest.mark.parametrize(
    "stop", [("ADD PARTITION", 0), ("`daily_report` SET LOCATION", 0)]
)
def test_restarted_nightly_run_uses_latest_batch_per_day(
    spark, database, tmp_path, stop
):
    write_lines(tmp_path / "batch_no=2" / f"dt={MON}" / "orders.txt", "1\t7\t1\t5.00\t")
    write_lines(tmp_path / "batch_no=2" / f"dt={TUE}" / "orders.txt", "2\t7\t1\t6.00\t")
    write_lines(
        tmp_path / "batch_no=10" / f"dt={TUE}" / "orders.txt",
        "3\t7\t1\t10000.01\t",
        "4\t8\t1\t10000\t",
        "",
    )
    with stopping_at(*stop):
        run_nightly(spark, str(tmp_path), database)
    for _ in range(2):
        report = run_nightly(spark, str(tmp_path), database)
        assert_same_rows(
            report, [(MON, 1, Decimal("5.00"), 0), (TUE, 3, Decimal("10000.01"), 1)]
        )


@pytest.mark.parametrize("forget_catalog", [False, True])
def test_nightly_run_preserves_partitions_before_start_date(
    spark, database, tmp_path, forget_catalog
):
    for batch, start_day in [(1, MON), (2, TUE)]:
        for day in (MON, TUE):
            write_lines(
                tmp_path / f"batch_no={batch}" / f"dt={day}" / "orders.txt",
                f"1\t7\t1\t{batch}\t",
            )
        report = to_tuples(run_nightly(spark, str(tmp_path), database, start_day))
        if forget_catalog:
            drop_external_table(spark, f"{database}.orders")
            drop_external_table(spark, f"{database}.daily_report")
    assert_same_rows(report, [(MON, 1, Decimal(1), 0), (TUE, 1, Decimal(2), 0)])


def test_summary_refresh_rewrites_only_requested_partitions(spark, database, odd_dir):
    orders_df = read_table(spark, odd_dir, "order_facts")
    table = f"{database}.summaries"
    refresh_summaries(orders_df, table, ALL_DAYS)
    files_before = files_by_day(spark.table(table))
    refresh_summaries(
        orders_df.filter("dt <> '20171102'"), table, DayRange("20171101", "20171102")
    )
    files_after = files_by_day(spark.table(table))
    assert {
        day for day in files_before if files_after.get(day) != files_before[day]
    } == {"20171101", "20171102"}
    assert "20171102" not in files_after
