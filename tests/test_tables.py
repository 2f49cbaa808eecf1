"""Tests for creating, writing and loading catalog tables."""

import os

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.jobs.storage import create_merchants_table
from tallyhouse.operators.buckets import query_buckets
from tallyhouse.session import scoped_settings
from tallyhouse.sources.catalog import (
    BucketSpec,
    create_table,
    describe_table,
    drop_external_table,
    list_partitions,
)
from tallyhouse.sources.delimited import Field, TextLayout
from tallyhouse.sources.loads import (
    load_daily_partitions,
    load_daily_partitions_with_quarantine,
    load_files,
)
from tallyhouse.sources.tables import store_table, write_table
from tallyhouse.sources.text_tables import create_text_table, refresh_text_table
from tests.helpers import (
    assert_same_rows,
    files_by_day,
    make_df,
    get_query_plan,
    write_lines,
)

KEY_VALUE_LAYOUT = TextLayout(
    [Field("key", "INT", required=True), Field("value", "STRING")]
)
DAILY_KEY_VALUE_SCHEMA = f"{KEY_VALUE_LAYOUT.schema}, dt STRING"


def test_create_existing_table_preserves_rows_schema_and_comments(spark, database):
    table = f"{database}.merchants"
    create_merchants_table(spark, table)
    write_table(
        make_df(spark, [(1, "", None, None, "tea")], spark.table(table).schema.toDDL()),
        table,
    )
    create_table(spark, table, "other INT", comment="another table")

    assert_same_rows(spark.table(table), [(1, "", None, None, "tea")])
    assert spark.catalog.getTable(table).description == "The merchant master table"
    assert all(column.description for column in spark.catalog.listColumns(table))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        create_table(spark, table, "other INT", if_absent=False)
    with pytest.raises(ValueError, match="not an external table"):
        drop_external_table(spark, table)


def test_table_comment_preserves_special_characters(spark, database):
    comment = "it's ${home} \\ {x};\n外卖"
    create_table(spark, f"{database}.t", "n INT", comment=comment)
    assert spark.catalog.getTable(f"{database}.t").description == comment


def test_external_table_discovers_partitions_without_modifying_files(
    spark, database, tmp_path
):
    rows = [(1, "20171101"), (2, "20171102")]
    table_dir = tmp_path / "daily files"
    table = f"{database}.t"
    make_df(spark, rows, "n INT, dt STRING").write.partitionBy("dt").parquet(
        str(table_dir)
    )
    mtimes_before = {path: path.stat().st_mtime_ns for path in table_dir.rglob("*")}

    create_table(
        spark, table, "n INT, dt STRING", partition_by=["dt"], location=str(table_dir)
    )
    assert_same_rows(spark.table(table), rows)
    drop_external_table(spark, table)
    assert not spark.catalog.tableExists(table)
    assert {
        path: path.stat().st_mtime_ns for path in table_dir.rglob("*")
    } == mtimes_before


def test_list_partitions_includes_null_partition(spark, database):
    rows = [
        (1, "20171101", 1),
        (2, "20171101", None),
        (3, "20171102", 1),
        (3, "20171102", 1),
    ]
    stored_df = store_table(
        make_df(spark, rows, "n INT, dt STRING, result INT"),
        f"{database}.t",
        ["dt", "result"],
    )
    assert_same_rows(stored_df, rows)
    assert [
        partition["dt"] for partition in list_partitions(spark, f"{database}.t")
    ] == ["20171101"] * 2 + ["20171102"]


def test_date_filter_prunes_other_partitions(spark, database):
    stored_df = store_table(
        make_df(spark, [(1, "20171101"), (2, "20171102")], "n INT, dt STRING"),
        f"{database}.t",
        ["dt"],
    )
    for path in files_by_day(stored_df)["20171101"]:
        os.truncate(path.removeprefix("file:"), 3)
    assert_same_rows(stored_df.filter("dt > '20171101'"), [(2, "20171102")])


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
@pytest.mark.parametrize(
    ("mode", "partition", "new", "expected"),
    [
        ("append", None, [9], [(1, "a"), (2, "b"), (9, "a")]),
        ("overwrite", None, [9], [(9, "a")]),
        ("overwrite_partitions", None, [9], [(9, "a"), (2, "b")]),
        ("overwrite", {"dt": "b"}, [9], [(1, "a"), (9, "b")]),
        ("overwrite", {"dt": "b"}, [], [(1, "a")]),
    ],
)
def test_write_modes_ignore_session_partition_overwrite_mode(
    spark, database, session_mode, mode, partition, new, expected
):
    table = f"{database}.t"
    conf_key = "spark.sql.sources.partitionOverwriteMode"
    with scoped_settings(spark, {conf_key: session_mode}):
        store_table(
            make_df(spark, [(1, "a"), (2, "b")], "n INT, dt STRING"), table, ["dt"]
        )
        write_table(
            make_df(spark, [("a", n) for n in new], "dt STRING, n INT"),
            table,
            mode,
            partition,
        )
        assert spark.conf.get(conf_key) == session_mode
    assert_same_rows(spark.table(table), expected)


def test_skewed_partition_is_written_by_multiple_tasks(spark, database):
    df = spark.range(200_000).selectExpr(
        "xxhash64(id) AS n", "IF(id % 2 = 0, 'busy', string(id % 20)) AS dt"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        stored_df = store_table(df.repartition(8), f"{database}.t", ["dt"])
    assert len(files_by_day(stored_df)["busy"]) >= 3


def count_by_id(rows):
    return rows.groupBy("id").count()


def test_matching_buckets_aggregate_and_join_without_shuffle(
    spark, database, as_if_large
):
    bucket_spec = BucketSpec(8, ["id"], sort_by=["n"])
    for name in "ab":
        store_table(
            spark.range(4000).selectExpr("id", "-id AS n"),
            f"{database}.{name}",
            buckets=bucket_spec,
        )
    tables = [f"{database}.a", f"{database}.b"]
    joined_df = query_buckets(
        spark,
        tables,
        lambda left, right: count_by_id(left).join(count_by_id(right), "id"),
    )
    assert describe_table(spark, f"{database}.a").buckets == bucket_spec
    assert "Exchange" not in get_query_plan(joined_df)


def test_only_skewed_bucket_falls_back_to_non_bucketed_scan(
    spark, database, as_if_large
):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS id", "xxhash64(id) AS n"
    )
    store_table(df, f"{database}.t", buckets=BucketSpec(8, ["id"]))
    counts_df = query_buckets(spark, [f"{database}.t"], count_by_id)
    assert (
        get_query_plan(counts_df).count("Bucketed: true"),
        get_query_plan(counts_df).count("Exchange"),
    ) == (1, 1)
    assert_same_rows(counts_df, df.groupBy("id").count())


def test_load_files_accepts_relative_absolute_uri_and_local_paths(
    spark, database, tmp_path
):
    table = f"{database}.t"
    source = write_lines(tmp_path / "key=ignored" / "pairs.txt", "1\ta", "2\t")
    create_table(spark, table, KEY_VALUE_LAYOUT.schema)
    for path in (os.path.relpath(source), str(tmp_path), f"file://{source}"):
        load_files(spark, path, table, KEY_VALUE_LAYOUT)
    load_files(spark, str(source.parent), table, KEY_VALUE_LAYOUT, local=True)
    assert_same_rows(spark.table(table), [(1, "a"), (2, "")] * 4)

    load_files(spark, str(source), table, KEY_VALUE_LAYOUT, overwrite=True)
    assert_same_rows(spark.table(table), [(1, "a"), (2, "")])
    assert source.exists()


def test_missing_source_leaves_table_unchanged(spark, database, tmp_path):
    store_table(make_df(spark, [(1, "a")], KEY_VALUE_LAYOUT.schema), f"{database}.t")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_files(
            spark,
            str(tmp_path / "absent"),
            f"{database}.t",
            KEY_VALUE_LAYOUT,
            overwrite=True,
        )
    assert_same_rows(spark.table(f"{database}.t"), [(1, "a")])


def test_load_files_accepts_multi_column_partition_spec(spark, database, tmp_path):
    table = f"{database}.t"
    source = str(write_lines(tmp_path / "pairs.txt", "1\ta"))
    create_table(
        spark,
        table,
        f"{DAILY_KEY_VALUE_SCHEMA}, shift INT",
        partition_by=["dt", "shift"],
    )
    for shift, overwrite in [(1, False), (1, False), (2, False), (2, True)]:
        load_files(
            spark,
            source,
            table,
            KEY_VALUE_LAYOUT,
            overwrite=overwrite,
            partition={"dt": "20171101", "shift": shift},
        )
    assert_same_rows(
        spark.table(table), [(1, "a", "20171101", shift) for shift in (1, 1, 2)]
    )


def test_daily_load_overwrites_only_input_partitions_even_when_empty(
    spark, database, tmp_path
):
    table = f"{database}.t"
    existing_rows = [(0, "old", day) for day in ("20171101", "20171102", "20171103")]
    files_before = files_by_day(
        store_table(
            make_df(spark, existing_rows, DAILY_KEY_VALUE_SCHEMA), table, ["dt"]
        )
    )
    write_lines(tmp_path / "dt=20171102" / "pairs.txt", "2\tnew")
    write_lines(tmp_path / "dt=20171103" / "pairs.txt")
    write_lines(tmp_path / "dt=20171104" / "pairs.txt", "4\tnew")

    load_daily_partitions(spark, str(tmp_path), table, KEY_VALUE_LAYOUT)
    assert_same_rows(
        spark.table(table),
        [existing_rows[0], (2, "new", "20171102"), (4, "new", "20171104")],
    )
    assert files_by_day(spark.table(table))["20171101"] == files_before["20171101"]


def test_malformed_lines_are_quarantined_verbatim_until_corrected_reload(
    spark, database, tmp_path
):
    table = f"{database}.t"
    quarantine_table = f"{database}.quarantine"
    create_table(spark, table, DAILY_KEY_VALUE_SCHEMA, partition_by=["dt"])
    create_table(
        spark,
        quarantine_table,
        "line_text STRING, verdict STRING, dt STRING",
        partition_by=["dt"],
    )

    write_lines(tmp_path / "dt=20171101" / "pairs.txt", "1\ta", "x\t b ", "")
    load_daily_partitions_with_quarantine(
        spark, str(tmp_path), table, quarantine_table, KEY_VALUE_LAYOUT
    )
    assert_same_rows(
        spark.table(quarantine_table),
        [("x\t b ", "bad_key", "20171101"), ("", "field_count", "20171101")],
    )

    write_lines(tmp_path / "dt=20171101" / "pairs.txt", "1\ta", "2\tb")
    load_daily_partitions_with_quarantine(
        spark, str(tmp_path), table, quarantine_table, KEY_VALUE_LAYOUT
    )
    assert_same_rows(spark.table(quarantine_table), [])
    assert_same_rows(spark.table(table), [(1, "a", "20171101"), (2, "b", "20171101")])


@pytest.mark.parametrize(
    ("partition_by", "partition"),
    [([], None), (["dt"], None), (["dt", "key"], {"dt": "a"})],
)
def test_failed_overwrite_preserves_existing_rows(
    spark, database, partition_by, partition
):
    rows = [(1, "old", "a"), (None, "old", "a"), (2, "old", "b")]
    stored_df = store_table(
        make_df(spark, rows, DAILY_KEY_VALUE_SCHEMA), f"{database}.t", partition_by
    )
    failing_df = stored_df.filter("IF(value = 'old', raise_error('broken'), true)")
    with pytest.raises(Exception, match="broken"):
        write_table(failing_df, f"{database}.t", "overwrite", partition)
    assert_same_rows(spark.table(f"{database}.t").select("key", "value", "dt"), rows)


def test_partition_overwrite_clears_subpartitions_with_null_or_special_values(
    spark, database
):
    table = f"{database}.t"
    rows = [(1, "a/b 50%", "x"), (2, None, "x"), (3, "kept", "y")]
    store_table(make_df(spark, rows, DAILY_KEY_VALUE_SCHEMA), table, ["dt", "value"])
    write_table(
        make_df(spark, [(9, "new")], KEY_VALUE_LAYOUT.schema),
        table,
        "overwrite",
        {"dt": "x"},
    )
    assert_same_rows(spark.table(table), [(9, "x", "new"), (3, "y", "kept")])


def test_text_table_uses_custom_layout_and_reads_new_files_after_refresh(
    spark, database, tmp_path
):
    table = f"{database}.pairs"
    write_lines(tmp_path / "dt=01" / "a.txt", "1;NA", "2;", "x;\\N;extra", "")
    create_text_table(
        spark,
        table,
        TextLayout(KEY_VALUE_LAYOUT.fields, ";", null_marker="NA"),
        str(tmp_path),
        ["dt"],
    )
    initial_rows = [
        (1, None, "01"),
        (2, "", "01"),
        (None, "\\N", "01"),
        (None, None, "01"),
    ]
    assert_same_rows(spark.sql(f"SELECT * FROM {table}"), initial_rows)

    new_files = {
        write_lines(tmp_path / f"dt={day}" / "b.txt", "3;c") for day in ("01", "02")
    }
    refresh_text_table(spark, table)
    assert_same_rows(
        spark.table(table), [*initial_rows, (3, "c", "01"), (3, "c", "02")]
    )
    assert set(tmp_path.glob("*/*")) == {*new_files, tmp_path / "dt=01" / "a.txt"}
    assert len(spark.table(table).filter("dt = '02'").inputFiles()) == 1
