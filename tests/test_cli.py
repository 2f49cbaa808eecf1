"""Tests for the CLI, ad-hoc SQL and shared folder configuration."""

from decimal import Decimal
from unittest import mock

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs.index import discover_jobs
from tallyhouse.jobs.revenue import top_quintile_revenue
from tallyhouse.jobs.streams import STREAM_HIGH_REVENUE_MERCHANTS_SQL
from tallyhouse.sources.catalog import get_partition_location
from tallyhouse.sources.tables import store_table
from tallyhouse.sources.warehouse import SCHEMAS, read_table, run_statement
from tallyhouse.sources.workspace import shared_folder
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    make_df,
    get_query_plan,
    write_lines,
    write_warehouse,
)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert discover_jobs().keys() <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, tmp_path):
    prices = {1: Decimal("5.50"), 2: Decimal("5.51")}
    orders = [
        (1, 1, poi_id, 1, None, price, None, None, None, "20200229")
        for poi_id, price in prices.items()
    ]
    data_dir = write_warehouse(tmp_path / "data", {"order_facts": orders})
    output = str(tmp_path / "result")
    main(
        [
            "high_revenue_merchants",
            data_dir,
            "--day",
            "20200229",
            "--threshold",
            "5.50",
            "--output",
            output,
        ]
    )
    assert_same_rows(spark.read.parquet(output), [("20200229", 1, 2, Decimal("5.51"))])


def test_invalid_arguments_exit_with_descriptive_error(
    spark, odd_dir, database, tmp_path
):
    with pytest.raises(SystemExit, match="'2017-11-01' is not a day key"):
        main(["period_report", odd_dir, "--begin", "2017-11-01"])
    with pytest.raises(SystemExit, match="misspelt does not exist"):
        main(["nightly", str(tmp_path / "misspelt"), database])
    with pytest.raises(SystemExit, match="no dt= folder"):
        main(["load", str(tmp_path), f"{database}.orders"])


def test_load_merge_and_compact_table(spark, database, tmp_path, capsys):
    orders_table, quarantine_table, lines_table = (
        f"{database}.{name}" for name in ("orders", "bad", "lines")
    )
    write_lines(
        tmp_path / "dt=20171101" / "a.txt", "1\t7\t1\t5\t", "2\t7\t1\t6\t", "junk"
    )
    store_table(
        make_df(
            spark, [(1, 1, "2\t7\t1\t9\t", "20171102")], SCHEMAS["order_file_lines"]
        ),
        lines_table,
    )
    main(["load", str(tmp_path), orders_table, "--quarantine", quarantine_table])
    first_version = get_partition_location(
        spark, orders_table, {"dt": "20171101"}
    ).removesuffix("/dt=20171101")
    main(["merge", lines_table, orders_table])
    assert capsys.readouterr().out == "20171101\n20171102\n"

    main(["superseded", orders_table])
    assert capsys.readouterr().out == f"{first_version}\n"
    main(["compact", orders_table])
    assert_same_rows(
        spark.table(orders_table).select("id", "original_price", "dt"),
        [(1, 5, "20171101"), (2, 9, "20171102")],
    )
    assert spark.table(quarantine_table).count() == 1


def test_refile_then_backfill_summary(spark, odd_dir, database, capsys):
    orders_table = f"{database}.orders"
    summary_table = f"{database}.city_days"
    store_table(
        read_table(spark, odd_dir, "order_facts"), orders_table, partition_by=["dt"]
    )
    main(["refile", orders_table])
    assert "20160331" in capsys.readouterr().out.split()
    for expected in ("20160331\n", ""):
        main(["backfill", orders_table, summary_table, "20160101", "20161231"])
        assert capsys.readouterr().out == expected


def test_stream_processes_all_available_input(spark, odd_dir, database, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_table = f"{database}.high"
    cities_table = f"{database}.cities"
    read_table(spark, odd_dir, "order_facts").write.parquet(input_dir)
    store_table(read_table(spark, odd_dir, "cities"), cities_table)
    main(
        [
            "follow",
            "high_revenue",
            input_dir,
            output_table,
            str(tmp_path / "checkpoint"),
            "--cities-table",
            cities_table,
        ]
    )
    expected = run_duckdb_query(odd_dir, STREAM_HIGH_REVENUE_MERCHANTS_SQL)
    assert_same_rows(spark.table(output_table).select(*expected.column_names), expected)


def test_bind_parameters_prevent_sql_injection(spark, odd_dir, capsys):
    main(
        [
            "sql",
            odd_dir,
            "SELECT :a || count(*) FROM cities WHERE city_name <> :a",
            "--bind",
            "a=' OR 1=1 --",
        ]
    )
    assert "' OR 1=1 --3" in capsys.readouterr().out


def test_implicit_join_is_planned_as_equi_join(spark, odd_dir):
    statement = """SELECT city_name, count(id) FROM order_facts o, cities c
        WHERE o.city_id = c.city_id AND dt BETWEEN {} AND {} GROUP BY city_name"""
    result = run_statement(
        spark,
        odd_dir,
        statement.format(":begin", ":end"),
        {"begin": "20171101", "end": "20171102"},
    )
    assert "HashJoin" in get_query_plan(result)
    assert_same_rows(
        result, run_duckdb_query(odd_dir, statement.format("'20171101'", "'20171102'"))
    )


def test_run_statement_preserves_existing_temp_views(spark, odd_dir):
    spark.range(99).createTempView("cities")
    statement = "WITH named AS (SELECT * FROM Cities) SELECT '{n}', count(*) FROM named -- all of them"
    try:
        assert_same_rows(run_statement(spark, odd_dir, statement), [("{n}", 3)])
        assert spark.table("cities").count() == 99
    finally:
        spark.catalog.dropTempView("cities")


def test_job_requires_shared_folder_regardless_of_input_size(spark, odd_dir, any_size):
    with mock.patch(
        "tallyhouse.sources.workspace.shared_folder",
        side_effect=RuntimeError("no shared folder"),
    ):
        with pytest.raises(RuntimeError, match="no shared folder"):
            top_quintile_revenue(spark, odd_dir)


@pytest.mark.parametrize("configured", ["hdfs://cluster/shared", None])
def test_shared_folder_must_be_configured_on_cluster(configured):
    cluster_session = mock.Mock(**{"conf.get.return_value": configured})
    cluster_session.sparkContext = mock.Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    if configured:
        assert shared_folder(cluster_session) == configured
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(cluster_session)
