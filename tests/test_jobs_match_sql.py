"""Tests that each deterministic job matches its reference SQL run in DuckDB."""

import inspect
import re
from decimal import Decimal

import pytest
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.jobs.index import discover_jobs
from tallyhouse.sources.tables import store_table
from tallyhouse.sources.warehouse import read_table
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    get_query_plan,
    write_warehouse,
)

JOBS = discover_jobs()
SQL_BY_JOB = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}
JOBS_WITH_SQL = [name for name in JOBS if SQL_BY_JOB[name]]


@pytest.fixture
def one_plan(monkeypatch):
    """Disable materialization of the revenue reports' intermediate results so their scans appear in the final plan."""
    monkeypatch.setattr("tallyhouse.jobs.revenue.store_step", lambda df: df)


def check(result_df, data_dir, sql):
    expected = run_duckdb_query(data_dir, sql)
    expected_types = [
        from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
        for arrow_type in expected.schema.types
    ]
    assert result_df.dtypes == list(zip(expected.column_names, expected_types))
    assert_same_rows(result_df, expected)
    return expected


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert (
        check(JOBS[name](spark, sample_dir), sample_dir, SQL_BY_JOB[name]).num_rows > 0
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_dir, as_if_large, name
):
    result = JOBS[name](spark, odd_dir)
    plan = get_query_plan(result)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    assert all("_slice" in join for join in re.findall("BroadcastHashJoin.*", plan))
    assert check(result, odd_dir, SQL_BY_JOB[name]).num_rows > 0


@pytest.mark.parametrize(
    "name",
    [
        "top_quintile_revenue",
        "order_table_totals",
        "order_time_quartiles",
        "nightly_load_and_report",
    ]
    + [
        "refile_late_orders",
        "stream_payment_counts",
        "attach_text_table",
        "merchant_day_changes",
    ]
    + ["load_local_into_subpartitions", "maintain_streamed_entries"],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    empty_dir = write_warehouse(tmp_path, {})
    check(JOBS[name](spark, empty_dir), empty_dir, SQL_BY_JOB[name])


ALTERNATE_DATES = {"20171101": "20171031", "20171107": "20171102"}


@pytest.mark.parametrize(
    ("name", "parameters", "changes_to_sql"),
    [
        ("top_quintile_revenue", {"day": "20171031"}, ALTERNATE_DATES),
        (
            "high_revenue_merchants",
            {"day": "20171031", "threshold": Decimal("0.5")},
            ALTERNATE_DATES | {"10000": "0.5"},
        ),
        ("period_report", {"begin": "20171031", "end": "20171102"}, ALTERNATE_DATES),
        (
            "named_city_revenue",
            {"begin": "20171031", "end": "20171102"},
            ALTERNATE_DATES,
        ),
        (
            "merchant_penetration",
            {"begin": "20171031", "end": "20171102"},
            ALTERNATE_DATES,
        ),
        (
            "organic_entries",
            {"event_ids": ["", "b_MdbaO"], "end": "20171102"},
            {"b_IWSaX": "", "20171107": "20171102"},
        ),
        ("weekly_running_orders", {"include_begin": True}, {"dt > ": "dt >= "}),
        (
            "weekly_running_orders",
            {"begin": "20171030"},
            {
                "20171101": "20171030",
                "20171108": "20171106",
                "11-01": "10-30",
                "11-08": "11-06",
            },
        ),
        (
            "payment_event_count",
            {"day": "20180714", "method": "", "paytype_above": 30, "result": -1},
            {"20180715": "20180714", "sendevent": "", "31": "30", "= 1": "= -1"},
        ),
        (
            "format_payment_times",
            {"time_format": "HH.mm", "local_zone": "-03:00"},
            {"%Y-%m-%d %H:%M:%S": "%H.%M", "+ INTERVAL 8": "- INTERVAL 3"},
        ),
        ("order_page", {"number": 3, "size": 7}, {"601 AND 700": "15 AND 21"}),
        ("top_merchants_per_city", {"places": 1}, {"<= 3": "<= 1"}),
        ("trailing_week_orders", {"days": 2}, {"- 6": "- 1"}),
        ("salary_neighbour_range", {"reach": 2}, {" 5 ": " 2 "}),
    ],
)
def test_matches_sql_with_non_default_parameters(
    spark, odd_dir, name, parameters, changes_to_sql
):
    sql = SQL_BY_JOB[name]
    for old, new in changes_to_sql.items():
        sql = sql.replace(old, new)
    assert sql != SQL_BY_JOB[name]
    check(JOBS[name](spark, odd_dir, **parameters), odd_dir, sql)


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("top_quintile_revenue", "EqualTo(dt,20171101)", 5),
        ("period_report", "LessThanOrEqual(dt,20171107)", 4),
        ("organic_entries", "In(entry_event_id", 4),
        ("weekly_running_orders", "GreaterThanOrEqual(dt,20171102)", 4),
        ("payment_event_count", "GreaterThan(paytype,31)", 4),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample_dir, one_plan, name, pushed, columns
):
    plan = get_query_plan(JOBS[name](spark, sample_dir), "formatted")
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == columns


def test_jobs_read_catalog_tables_with_partition_pruning(
    spark, odd_dir, database, one_plan
):
    store_table(
        read_table(spark, odd_dir, "order_facts"),
        f"{database}.order_facts",
        partition_by=["dt"],
    )
    for name in ("top_quintile_revenue", "number_orders_newest_first"):
        check(JOBS[name](spark, f"database:{database}"), odd_dir, SQL_BY_JOB[name])
    plan = get_query_plan(
        JOBS["top_quintile_revenue"](spark, f"database:{database}"), "formatted"
    )
    assert "= 20171101" in re.search("PartitionFilters: .*", plan)[0]
