"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.warehouse import SCHEMAS

# Synthetic strings that file formats and line-based tools tend to corrupt.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded  ",
    "null",
    "NULL",
    "\\N",
    "\\\\N",
    "\\",
    "\\011",
    "\\134",
    "tab\there",
    "\t",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends",
    "\n",
    "\r",
    '"',
    '""',
    'say "hi"',
    '\\"',
    "it's",
    "a,b",
    "a;b",
    "a|b",
    "#comment",
    "\x00",
    "\x01",
    "\ufeffmarked",
    "${home}",
    "{braces}",
    "caf\u00e9",
    "cafe\u0301",
    "外卖",
    "\U0001f35c",
    "\u3000",
    "\u00a0",
    "\u2028",
    "\x85",
    "long " * 5000,
]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark has size statistics for it."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_warehouse(directory: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write the warehouse tables as Parquet and return the directory. Tables not given are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that the rows match, including duplicates, in any order. Compare doubles to ten significant digits."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in to_tuples(side))
        for side in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).items())[:5]
    missing = list((expected_counts - actual_counts).items())[:5]
    assert (
        not extra and not missing
    ), f"unexpected rows: {extra!s:.1000}; missing rows: {missing!s:.1000}"


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return f"{value + 0.0:.9e}" if isinstance(value, float) else value


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def largest_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. Forces evaluation of every column."""
    partition_ids = (
        rows.selectExpr("spark_partition_id() AS task", "*")
        .toArrow()["task"]
        .to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def files_by_day(df: DataFrame) -> dict[str, set[str]]:
    files = df.select("dt", "_metadata.file_path").distinct().collect()
    return {
        day: {path for file_day, path in files if file_day == day} for day, _ in files
    }


def write_lines(path: Path, *lines: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def drop_alternate_map_outputs(spark):
    """Simulate executor loss by unregistering every other map output of the last ten shuffles."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_ids = sorted(
        map(int, tracker.shuffleStatuses().keys().mkString(",").split(","))
    )
    n_dropped = 0
    for shuffle_id in shuffle_ids[-10:]:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
            n_dropped += 1
    assert n_dropped > 0


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at(statement: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a crash just before a query containing ``statement``, once ``after`` such queries have run."""
    original_sql = SparkSession.sql
    match_counter = count()

    def run_or_crash(spark: SparkSession, query: str, *args, **kwargs) -> DataFrame:
        if statement in query and next(match_counter) >= after:
            raise SimulatedCrash(query)
        return original_sql(spark, query, *args, **kwargs)

    with mock.patch.object(SparkSession, "sql", run_or_crash), pytest.raises(
        Exception, match=statement
    ):
        yield
