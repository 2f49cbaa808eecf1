"""Schemas and readers for the raw tables of the food-delivery warehouse.

The warehouse enforces no key constraints: rows may be duplicated, foreign keys may be orphaned and most
columns are nullable. ``dt`` is the load date in ``yyyyMMdd`` format, and ``poi_id`` identifies a merchant.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.quoting import quote_table_name

SCHEMAS = {
    "access_logs": "id BIGINT, name STRING, dt STRING",
    "cities": "city_id BIGINT, city_name STRING, province STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "entry_events": """
        log_id BIGINT, user_id BIGINT, poi_id BIGINT, entry_event_id STRING, entry_detail STRING,
        event_time TIMESTAMP_NTZ, dt STRING""",
    "json_docs": "id BIGINT, content STRING",
    "merchant_days": "poi_id BIGINT, first_time BIGINT, is_open BOOLEAN, dt STRING",
    "merchants": "poi_id BIGINT, poi_name STRING, city_id BIGINT, geohash STRING, category STRING",
    "order_facts": """
        id BIGINT, user_id BIGINT, poi_id BIGINT, city_id BIGINT, sub_time TIMESTAMP_NTZ,
        original_price DECIMAL(18,2), delivery_minutes INT, channel STRING, remark STRING, dt STRING""",
    "order_file_lines": "line_id BIGINT, batch_no INT, line_text STRING, dt STRING",
    "payment_events": """
        log_id BIGINT, user_id BIGINT, method STRING, paytype INT, result INT, amount_text STRING,
        event_epoch BIGINT, dt STRING""",
    "review_docs": "doc_id BIGINT, doctext STRING",
    "salaries": "emp_id BIGINT, dept STRING, salary INT",
    "user_daily_orders": "user_id BIGINT, ord_time DATE, ord_num BIGINT, dt STRING",
}

DATABASE_PREFIX = "database:"
FILE_ROW_COLUMN = "file_row"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema.

    If ``data_dir`` has the form ``database:<database>``, read the Parquet table from that database instead.
    """
    if str(data_dir).startswith(DATABASE_PREFIX):
        df = spark.table(
            quote_table_name(f"{data_dir.removeprefix(DATABASE_PREFIX)}.{name}")
        )
        return df.select(*StructType.fromDDL(SCHEMAS[name]).names)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def run_statement(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the raw tables it references, without affecting the session's existing views.

    ``params`` are bound to ``:name`` parameter markers and never interpolated into the SQL text.
    """
    table_names = sorted(SCHEMAS.keys() & set(re.findall(r"\w+", statement.lower())))
    if table_names:
        query = (
            statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        statement = f"WITH {', '.join(f'{name} AS (SELECT * FROM {{{name}}})' for name in table_names)} ({query}\n)"
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return spark.sql(statement, args=dict(params or {}), **tables)


def with_file_row_index(df: DataFrame) -> DataFrame:
    """Add each row's index within its Parquet file as ``FILE_ROW_COLUMN``.

    The index distinguishes exact duplicates and is deterministic across scans and retries. As the last
    sort key, it allows a large group of duplicates to be split across tasks.
    """
    return df.selectExpr("*", f"_metadata.row_index AS {FILE_ROW_COLUMN}")
