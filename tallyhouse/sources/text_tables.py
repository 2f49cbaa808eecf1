"""Expose delimited text files as a typed catalog table without copying them.

The table is a view that parses an external table of raw lines, so any catalog client gets typed rows,
and filters on partition columns still benefit from partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.quoting import identifier, quote_table_name
from tallyhouse.sources.catalog import create_table
from tallyhouse.sources.delimited import LINE_COLUMN, TextLayout
from tallyhouse.sources.formats import TEXT_FORMAT


def create_text_table(
    spark: SparkSession,
    name: str,
    layout: TextLayout,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a table over ``location`` if it does not exist. Partition values are strings from subfolder names."""
    schema = ", ".join(
        f"{identifier(column)} STRING" for column in (LINE_COLUMN, *partition_by)
    )
    create_table(
        spark,
        _lines(name),
        schema,
        partition_by=partition_by,
        file_format=TEXT_FORMAT,
        location=location,
    )
    query = layout.decoding_sql(quote_table_name(_lines(name)), keep=partition_by)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {quote_table_name(name)} AS {query}")


def refresh_text_table(spark: SparkSession, name: str) -> None:
    """Refresh the table's metadata to pick up files and partitions added since it was created."""
    lines_table = quote_table_name(_lines(name))
    if any(column.isPartition for column in spark.catalog.listColumns(lines_table)):
        spark.catalog.recoverPartitions(lines_table)
    spark.catalog.refreshTable(lines_table)


def _lines(name: str) -> str:
    return f"{name}_lines"
