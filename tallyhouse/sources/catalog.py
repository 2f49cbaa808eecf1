"""Create databases and tables, and look up their metadata in the catalog."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.quoting import (
    identifier,
    quote_identifiers,
    string_literal,
    quote_table_name,
)
from tallyhouse.sources.commits import get_committed_folders
from tallyhouse.sources.filesystem import (
    NULL_PARTITION,
    Partition,
    exists,
    qualify_path,
)
from tallyhouse.sources.formats import TEXT_FORMAT, get_format_options


@dataclass(frozen=True)
class BucketSpec:
    """A fixed number of hash buckets on key columns; each file is sorted by ``sort_by``."""

    count: int
    keys: Sequence[str]
    sort_by: Sequence[str] = ()


@dataclass(frozen=True)
class TableInfo:
    """A table's storage metadata. ``columns`` lists the partition columns last."""

    columns: list[str]
    partition_by: list[str]
    buckets: BucketSpec | None
    file_format: str
    options: dict[str, str]
    location: str
    properties: dict[str, str]


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = (
        f"LOCATION {string_literal(qualify_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(name)} {location_clause}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    *,
    comment: str | None = None,
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
    file_format: str = "parquet",
    location: str | None = None,
    if_absent: bool = True,
) -> None:
    """Create a table. With ``if_absent``, an existing table keeps its data, schema and comments.

    ``schema`` includes the partition columns and may include column comments. A ``location`` makes the table
    external: dropping it keeps the files, and existing data there is registered at its latest committed version.
    """
    if if_absent and spark.catalog.tableExists(quote_table_name(name)):
        return
    columns_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    read_options = (
        {} if file_format == TEXT_FORMAT else get_format_options(file_format).read
    )
    options = ", ".join(
        f"{key} {string_literal(value)}" for key, value in read_options.items()
    )
    clauses = [
        f"CREATE TABLE {'IF NOT EXISTS' if if_absent else ''} {quote_table_name(name)} ({columns_ddl})",
        f"USING {file_format}",
        options and f"OPTIONS ({options})",
        partition_by and f"PARTITIONED BY ({quote_identifiers(partition_by)})",
        buckets and f"CLUSTERED BY ({quote_identifiers(buckets.keys)})",
        buckets
        and buckets.sort_by
        and f"SORTED BY ({quote_identifiers(buckets.sort_by)})",
        buckets and f"INTO {buckets.count:d} BUCKETS",
        location and f"LOCATION {string_literal(qualify_path(spark, location))}",
        comment and f"COMMENT {string_literal(comment)}",
    ]
    spark.sql(" ".join(filter(None, clauses)))
    if location and exists(spark, location):
        _recover_partitions(spark, name, partition_by, qualify_path(spark, location))


def set_partition_locations(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    locations: Mapping[Partition, str],
    existing_partitions: Collection[Partition] = (),
) -> None:
    """Set the location of each given partition, adding those that are not in ``existing_partitions``."""
    add_clauses = []
    for partition, location in locations.items():
        clause = partition_clause(dict(zip(partition_by, partition)))
        if partition in existing_partitions or not partition_by:
            spark.sql(
                f"ALTER TABLE {quote_table_name(name)}{clause} SET LOCATION {string_literal(location)}"
            )
        else:
            add_clauses.append(f"{clause} LOCATION {string_literal(location)}")
    if add_clauses:
        spark.sql(f"ALTER TABLE {quote_table_name(name)} ADD{''.join(add_clauses)}")


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table, keeping its files. Raise for a managed table, whose files would be deleted."""
    if _describe(spark, quote_table_name(name))["type"] != "EXTERNAL":
        raise ValueError(f"{name} is not an external table")
    spark.sql(f"DROP TABLE {quote_table_name(name)}")


def describe_table(spark: SparkSession, name: str) -> TableInfo:
    """Return a table's storage layout and location."""
    metadata = _describe(spark, quote_table_name(name))
    buckets = None
    if "num_buckets" in metadata:
        buckets = BucketSpec(
            metadata["num_buckets"],
            metadata["bucket_columns"],
            metadata.get("sort_columns", []),
        )
    return TableInfo(
        columns=[column["name"] for column in metadata["columns"]],
        partition_by=metadata.get("partition_columns", []),
        buckets=buckets,
        file_format=metadata["provider"].lower(),
        options=metadata.get("storage_properties", {}),
        location=qualify_path(spark, metadata["location"]),
        properties=metadata.get("table_properties", {}),
    )


def list_partitions(spark: SparkSession, name: str) -> list[dict[str, str | None]]:
    """Return the partitions registered in the catalog, each as a mapping from column name to string value."""
    partition_rows = spark.sql(f"SHOW PARTITIONS {quote_table_name(name)}").collect()
    specs = (
        (map(unquote, segment.split("=", 1)) for segment in row[0].split("/"))
        for row in partition_rows
    )
    return [
        {column: None if value == NULL_PARTITION else value for column, value in spec}
        for spec in specs
    ]


def partition_clause(partition_spec: Mapping[str, object]) -> str:
    """Return the ``PARTITION (...)`` clause to append to a table name, or an empty string for an empty spec."""
    pairs = ", ".join(
        f"{identifier(column)} = {string_literal(value)}"
        for column, value in partition_spec.items()
    )
    return f" PARTITION ({pairs})" if pairs else ""


def get_partition_location(
    spark: SparkSession, name: str, partition_spec: Mapping[str, object]
) -> str:
    """Return a partition's location, or the table's location if ``partition_spec`` is empty."""
    return qualify_path(
        spark,
        _describe(spark, f"{quote_table_name(name)}{partition_clause(partition_spec)}")[
            "location"
        ],
    )


def get_partition_locations(
    spark: SparkSession, name: str, partition_by: Sequence[str]
) -> dict[Partition, str]:
    """Return all partition locations in a single catalog request; SQL would need one request per partition."""
    if not partition_by:
        return {(): get_partition_location(spark, name, {})}
    session_state = spark._jsparkSession.sessionState()
    table_id = session_state.sqlParser().parseTableIdentifier(quote_table_name(name))
    partitions = (
        session_state.catalog()
        .listPartitions(table_id, getattr(spark._jvm, "scala.Option").empty())
        .iterator()
    )
    locations = {}
    while partitions.hasNext():
        partition = partitions.next()
        values = (
            None if value == NULL_PARTITION else value
            for value in map(partition.spec().apply, partition_by)
        )
        locations[tuple(values)] = qualify_path(
            spark, unquote(partition.location().toString())
        )
    return locations


def _recover_partitions(
    spark: SparkSession, name: str, partition_by: Sequence[str], root: str
) -> None:
    existing_partitions = set()
    if partition_by:
        spark.catalog.recoverPartitions(quote_table_name(name))
        existing_partitions = {
            tuple(partition.values()) for partition in list_partitions(spark, name)
        }
    set_partition_locations(
        spark,
        name,
        partition_by,
        get_committed_folders(spark, root, partition_by),
        existing_partitions,
    )


def _describe(spark: SparkSession, target: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {target} AS JSON").collect()[0][0])
