"""Write DataFrames to catalog tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.quoting import quote_identifiers, quote_table_name
from tallyhouse.session import scoped_settings
from tallyhouse.sources.catalog import (
    BucketSpec,
    TableInfo,
    create_table,
    describe_table,
    partition_clause,
)
from tallyhouse.sources.versions import PENDING_VERSION_KEY, VersionedTable

# Write mode -> (INSERT keyword, partitionOverwriteMode). A dynamic overwrite keeps partitions that receive no rows.
_WRITE_MODES = {
    "append": ("INTO", "static"),
    "overwrite": ("OVERWRITE", "static"),
    "overwrite_partitions": ("OVERWRITE", "dynamic"),
}


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "append",
    partition: Mapping[str, object] | None = None,
) -> None:
    """Insert rows into an existing table, matching columns by name.

    ``partition`` sets static partition values; the remaining partition columns come from ``df``. ``append``
    keeps existing rows, ``overwrite`` replaces the whole table or the specified partition, and
    ``overwrite_partitions`` replaces only the partitions that receive rows. An overwrite writes a new
    version, so existing rows are preserved if it fails; only bucketed tables are overwritten in place.
    """
    if mode not in _WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; choose one of {', '.join(_WRITE_MODES)}"
        )
    spark = df.sparkSession
    info = describe_table(spark, table)
    static_partition = partition or {}
    if unknown_columns := static_partition.keys() - set(info.partition_by):
        raise ValueError(
            f"{table} is not partitioned by {', '.join(sorted(unknown_columns))}"
        )
    if mode != "append" and not info.buckets:
        _overwrite(
            VersionedTable(spark, table),
            df,
            static_partition,
            clear=mode == "overwrite",
        )
        return
    if PENDING_VERSION_KEY in info.properties:
        VersionedTable(spark, table)

    target = f"{quote_table_name(table)}{partition_clause(static_partition)}"
    columns = quote_identifiers(
        column for column in info.columns if column not in static_partition
    )
    keyword, overwrite_mode = _WRITE_MODES[mode]
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": overwrite_mode}
    ):
        spark.sql(
            f"INSERT {keyword} TABLE {target} SELECT {columns} FROM {{rows}}",
            rows=_rebalance_for_write(df, info, static_partition),
        )


def store_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Overwrite a table with ``df``, creating it if it does not exist, and return the table as a DataFrame."""
    is_new = not df.sparkSession.catalog.tableExists(quote_table_name(table))
    create_table(
        df.sparkSession, table, df.schema, partition_by=partition_by, buckets=buckets
    )
    write_table(df, table, "append" if is_new else "overwrite")
    return df.sparkSession.table(quote_table_name(table))


def _overwrite(
    table: VersionedTable,
    df: DataFrame,
    static_partition: Mapping[str, object],
    clear: bool,
) -> None:
    """Overwrite the partitions that receive rows. With ``clear``, truncate all others matching ``static_partition``."""
    dtypes = dict(table.read().dtypes)
    static_values = {
        column: lit(value).cast(dtypes[column])
        for column, value in static_partition.items()
    }
    partitions_to_clear = table.partitions() if clear else set()
    for column, value in static_values.items():
        value_str = (
            table.spark.sql("SELECT 1").select(value.cast("string")).first()[0] or None
        )
        partitions_to_clear = {
            p
            for p in partitions_to_clear
            if p[table.info.partition_by.index(column)] == value_str
        }
    output_df = _rebalance_for_write(df, table.info, static_partition).withColumns(
        static_values
    )
    table.replace_partitions(
        partitions_to_clear, output_df, rebalance=False, others=True
    )


def _rebalance_for_write(
    df: DataFrame, info: TableInfo, static_partition: Mapping[str, object]
) -> DataFrame:
    """Rebalance rows by partition and bucket to avoid writing many small files.

    Unlike ``repartition``, rebalancing splits a skewed partition or bucket across several tasks.
    """
    keys = [column for column in info.partition_by if column not in static_partition]
    if info.buckets:
        df = df.selectExpr(
            "*",
            f"pmod(hash({quote_identifiers(info.buckets.keys)}), {info.buckets.count}) AS _bucket",
        )
        keys.append("_bucket")
    return df.hint("rebalance", *keys) if keys else df
