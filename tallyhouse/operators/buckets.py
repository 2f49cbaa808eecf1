"""Read hash-bucketed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.plans.sizing import estimate_split_count
from tallyhouse.quoting import quote_table_name
from tallyhouse.sources.catalog import describe_table
from tallyhouse.sources.formats import read_files

# A bucket is too large for one task if it exceeds this multiple of the mean rows per bucket or per scan split.
MAX_BUCKET_SKEW = 2


def _bucket_number_sql(file_name: str) -> str:
    return (
        f"CAST(substring_index(substring_index({file_name}, '.', 1), '_', -1) AS INT)"
    )


def with_bucket_no(df: DataFrame) -> DataFrame:
    """Add ``bucket_no``, the bucket number of each row's source file, to a scan of a bucketed table."""
    return df.selectExpr(
        "*", f"{_bucket_number_sql('_metadata.file_name')} AS bucket_no"
    )


def query_buckets(
    spark: SparkSession, tables: Sequence[str], query: Callable[..., DataFrame]
) -> DataFrame:
    """Run ``query(*tables)`` on identically bucketed tables. The query must only group and join on the bucket keys.

    Spark assigns each bucket to one task, with no shuffle. Buckets that are too large for one task in any of
    the tables are queried separately: their files are read as ordinary splits and shuffled.
    """
    table_infos = [describe_table(spark, table) for table in tables]
    if any(
        info.partition_by
        or not info.buckets
        or info.buckets.count != table_infos[0].buckets.count
        for info in table_infos
    ):
        raise ValueError(
            f"{', '.join(tables)} must have the same number of buckets and no partitions"
        )
    bucketed_dfs = [spark.table(quote_table_name(table)) for table in tables]
    skewed_buckets = sorted(
        {
            bucket_no
            for df in bucketed_dfs
            for bucket_no in _find_skewed_buckets(df, table_infos[0].buckets.count)
        }
    )
    if not skewed_buckets:
        return query(*bucketed_dfs)
    # Filtering on the file name lets Spark prune whole files.
    is_skewed = expr(_bucket_number_sql("_metadata.file_name")).isin(skewed_buckets)
    unbucketed_dfs = [
        read_files(spark, info.location, df.schema, info.file_format)
        for info, df in zip(table_infos, bucketed_dfs)
    ]
    non_skewed_result = query(*(df.filter(~is_skewed) for df in bucketed_dfs))
    return non_skewed_result.union(
        query(*(df.filter(is_skewed) for df in unbucketed_dfs))
    )


def _find_skewed_buckets(df: DataFrame, n_buckets: int) -> list[int]:
    rows_per_file = (
        df.groupBy("_metadata.file_name")
        .count()
        .selectExpr(f"{_bucket_number_sql('file_name')} AS bucket_no", "count")
    )
    rows_per_bucket = dict(
        aggregate_by_keys(rows_per_file, ["bucket_no"], n_rows="sum(count)").collect()
    )
    max_rows = (
        MAX_BUCKET_SKEW
        * sum(rows_per_bucket.values())
        / max(n_buckets, estimate_split_count(df))
    )
    return [
        bucket_no for bucket_no, n_rows in rows_per_bucket.items() if n_rows > max_rows
    ]
