"""Size checks for choosing between a small-input plan and a distributed one.

The checks use Catalyst's estimates, which are based on file sizes, so they do not trigger a Spark job.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import get_size_setting

# Below this on-disk input size, a task's startup overhead exceeds its run time.
MIN_TASK_BYTES = 64 * 1024

# Spark pads part file numbers to five digits, so file names sort in task order only up to this limit.
MAX_TASKS = 100_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which assumes that filters and aggregates remove no rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, with a minimum of two."""
    return max(2, spark.sparkContext.defaultParallelism)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_size_setting(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the DataFrame is so small that AQE would coalesce it back into one partition."""
    spark = df.sparkSession
    coalescing_enabled = all(
        spark.conf.get(key).lower() == "true"
        for key in (
            "spark.sql.adaptive.enabled",
            "spark.sql.adaptive.coalescePartitions.enabled",
        )
    )
    min_partition_bytes = get_size_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    )
    return coalescing_enabled and estimate_size_bytes(df) <= min_partition_bytes


def estimate_split_count(df: DataFrame) -> int:
    """Estimate how many full-sized input splits the DataFrame would fill."""
    split_bytes = get_size_setting(df.sparkSession, "spark.sql.files.maxPartitionBytes")
    return max(1, math.ceil(estimate_size_bytes(df) / split_bytes))


def choose_task_count(df: DataFrame) -> int:
    """Return a task count that uses every core and scales with input size, up to ``MAX_TASKS``."""
    return min(
        MAX_TASKS, max(get_core_count(df.sparkSession), estimate_split_count(df))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it would otherwise leave most cores idle.

    This happens with small inputs, and with files that Spark splits but that have a single row group.
    Streaming DataFrames and inputs large enough to saturate the cluster are not shuffled.
    """
    n_cores = get_core_count(df.sparkSession)
    if df.isStreaming or estimate_split_count(df) > n_cores:
        return df
    size_bytes = estimate_size_bytes(df)
    if 2 * size_bytes > n_cores * get_size_setting(
        df.sparkSession, "spark.sql.files.openCostInBytes"
    ):
        if 2 * df.selectExpr("spark_partition_id()").distinct().count() > n_cores:
            return df
    return df.repartition(min(n_cores, 2 + size_bytes // MIN_TASK_BYTES))
