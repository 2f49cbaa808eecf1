"""Shared Spark utilities for the corpus operators: materialization, skew-aware aggregation and document keys."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyhouse.session import scoped_settings
from tallyhouse.sources.filesystem import temporary_folder
from tallyhouse.sources.workspace import shared_folder, new_temp_folder_uri

_STEP_SETTINGS = {
    # Shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

# Small row groups keep the files splittable and limit reader memory, even when a single row holds megabytes.
_STEP_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder, so they survive executor loss, and read them back."""
    return _store_in(new_temp_folder_uri(rows.sparkSession), rows)


class ScratchSpace(ExitStack):
    """Temporary storage for intermediate DataFrames. It is deleted on exit, so results must not depend on it."""

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like :func:`store`, but only for the duration of the ``with`` block."""
        spark = rows.sparkSession
        return _store_in(
            f"{self.enter_context(temporary_folder(spark, shared_folder(spark)))}/step",
            rows,
        )


def aggregate_for_join(
    rows: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined back to ``rows`` even when keys are skewed.

    Spark splits a skewed join only if it shuffles both sides for that join. Also grouping by one bit of the
    key hash leaves the groups unchanged, but prevents the join from reusing the aggregate's partitioning.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return (
        rows.groupBy(*keys, F.hash(*keys) % 2)
        .agg(*agg_exprs)
        .select(*keys, *aggregations)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a null-safe join key named ``doc`` that distinguishes different texts with the same ID."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
    ).alias("doc")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`document_key` is not in the ``doc`` column of ``excluded_keys``."""
    key_col = unused_column_name(docs)
    keyed = docs.withColumn(key_col, document_key())
    return keyed.join(
        excluded_keys.select(col("doc").alias(key_col)), key_col, "left_anti"
    ).drop(key_col)


def select_distinct_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each :func:`document_key` in the ``doc`` column of ``selected_keys``."""
    key_col = unused_column_name(docs)
    keyed = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return keyed.join(
        selected_keys.select(col("doc").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that avoids collisions by being longer than any column name in ``rows``."""
    return "_" * (1 + max(map(len, rows.columns)))


def _store_in(folder: str, rows: DataFrame) -> DataFrame:
    with scoped_settings(rows.sparkSession, _STEP_SETTINGS):
        rows.write.options(**_STEP_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
