"""Avoid recomputing DataFrames and expressions that a plan uses more than once."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyhouse.quoting import identifier
from tallyhouse.session import scoped_settings
from tallyhouse.sources.workspace import new_temp_folder_uri


def store_step(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result as Parquet in the shared folder and read it back.

    The result survives executor loss, and later size checks use its actual size instead of an estimate.
    """
    folder = new_temp_folder_uri(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed from lineage."""
    # By default, AQE does not coalesce the shuffle partitions of a cached plan, however small they are.
    with scoped_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_evaluated_once(
    rows: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Add expensive SQL expressions as columns that are evaluated once per row.

    Predicate pushdown through a plain projection duplicates the expression for each reference in the filter.
    Filters on a generator's output cannot be pushed down, so the columns are produced by a one-row ``inline``.
    """
    fields = ", ".join(
        f"{sql} AS {identifier(name)}" for name, sql in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")
