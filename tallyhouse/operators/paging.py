"""Top-N queries and pagination over a global sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.ordering import SortOrder, sort_columns
from tallyhouse.operators.windows import row_number, with_windows

# Up to this row number, each task computes a local top-N and a single task merges the results.
MAX_SHALLOW_ROWS = 10_000


def get_top_rows(
    df: DataFrame, order_by: SortOrder, limit: int, row_number_column: str
) -> DataFrame:
    """Return the top ``limit`` rows with 1-based row numbers. Ties beyond the limit are excluded."""
    return page(df, order_by, 1, limit, row_number_column)


def page(
    df: DataFrame,
    order_by: SortOrder,
    page_number: int,
    page_size: int,
    row_number_column: str,
) -> DataFrame:
    """Return the 1-based page ``page_number``, with the global row number as the first column.

    Early pages avoid a full sort. Deep pages number the entire table in parallel.
    """
    if page_number < 1 or page_size < 1:
        raise ValueError("page number and page size start at 1")
    end_row = page_number * page_size
    if end_row <= MAX_SHALLOW_ROWS:
        sort_exprs = sort_columns(order_by)
        top_df = df.orderBy(*sort_exprs).limit(end_row)
        numbered_df = top_df.withColumn(
            "_place", F.row_number().over(Window.orderBy(*sort_exprs))
        )
    else:
        numbered_df = with_windows(df, order_by=order_by, _place=row_number())
    page_df = numbered_df.filter(
        f"_place BETWEEN {end_row - page_size + 1} AND {end_row}"
    )
    return page_df.select(
        expr("CAST(_place AS BIGINT)").alias(row_number_column), "*"
    ).drop("_place")
