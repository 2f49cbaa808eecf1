"""Data-quality profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, length, lit, struct

from tallyhouse.functions.text import is_missing, is_spaces
from tallyhouse.quoting import identifier


def profile_text(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count null, empty, blank and other values in one scan, returning one row per group and text column.

    ``n_missing`` is the sum of the null and empty counts, and ``max_length`` is in code points.
    """

    def build_column_profile(column_name: str) -> Column:
        text_col = col(identifier(column_name))
        is_null_or_empty = is_missing(text_col)
        is_blank = is_spaces(text_col)
        return struct(
            lit(column_name).alias("column_name"),
            count_if(text_col.isNull()).alias("n_null"),
            count_if(text_col == "").alias("n_empty"),
            count_if(is_blank).alias("n_spaces"),
            count_if(~is_null_or_empty & ~is_blank).alias("n_other"),
            count_if(is_null_or_empty).alias("n_missing"),
            F.max(length(text_col)).alias("max_length"),
        )

    key_columns = [identifier(key) for key in keys]
    profiles_df = df.groupBy(*key_columns).agg(
        array(*map(build_column_profile, columns)).alias("_profiles")
    )
    return profiles_df.select(*key_columns, inline("_profiles"))
