"""Split window partitions that are too large for one task into consecutive slices.

Slice boundaries are sampled once and embedded in the plan as literals, so a row's slice depends only on
its own values. The assignment is deterministic across scans and task retries, with no materialization.
Poorly chosen boundaries can cause skew but never affect correctness.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from tallyhouse.operators.ordering import SortKey
from tallyhouse.plans.sampling import sample_range_boundaries
from tallyhouse.plans.sizing import fits_one_task
from tallyhouse.quoting import (
    identifier,
    quote_identifiers,
    string_literal,
    map_literal,
)
from tallyhouse.sources.formats import MICROSECOND_TIMES

SLICE_COLUMN = "_slice"
SLICED_PARTITION_COLUMN = "_cut_partition"

# Rows equal to a boundary get their own even-numbered slice. A value frequent enough to fill a task
# is bound to be sampled as a boundary, so large groups of ties always end up in these slices.
IN_TIED_SLICE = f"{SLICE_COLUMN} % 2 = 0"

_TIME_FORMATS = map_literal(MICROSECOND_TIMES)

# SQL templates that reverse the sort order of a value, by data type.
_REVERSE_ORDER_TEMPLATES = {
    **dict.fromkeys(["byte", "short", "integer", "long"], ["~{}"]),
    **dict.fromkeys(["float", "double"], ["NOT isnan({})", "-{}"]),
    **dict.fromkeys(
        ["string", "binary"],
        ["translate(hex({}), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"],
    ),
    "decimal": ["-{}"],
    "boolean": ["NOT {}"],
    "date": ["~unix_date({})"],
    "timestamp": ["~unix_micros({})"],
    "timestamp_ntz": ["TIMESTAMP_NTZ '1970-01-01' - {}"],
}


def slice_large_partitions(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[SortKey]
) -> DataFrame | None:
    """Add ``SLICE_COLUMN`` and ``SLICED_PARTITION_COLUMN``, or return ``None`` if no partition needs slicing.

    Within a partition, ``SLICE_COLUMN`` is non-decreasing in sort order. Both columns are null in unsliced
    partitions. Without ``partition_by``, the table is a single partition and is sliced regardless of size.
    Do not filter on these columns: predicate pushdown doubles the filter's size at each binary search step.
    """
    if partition_by and fits_one_task(df):
        return None
    # The composite sort key orders by partition, then a flag that puts rows after its start boundary, then order_by.
    partition_fields = _fields(
        "part",
        [
            f"hash({quote_identifiers(partition_by) or 0})",
            *map(identifier, partition_by),
        ],
    )
    order_fields = _fields("place", ["true", *_ascending_sort_exprs(df, order_by)])
    key_sql = f"struct({', '.join(f'{sql} AS {name}' for name, sql in (partition_fields | order_fields).items())})"
    key_type = df.selectExpr(key_sql).schema[0].dataType.simpleString()
    keyed_df = df.selectExpr("*", f"CAST({key_sql} AS {key_type}) AS _key")

    boundaries_by_partition = _sample_slice_boundaries(
        keyed_df, list(partition_fields), min_marks=2 if partition_by else 1
    )
    boundaries = [
        boundary
        for partition_boundaries in boundaries_by_partition
        for boundary in partition_boundaries
    ]
    if not boundaries:
        return None

    def build_array_sql(json_values: Sequence[str]) -> str:
        return f"from_json({string_literal('[' + ','.join(json_values) + ']')}, 'ARRAY<{key_type}>', {_TIME_FORMATS})"

    # Count the boundaries at or below each row's key by binary search. Each step embeds only those it can probe.
    search_df = keyed_df.selectExpr("*", "0 AS _reached")
    for step in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        probe = f"get({build_array_sql(boundaries[step - 1 :: 2 * step])}, _reached)"
        search_df = search_df.selectExpr(
            "* EXCEPT (_reached)",
            f"2 * _reached + IF(_key >= {probe}, 1, 0) AS _reached",
        )

    partition_ids = [
        index
        for index, partition_boundaries in enumerate(boundaries_by_partition)
        for _ in partition_boundaries
    ]
    same_partition = " AND ".join(
        f"_key.{name} <=> _cut.{name}" for name in partition_fields
    )
    return search_df.selectExpr(
        "*", f"get({build_array_sql(boundaries)}, _reached - 1) AS _cut"
    ).selectExpr(
        *map(identifier, df.columns),
        f"IF({same_partition}, 2 * _reached + IF(_key = _cut, 0, 1), NULL) AS {SLICE_COLUMN}",
        f"IF({same_partition}, get(from_json('{partition_ids}', 'ARRAY<INT>'), _reached - 1), NULL) AS {SLICED_PARTITION_COLUMN}",
    )


def _ascending_sort_exprs(df: DataFrame, order_by: Sequence[SortKey]) -> Iterator[str]:
    """Yield SQL expressions that reproduce ``order_by`` when sorted ascending."""
    for key in order_by:
        quoted_name, type_name = (
            identifier(key.name),
            df.schema[key.name].dataType.typeName(),
        )
        if not key.descending:
            yield quoted_name
        elif type_name in _REVERSE_ORDER_TEMPLATES:
            yield f"{quoted_name} IS NULL"
            yield from (
                template.format(quoted_name)
                for template in _REVERSE_ORDER_TEMPLATES[type_name]
            )
        else:
            raise ValueError(
                f"cannot order by {key.name} descending: its type is {type_name}"
            )


def _fields(prefix: str, expressions: Sequence[str]) -> dict[str, str]:
    return {f"{prefix}{index}": sql for index, sql in enumerate(expressions)}


def _sample_slice_boundaries(
    keyed_df: DataFrame, partition_fields: Sequence[str], min_marks: int
) -> list[list[str]]:
    """Return each large partition's sorted boundaries as JSON. The start boundary has only the partition fields."""
    start_boundary_sql = (
        f"struct({', '.join(f'_key.{name}' for name in partition_fields)})"
    )
    boundaries_df = sample_range_boundaries(keyed_df.select("_key"), ["_key"])
    sampled_rows = boundaries_df.selectExpr(
        f"to_json({start_boundary_sql}, {_TIME_FORMATS})",
        f"to_json(_key, {_TIME_FORMATS})",
    ).collect()
    by_partition = (
        (start, [row[1] for row in group])
        for start, group in groupby(sampled_rows, lambda row: row[0])
    )
    return [
        [start, *dict.fromkeys(boundaries)]
        for start, boundaries in by_partition
        if len(boundaries) >= min_marks
    ]
