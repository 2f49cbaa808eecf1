"""Run user-defined Python functions over rows or sorted groups on executors.

Rows are transferred in Arrow batches and passed to the function as named tuples. The function yields plain
tuples in output schema order. Input and output are both streamed and never fully held in memory.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.operators.layout import cluster_by
from tallyhouse.operators.ordering import SortOrder

OUTPUT_BATCH_ROWS = 10_000

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(tallyhouse)


def map_rows(
    df: DataFrame, func: Callable[[tuple], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map each row to zero or more output rows with ``func(row)``."""
    return _run_on_partitions(
        df, lambda records: chain.from_iterable(map(func, records)), schema_ddl
    )


def reduce_groups(
    df: DataFrame,
    func: Callable[[object, Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
    *,
    keys: Sequence[str],
    order_by: SortOrder = (),
) -> DataFrame:
    """Call ``func(key, rows)`` once per key, with an iterator over that key's sorted rows.

    ``key`` is a scalar for a single key column and a tuple for several. A group of any size uses constant
    memory but is processed by a single task, so pre-aggregate any detail the function does not need.
    """
    get_key = itemgetter(*(df.columns.index(key) for key in keys))

    def reduce_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(records, get_key):
            yield from func(key, group)

    return _run_on_partitions(
        cluster_by(df, keys, order_by), reduce_partition, schema_ddl
    )


def _run_on_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    input_columns = df.columns
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_cls = namedtuple("Record", input_columns, rename=True)
        records = chain.from_iterable(
            map(record_cls, *(column.to_pylist() for column in batch))
            for batch in batches
        )
        results = partition_func(records)
        while chunk := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)
