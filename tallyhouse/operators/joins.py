"""Equi-joins that detect and handle key skew automatically."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, VariantType

from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.plans.inputs import is_plain_scan
from tallyhouse.plans.reuse import store_step
from tallyhouse.plans.sampling import sample_range_boundaries
from tallyhouse.plans.sizing import fits_broadcast, choose_task_count
from tallyhouse.quoting import identifier

JOIN_TYPES = ("inner", "left", "semi", "anti")


def join_on_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, returning the columns of ``left_df`` followed by the non-key columns of ``right_df``."""
    if how not in JOIN_TYPES:
        raise ValueError(
            f"unknown join type {how!r}; choose one of {', '.join(JOIN_TYPES)}"
        )
    key_aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{identifier(key)} {'<=>' if nulls_match else '='} {alias}"
        for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``left_df``, whose join keys may be skewed, to ``right_df``.

    ``right_df`` is broadcast only if it is within the session's broadcast threshold. Otherwise both sides
    are shuffled: hot keys found by sampling are salted, and only their matching rows are replicated, once
    per salt. For an inner join where ``right_df`` is a plain table scan, its hot keys are salted too. The
    result is always the same as that of an unsalted join.
    """
    if fits_broadcast(right_df):
        return join_on_keys(
            left_df, broadcast(right_df), keys, how, nulls_match=nulls_match
        )

    key_hash = _key_hash(left_df, right_df, keys)
    left_salt = _plan_salting(left_df, key_hash)
    right_salt = (
        _plan_salting(right_df, key_hash)
        if how == "inner" and is_plain_scan(right_df)
        else None
    )
    salt_columns = []
    if left_salt:
        left_df = left_df.withColumn("_salt", left_salt.one)
        right_df = right_df.withColumn("_salt", left_salt.each)
        salt_columns.append("_salt")
    if right_salt:
        left_df = left_df.withColumn("_their_salt", right_salt.each)
        right_df = right_df.withColumn("_their_salt", right_salt.one)
        salt_columns.append("_their_salt")
    return join_on_keys(
        left_df, right_df, [*keys, *salt_columns], how, nulls_match=nulls_match
    ).drop(*salt_columns)


def row_salt(df: DataFrame, num_salts: int) -> str:
    """Return SQL for a per-row salt in ``[0, num_salts)`` that is deterministic across task retries.

    Plain scans are salted round-robin. After a shuffle, row order can differ between attempts, so the salt
    is a hash of the row's values and partition ID. Only exact duplicates within a task always share a salt.
    """
    if is_plain_scan(df):
        return f"CAST(pmod(monotonically_increasing_id() + spark_partition_id(), {num_salts}) AS INT)"
    hashable_columns = [
        identifier(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return f"pmod(hash({', '.join([*hashable_columns, 'spark_partition_id()'])}), {num_salts})"


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group-level SQL aggregates to each row. Null keys form their own group.

    Equivalent to ``aggregate OVER (PARTITION BY keys)``, without shuffling a whole group to one task.
    """
    return skew_join(
        df,
        store_step(aggregate_by_keys(df, keys, **aggregates)),
        keys,
        "left",
        nulls_match=True,
    )


def generate_self_join_pairs(
    df: DataFrame, keys: Sequence[str], id_column: str, block_rows: int = 512
) -> DataFrame:
    """Return each pair of rows with equal non-null keys once, suffixing non-key columns with ``_a`` and ``_b``.

    ``id_column`` must be unique, and side ``a`` has the smaller ID. The output is inherently quadratic in
    group size, so large groups are hashed into blocks and each pair of blocks gets its own join key.
    No join key produces much more than ``block_rows`` squared pairs.
    """
    non_key_columns = [column for column in df.columns if column not in keys]
    blocked_df = with_group_totals(
        df.dropna(subset=list(keys)), keys, _blocks=f"ceil(count(1) / {block_rows})"
    )
    blocked_df = blocked_df.selectExpr(
        "*",
        f"pmod(xxhash64({identifier(id_column)}), _blocks) AS _own",
        "explode(sequence(0L, _blocks - 1)) AS _partner",
    )
    join_keys = [*keys, "_block_a", "_block_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        aliases = {
            "_own": f"_block_{side}",
            "_partner": f"_block_{other_side}",
            **{c: f"{c}_{side}" for c in non_key_columns},
        }
        return (
            blocked_df.drop("_blocks")
            .withColumnsRenamed(aliases)
            .repartition(choose_task_count(df), *join_keys)
        )

    return (
        join_on_keys(
            build_join_side("a", "b"),
            build_join_side("b", "a").hint("merge"),
            join_keys,
        )
        .filter(f"{identifier(id_column + '_a')} < {identifier(id_column + '_b')}")
        .drop("_block_a", "_block_b")
    )


class _SaltExpressions(NamedTuple):
    """Salt expressions: ``one`` assigns a salt on the skewed side, ``each`` replicates the other side per salt."""

    one: Column
    each: Column


def _plan_salting(df: DataFrame, key_hash: str) -> _SaltExpressions | None:
    """Build salt expressions for keys that exceed one task's share of ``df``, or return ``None`` if there are none."""
    boundaries = sample_range_boundaries(
        df.selectExpr(f"{key_hash} AS _hash"), ["_hash"]
    ).collect()
    hot_key_counts = {
        value: count
        for value, count in Counter(boundary[0] for boundary in boundaries).items()
        if count > 1
    }
    if not hot_key_counts:
        return None
    num_salts = 2 * max(hot_key_counts.values())
    is_hot_key = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_key_counts)})"
    return _SaltExpressions(
        one=expr(f"IF({is_hot_key}, {row_salt(df, num_salts)}, 0)"),
        each=expr(f"explode(sequence(0, IF({is_hot_key}, {num_salts - 1}, 0)))"),
    )


def _key_hash(left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes equal join keys to the same value on both sides, even if their types differ."""
    key_columns = [identifier(key) for key in keys]
    common_types = (
        left_df.select(*key_columns).union(right_df.select(*key_columns)).dtypes
    )
    return f"xxhash64({', '.join(f'CAST({identifier(key)} AS {data_type})' for key, data_type in common_types)})"
