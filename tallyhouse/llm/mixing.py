"""Sample a training mixture with target weights over a group hierarchy, such as domain, language and source.

The token budget is allocated top-down in proportion to sibling weights. A node's capacity is its token count times
``max_epochs``. Any shortfall is redistributed to its siblings first, and only the remainder to its parent's
siblings. Each leaf then samples its documents epoch by epoch, using a separate seeded shuffle per epoch, until its
budget is met. Only the cutoff key is computed; the texts are never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    row_number,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.steps import (
    ScratchSpace,
    document_key,
    store,
    text_or_empty,
    unused_column_name,
)
from tallyhouse.llm.texts import tokenize_column
from tallyhouse.plans.sizing import spread

Weights = Mapping[tuple[str | None, ...], float]


class Mixture(NamedTuple):
    """The sampled rows, plus ``n_documents``, ``n_tokens`` and ``budget`` for each ``leaf``."""

    documents: DataFrame
    leaves: DataFrame


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column | str],
    weights: Weights,
    *,
    budget: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    tokens: Column | None = None,
) -> Mixture:
    """Sample ``budget`` tokens (default: the token count of ``docs``), capped at the available capacity.

    ``levels`` define a row's path in the hierarchy; null is treated as a regular value. ``weights`` maps a path from
    the root, such as ``("web", "en")``, to that node's weight relative to its siblings. Weights default to 1, and 0
    excludes the node. ``tokens`` is the per-row token count, by default the word count plus an end-of-text token,
    and is clamped to at least 1.

    A row is emitted once per ``epoch`` (zero-based) that samples it, with ``n_tokens`` and ``shuffle_key``, its sort
    key within that epoch. Documents are never split, so a leaf can exceed its budget by less than the length of its
    last document. Duplicate rows each count toward the budget and are sampled together.
    """
    if (
        max_epochs < 1
        or (budget or 0) < 0
        or not all(0 <= weight < math.inf for weight in weights.values())
    ):
        raise ValueError(
            "max_epochs must be positive, and the budget and the weights finite and not negative"
        )
    leaf = array(
        *(
            (col(level) if isinstance(level, str) else level).cast("string")
            for level in levels
        )
    )
    n_tokens = greatest(
        size(tokenize_column(text_or_empty())) + 1 if tokens is None else tokens, lit(1)
    ).cast("long")
    doc_hash = xxhash64(lit(seed), document_key())

    with ScratchSpace() as scratch:
        doc_stats = scratch.store(
            spread(docs).select(
                leaf.alias("leaf"), n_tokens.alias("n"), doc_hash.alias("identity")
            )
        )
        leaf_sizes = scratch.store(
            doc_stats.groupBy("leaf").agg(
                count("*").alias("n_documents"), F.sum("n").alias("n_tokens")
            )
        )
        budgets = _allocate_budgets(
            leaf_sizes, len(levels), weights, budget, max_epochs
        )
        leaves = scratch.store(
            leaf_sizes.join(budgets, "leaf", "left").fillna({"budget": 0})
        )
        leaves = store(
            leaves.join(_find_cutoff_keys(doc_stats, leaves), "leaf", "left")
        )

    temp_col = unused_column_name(docs)
    plan = col(temp_col)
    plans = leaves.selectExpr(
        f"struct(leaf, budget DIV n_tokens AS full_epochs, last_key) AS {temp_col}"
    )
    in_partial_epoch = coalesce(
        _shuffle_key(doc_hash, plan.full_epochs) <= plan.last_key, lit(False)
    )
    epochs = array_repeat(
        lit(0), (plan.full_epochs + in_partial_epoch.cast("int")).cast("int")
    )
    sampled = docs.join(plans, leaf == plan.leaf).withColumns(
        {temp_col: epochs, "n_tokens": n_tokens}
    )
    sampled = sampled.withColumn(
        "epoch", explode(transform(temp_col, lambda _, epoch: epoch))
    )
    result = sampled.withColumn("shuffle_key", _shuffle_key(doc_hash, col("epoch")))
    return Mixture(result.drop(temp_col), leaves.drop("last_key"))


def _shuffle_key(doc_hash: Column, epoch: Column) -> Column:
    return xxhash64(doc_hash, epoch.cast("long"))


def _lookup_weight(path: Column, weights: Weights) -> Column:
    if not weights:
        return lit(1.0)
    paths = array(*(lit(list(key)).cast("array<string>") for key in weights))
    weight_map = map_from_arrays(
        paths, lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, path), lit(1.0))


def _allocate_budgets(
    leaf_sizes: DataFrame,
    depth: int,
    weights: Weights,
    budget: int | None,
    max_epochs: int,
) -> DataFrame:
    """Return the token budget of each leaf that has no zero weight on its path."""
    paths = [F.slice("leaf", 1, level) for level in range(depth + 1)]
    is_included = (
        array_min(array(*(_lookup_weight(path, weights) for path in paths))) > 0
    )
    capacities = leaf_sizes.withColumn(
        "capacity", when(is_included, col("n_tokens") * max_epochs)
    )
    target_tokens = F.sum("n_tokens") if budget is None else lit(budget)
    parents = capacities.groupBy(paths[0].alias("parent")).agg(
        least(target_tokens, F.sum("capacity")).alias("total")
    )
    for parent_path, path in zip(paths, paths[1:]):
        nodes = capacities.filter(is_included).groupBy(
            parent_path.alias("parent"), path.alias("path")
        )
        nodes = nodes.agg(F.sum("capacity").alias("capacity")).withColumn(
            "weight", _lookup_weight(col("path"), weights)
        )
        parents = _divide(nodes.join(parents, "parent"))
    return parents.selectExpr("parent AS leaf", "total AS budget")


def _divide(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``total`` among its children, capped by capacity, and return them as the next parents."""
    siblings = Window.partitionBy("parent")
    by_ratio_asc = siblings.orderBy(col("capacity") / col("weight"), "path")
    by_ratio_desc = siblings.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    # Water-filling: each candidate rate is the allocation per unit of weight if exactly the siblings with a lower
    # capacity-to-weight ratio are saturated. The actual rate is the maximum of these candidates.
    remaining = col("total") - F.sum("capacity").over(by_ratio_asc) + col("capacity")
    nodes = nodes.withColumn("rate", remaining / F.sum("weight").over(by_ratio_desc))
    nodes = nodes.withColumn(
        "exact", least("capacity", F.max("rate").over(siblings) * col("weight"))
    )
    floored = floor("exact")
    by_remainder = siblings.orderBy(
        floored >= col("capacity"), floored - col("exact"), "path"
    )
    rounds_up = row_number().over(by_remainder) <= col("total") - F.sum(floored).over(
        siblings
    )
    total = least("capacity", floored + rounds_up.cast("int"))
    return nodes.select(col("path").alias("parent"), total.alias("total"))


def _find_cutoff_keys(doc_stats: DataFrame, leaves: DataFrame) -> DataFrame:
    """For each leaf with a partial last epoch, return the shuffle key of the document that reaches its budget.

    A leaf of n documents is bucketed into about sqrt(n) key ranges. The per-range totals identify the range that
    contains the cutoff, and only that range is sorted, so no task handles more than about sqrt(n) rows of a leaf.
    """
    partial_leaves = leaves.withColumn(
        "wanted", col("budget") % col("n_tokens")
    ).filter("wanted > 0")
    key = _shuffle_key(col("identity"), expr("budget DIV n_tokens"))
    keyed = doc_stats.join(partial_leaves, "leaf").withColumn("key", key)
    keyed = keyed.withColumn(
        "range", expr("shiftright(key, 63 - int(log2(n_documents) / 2))")
    )
    cutoff_range = _find_budget_cutoff(keyed, "range")
    cutoff_range_rows = keyed.drop("wanted").join(cutoff_range, ["leaf", "range"])
    return _find_budget_cutoff(cutoff_range_rows, "key").selectExpr(
        "leaf", "key AS last_key"
    )


def _find_budget_cutoff(keyed: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value where a leaf's cumulative tokens reach ``wanted``, and the tokens needed from it."""
    totals = keyed.groupBy("leaf", "wanted", order_col).agg(F.sum("n").alias("n"))
    preceding_tokens = F.sum("n").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("n")
    return (
        totals.withColumn("wanted", col("wanted") - preceding_tokens)
        .filter("wanted BETWEEN 1 AND n")
        .drop("n")
    )
