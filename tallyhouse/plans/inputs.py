"""Inspect a DataFrame's query plan to find its input paths and how they are read."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

_ORDER_PRESERVING_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Range",
    "Project",
    "Filter",
}


def get_input_paths(df: DataFrame) -> list[str]:
    """Return the root paths of the plan's file sources without listing their files."""
    leaves = _iter_scala_seq(df._jdf.queryExecution().analyzed().collectLeaves())
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    return [
        path.toString()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
        for path in _iter_scala_seq(relation.location().rootPaths())
    ]


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan only scans, filters and projects, so row order is the same across task retries."""

    def preserves_order(node: JavaObject) -> bool:
        return node.nodeName() in _ORDER_PRESERVING_NODES and all(
            map(preserves_order, _iter_scala_seq(node.children()))
        )

    return preserves_order(df._jdf.queryExecution().optimizedPlan())


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(index) for index in range(sequence.size()))
