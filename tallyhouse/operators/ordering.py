"""Sort keys. Nulls always sort first when ascending and last when descending."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc

from tallyhouse.quoting import identifier


@dataclass(frozen=True)
class SortKey:
    """A column name and its sort direction."""

    name: str
    descending: bool = False

    @property
    def sql(self) -> str:
        return f"{identifier(self.name)} {'DESC' if self.descending else 'ASC'}"


SortOrder = Sequence[SortKey | str]


def desc(name: str) -> SortKey:
    """Return a descending sort key. Plain column names sort ascending."""
    return SortKey(name, descending=True)


def to_sort_keys(order_by: SortOrder) -> list[SortKey]:
    """Normalize a sort order by converting plain column names to ascending sort keys."""
    return [SortKey(key) if isinstance(key, str) else key for key in order_by]


def sort_columns(order_by: SortOrder) -> list[Column]:
    """Convert a sort order to column expressions for ``orderBy`` and similar methods."""
    return [
        (F.desc if key.descending else asc)(identifier(key.name))
        for key in to_sort_keys(order_by)
    ]
