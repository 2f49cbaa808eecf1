"""Overwrite a table, or some of its partitions, without risking data loss.

New files are fully written to a new version (see ``commits``) before the catalog is updated to point
at them. The source query can therefore read the table being overwritten, a failed write changes
nothing, and in-flight readers are unaffected. This module deletes nothing: ``retention`` lists the files
that can be cleaned up. A table supports one writer at a time and must be read by name, not by path.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.quoting import identifier, string_literal, quote_table_name
from tallyhouse.sources.catalog import (
    describe_table,
    list_partitions,
    get_partition_locations,
    set_partition_locations,
)
from tallyhouse.sources.commits import commit_version, new_version_path, get_table_root
from tallyhouse.sources.filesystem import (
    Partition,
    exists,
    make_folder,
    partition_path,
    list_leaf_partitions,
)

PENDING_VERSION_KEY = "tallyhouse.pending_version"

# The metadata log of Spark's streaming file sink. While it exists, readers ignore the catalog's locations.
_FILE_SINK_LOG = "_spark_metadata"


class VersionedTable:
    """A table that supports overwriting multiple partitions in one commit.

    A partition is identified by a tuple of its values as strings; an unpartitioned table has the single
    partition ``()``. The catalog updates one partition location at a time, so the pending version is recorded
    in a table property until all are updated. An interrupted commit is completed on the table's next use.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self.info = describe_table(spark, name)
        self.root = get_table_root(self.info.location)
        if self.info.buckets:
            raise ValueError(f"{name} is bucketed, and cannot be rewritten by path")
        if exists(spark, f"{self.info.location}/{_FILE_SINK_LOG}"):
            raise ValueError(
                f"{name} was written by Spark's file sink, whose log would hide any rewrite"
            )
        self._pending = self.info.properties.get(PENDING_VERSION_KEY)
        self._complete_switch()

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        self._complete_switch()
        return self._listed()

    def folders(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[Partition, str]:
        """Return the location of each registered partition, optionally restricted to ``partitions``."""
        self._complete_switch()
        locations = get_partition_locations(
            self.spark, self.name, self.info.partition_by
        )
        return (
            locations
            if partitions is None
            else {p: locations[p] for p in partitions if p in locations}
        )

    def selects(self, partition: Partition) -> Column:
        """Return a predicate that selects one partition and prunes all others."""
        predicates = (
            f"{identifier(column)} {'IS' if value is None else '='} {string_literal(value)}"
            for column, value in zip(self.info.partition_by, partition)
        )
        return expr(" AND ".join(predicates) or "true")

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        self._complete_switch()
        return self.spark.table(quote_table_name(self.name))

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        *,
        rebalance: bool = True,
        others: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, truncating any that receive no rows.

        Rows for any other partition raise ``ValueError`` unless ``others`` is set, which overwrites those
        partitions too. Disable ``rebalance`` if ``df`` is already partitioned to match the desired file layout.
        """
        if not partitions and not others:
            return
        existing_partitions = self.partitions()
        version_path = new_version_path(self.spark, self.root)
        locations = self.write_files(df, version_path, rebalance=rebalance)
        if not others and (unexpected_partitions := locations.keys() - set(partitions)):
            raise ValueError(
                f"rows for {sorted(unexpected_partitions, key=str)} are outside the days or partitions being replaced"
            )
        for empty_partition in (
            existing_partitions.intersection(partitions) - locations.keys()
        ):
            locations[empty_partition] = partition_path(
                version_path, self.info.partition_by, empty_partition
            )
            make_folder(self.spark, locations[empty_partition])
        self._alter(
            f"SET TBLPROPERTIES ('{PENDING_VERSION_KEY}' = {string_literal(version_path)})"
        )
        self._pending = version_path
        self._switch(locations, existing_partitions)

    def write_files(
        self, df: DataFrame, folder: str, *, rebalance: bool = True
    ) -> dict[Partition, str]:
        """Stage ``df`` in a new folder using the table's layout, and return the location of each partition written.

        The staged files are not yet visible to readers of the table.
        """
        partition_by = self.info.partition_by
        typed_df = df.select(*map(identifier, self.info.columns)).to(self.read().schema)
        output_df = (
            typed_df.hint("rebalance", *partition_by)
            if rebalance and partition_by
            else typed_df
        )
        output_df.write.format(self.info.file_format).options(
            **self.info.options
        ).partitionBy(*partition_by).save(folder)
        return list_leaf_partitions(self.spark, folder, partition_by)

    def _listed(self) -> set[Partition]:
        if not self.info.partition_by:
            return {()}
        return {
            tuple(partition.values())
            for partition in list_partitions(self.spark, self.name)
        }

    def _complete_switch(self) -> None:
        if self._pending:
            self._switch(
                list_leaf_partitions(self.spark, self._pending, self.info.partition_by),
                self._listed(),
            )

    def _switch(
        self, locations: Mapping[Partition, str], existing_partitions: set[Partition]
    ) -> None:
        commit_version(self.spark, self._pending)
        set_partition_locations(
            self.spark,
            self.name,
            self.info.partition_by,
            locations,
            existing_partitions,
        )
        self._alter(f"UNSET TBLPROPERTIES IF EXISTS ('{PENDING_VERSION_KEY}')")
        self._pending = None

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {quote_table_name(self.name)} {clause}")


class DayPartitionedTable(VersionedTable):
    """A versioned table with one partition per day."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        if len(describe_table(spark, name).partition_by) != 1:
            raise ValueError(f"{name} must have exactly one partition column")
        super().__init__(spark, name)
        self.day_column = self.info.partition_by[0]

    def days(self) -> set[str]:
        """Return the days that have a partition registered in the catalog."""
        return {day for (day,) in self.partitions()}

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the distinct days in ``df``. Days have low cardinality, so they are safe to collect."""
        days_df = df.selectExpr(
            f"CAST({identifier(self.day_column)} AS STRING)"
        ).distinct()
        return {row[0] for row in days_df.collect()}

    def among(self, days: Iterable[str]) -> Column:
        """Return a predicate that selects ``days`` and prunes all other partitions."""
        days = set(days)
        column = col(identifier(self.day_column))
        in_days = column.isin(sorted(days - {None}))
        return in_days | column.isNull() if None in days else in_days

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given days."""
        return (
            super().read() if days is None else super().read().filter(self.among(days))
        )

    def replace(
        self, days: Collection[str], df: DataFrame, *, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``. See :meth:`replace_partitions`."""
        self.replace_partitions([(day,) for day in days], df, rebalance=rebalance)


def replace_table(df: DataFrame, table: str) -> None:
    """Overwrite an entire table with ``df``. An unpartitioned table is swapped in a single catalog update."""
    target = VersionedTable(df.sparkSession, table)
    target.replace_partitions(target.partitions(), df, others=True)
