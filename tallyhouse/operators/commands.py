r"""Pipe rows through external programs that read and write lines of text.

Each task starts the program once and streams its rows through standard input and output, in the
escaped format of ``sources.delimited``: fields are separated by tabs, null is ``\N``, and a tab, line
feed, carriage return or backslash within a value is ``\011``, ``\012``, ``\015`` or ``\134``. A program
that exits with an error fails the job. Tasks can be retried, so programs must have no side effects.
"""

from __future__ import annotations

import shlex
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.layout import cluster_by
from tallyhouse.quoting import string_literal
from tallyhouse.sources.delimited import LINE_COLUMN, TextLayout

# Lines never contain a line feed, so using it as the field delimiter makes Spark pass each line as a single field.
_LINE_ROW_FORMAT = r"ROW FORMAT DELIMITED FIELDS TERMINATED BY '\n'"


@dataclass(frozen=True)
class Command:
    """A shell command to run on executors, and its output schema as a DDL string such as ``word STRING, n INT``."""

    command_line: str
    columns: str

    @classmethod
    def python(cls, spark: SparkSession, source: str, output_ddl: str) -> Command:
        """Create a command that runs Python source. The source ships with the job, so executors need no installation."""
        return cls(
            shlex.join([spark.sparkContext.pythonExec, "-c", source]), output_ddl
        )


def transform(df: DataFrame, command: Command) -> DataFrame:
    """Pipe all columns of every row through the command and return its output, which may have any number of rows."""
    output = df.sparkSession.sql(
        f"""SELECT TRANSFORM ({LINE_COLUMN}) {_LINE_ROW_FORMAT}
            USING {string_literal(command.command_line)} AS ({LINE_COLUMN} STRING) {_LINE_ROW_FORMAT}
            FROM {{lines}}""",
        lines=TextLayout.lossless(df.schema).encode(df),
    )
    return TextLayout.lossless(command.columns).decode(output)


def map_reduce(
    df: DataFrame, mapper: Command, reducer: Command, keys: Sequence[str]
) -> DataFrame:
    """Run the mapper, then cluster its output so that records with equal keys reach one reducer process consecutively.

    Pre-aggregating per key in the mapper prevents a hot key from overloading one reducer.
    """
    return transform(cluster_by(transform(df, mapper), keys), reducer)
