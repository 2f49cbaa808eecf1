r"""Read and write rows as unquoted delimited text.

Null is ``\N`` by default, to distinguish it from the empty string. Layouts with ``escaped`` set write the
backslash, the delimiter and line breaks as octal escapes (a tab is ``\011``). Each row is then exactly
one line, which keeps files splittable and lets line-based programs handle any text. The escapes
contain no letters, so they are also unaffected by case conversion.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.plans.reuse import with_columns_evaluated_once
from tallyhouse.quoting import identifier, string_literal

LINE_COLUMN = "line_text"
STATUS_COLUMN = "verdict"
STATUS_LOADED = "loaded"

NULL_MARKER = "\\N"
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Field:
    """A field in a delimited line. Text that does not fully match ``pattern`` is parsed as null."""

    name: str
    type: str
    pattern: str | None = None
    required: bool = False


@dataclass(frozen=True)
class TextLayout:
    """The format of a delimited line: its ordered fields, delimiter, escaping and null marker."""

    fields: Sequence[Field]
    delimiter: str = "\t"
    escaped: bool = False
    null_marker: str = NULL_MARKER

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or re.match(
            r"[0-9A-Za-z\\\r\n :.+-]", self.delimiter
        ):
            raise ValueError(
                f"{self.delimiter!r} is not one character that no number, time or escape contains"
            )
        if self.escaped and self.null_marker != NULL_MARKER:
            raise ValueError(
                "an escaped layout keeps null apart from all text only with the default marker"
            )
        for field in self.fields:
            if field.type.lower().startswith(("array", "map", "struct", "binary")):
                raise ValueError(
                    f"field {field.name} has type {field.type}, which has no text form"
                )

    @classmethod
    def lossless(cls, schema: StructType | str, delimiter: str = "\t") -> TextLayout:
        """Return an escaped layout that round-trips any row of the schema unchanged."""
        columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return cls(
            [Field(c.name, c.dataType.simpleString()) for c in columns],
            delimiter,
            escaped=True,
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{identifier(field.name)} {field.type}" for field in self.fields
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize each row to a delimited string in ``LINE_COLUMN``."""
        if not self.escaped:
            raise ValueError("only an escaped layout can write arbitrary text")
        fields_sql = ", ".join(
            f"coalesce({self._text(field)}, {self._null})" for field in self.fields
        )
        return df.selectExpr(
            f"concat_ws({string_literal(self.delimiter)}, {fields_sql}) AS {LINE_COLUMN}"
        )

    def decode(self, lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse ``LINE_COLUMN`` into typed columns, followed by the ``keep`` columns.

        Parsing is permissive: missing and malformed fields become null, and extra fields are ignored.
        """
        return self._split(lines_df).selectExpr(*self._decoded(keep))

    def decoding_sql(self, lines_table: str, keep: Sequence[str] = ()) -> str:
        """Return a SQL query equivalent to :meth:`decode` for a table of lines."""
        return f"SELECT {', '.join(self._decoded(keep))} FROM (SELECT *, {self._fields} FROM {lines_table})"

    def check(self, lines_df: DataFrame) -> DataFrame:
        """Validate lines, adding their typed fields and a ``STATUS_COLUMN`` set to the first status that applies.

        ``field_count``: too few or too many fields. ``bad_<name>``: a required field is null or
        malformed. ``bad_number``: any other field is malformed. Otherwise ``STATUS_LOADED``.
        """
        required_cases = [
            f"WHEN {identifier(field.name)} IS NULL THEN {string_literal('bad_' + field.name)}"
            for field in self.fields
            if field.required
        ]
        malformed_conditions = [
            f"({identifier(name)} IS NULL AND _fields[{index}] <> {self._null})"
            for index, name in enumerate(self.names)
        ]
        status_expr = f"""CASE
            WHEN size(_fields) <> {len(self.fields)} THEN 'field_count'
            {" ".join(required_cases)}
            WHEN {" OR ".join(malformed_conditions)} THEN 'bad_number'
            ELSE '{STATUS_LOADED}' END AS {STATUS_COLUMN}"""
        return (
            with_columns_evaluated_once(self._split(lines_df), self._values())
            .selectExpr("*", status_expr)
            .drop("_fields")
        )

    @property
    def _null(self) -> str:
        return string_literal(self.null_marker)

    @property
    def _fields(self) -> str:
        return f"split({LINE_COLUMN}, {string_literal(re.escape(self.delimiter))}) AS _fields"

    def _split(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.selectExpr("*", self._fields)

    def _decoded(self, keep: Sequence[str]) -> list[str]:
        return [
            *(f"{sql} AS {identifier(name)}" for name, sql in self._values().items()),
            *map(identifier, keep),
        ]

    def _escapes(self) -> list[tuple[str, str]]:
        """Return (character, escape sequence) pairs as SQL literals. Backslash is escaped first and unescaped last."""
        special_chars = dict.fromkeys(
            ["\\", self.delimiter, "\n", "\r", _BYTE_ORDER_MARK]
        )
        return [
            (
                string_literal(char),
                string_literal("".join(f"\\{byte:03o}" for byte in char.encode())),
            )
            for char in special_chars
        ]

    def _text(self, field: Field) -> str:
        text = f"CAST({identifier(field.name)} AS STRING)"
        if field.type.lower() == "string":
            for char, escape in self._escapes():
                text = f"replace({text}, {char}, {escape})"
        return text

    def _values(self) -> dict[str, str]:
        field_exprs = {}
        for index, field in enumerate(self.fields):
            raw = text = f"get(_fields, {index})"
            if self.escaped and field.type.lower() == "string":
                for char, escape in reversed(self._escapes()):
                    text = f"replace({text}, {escape}, {char})"
            should_parse = f"{raw} <> {self._null}"
            if field.pattern:
                should_parse += f" AND {raw} RLIKE " + string_literal(
                    rf"\A(?:{field.pattern})\z"
                )
            field_exprs[field.name] = (
                f"IF({should_parse}, try_cast({text} AS {field.type}), NULL)"
            )
        return field_exprs


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of all files under a folder recursively, without partition discovery."""
    return spark.read.schema(f"{LINE_COLUMN} STRING").text(
        path, recursiveFileLookup=True
    )


def read_delimited(spark: SparkSession, path: str, layout: TextLayout) -> DataFrame:
    """Read delimited text files into a typed DataFrame."""
    return layout.decode(read_lines(spark, path))


def write_delimited(df: DataFrame, folder: str, layout: TextLayout) -> None:
    """Write a DataFrame as delimited text files. The folder must not already exist."""
    layout.encode(df).write.text(folder)
