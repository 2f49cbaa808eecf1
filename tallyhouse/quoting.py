"""Quote identifiers and escape literals for generated Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping


def identifier(name: str) -> str:
    """Quote a single column or database name."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted names."""
    return ", ".join(map(identifier, names))


def quote_table_name(name: str) -> str:
    """Quote each part of an unqualified or ``database.table`` name."""
    return ".".join(map(identifier, name.split(".")))


def string_literal(value: object) -> str:
    """Return a string literal escaped for SQL parsing, ``${...}`` substitution and ``{}`` templates."""
    if value is None:
        return "NULL"
    escaped = re.sub(
        r"[\\'${}\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", str(value)
    )
    return f"'{escaped}'"


def map_literal(entries: Mapping[str, object]) -> str:
    """Return a string-to-string map literal, as used for the options argument of SQL functions."""
    return f"map({', '.join(f'{string_literal(key)}, {string_literal(value)}' for key, value in entries.items())})"
