"""Extract values from a JSON string column as strings.

Strings are unescaped, booleans become ``true`` or ``false``, numbers keep their original formatting,
and objects and arrays become compact JSON. A missing path or JSON null returns null, as does any document
that is not a single well-formed object (truncated, single-quoted or with trailing text).

In a path such as ``status.flags[0]``, a name selects an object field (case-sensitive) and a subscript
selects an array element (zero-based). For JSON encoded inside a string, extract that string first and
then extract from the new column.

Parsing uses ``json_tuple``. Where it is too lenient or normalizes a value, a cheap check identifies
the few affected rows, and only those are reparsed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.plans.reuse import with_columns_evaluated_once
from tallyhouse.quoting import identifier, string_literal

# Unicode noncharacters, which are reserved for a program's internal use.
_NUMBER_SENTINEL = "\ufdd0\ufdd1"

_NO_APOSTROPHE_OR_CONTROL = r"\A[^'\x00-\x1f]*+\z"
_NEXT_NORMALIZABLE_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!-0)-?[0-9]++(?![.eE]))*+)(-?[0-9][0-9.eE+-]*+)'
_PATH_SEGMENT = r"[^.\[\]'?*]+(\[[0-9]{1,18}\])*"
_FRACTIONAL_NUMBER = r"(?:\A|[:,\[])-?[0-9]++\."
_MARKED_NUMBER = f'"{_NUMBER_SENTINEL}([^"]*)"'


def with_json_values(
    df: DataFrame, column: str, paths: Mapping[str, str], *, scalars: bool = False
) -> DataFrame:
    """Add one string column per entry of ``paths``, which maps column names to dotted JSON paths.

    If ``scalars`` is set, objects and arrays return null, but strings that only look like them are kept.
    """
    for path in paths.values():
        if not re.fullmatch(rf"{_PATH_SEGMENT}(\.{_PATH_SEGMENT})*", path):
            raise ValueError(
                f"{path!r} is not a dotted path of member names and subscripts"
            )
    json_expr = identifier(column)
    top_cols = {f"_top{index}": path for index, path in enumerate(paths.values())}
    field_args = ", ".join(
        string_literal(re.split(r"[.\[]", path)[0]) for path in top_cols.values()
    )
    parse_expr = f"json_tuple({_append_sentinel_field(json_expr)}, '{_NUMBER_SENTINEL}', {field_args}) AS (_seal, {', '.join(top_cols)})"
    parsed_df = df.selectExpr("*", parse_expr)

    raw_exprs = {
        f"{top_col}_draft": _draft(json_expr, path, top_col)
        for top_col, path in top_cols.items()
    }
    extracted_df = parsed_df.selectExpr(
        "*", *(f"{sql} AS {raw_col}" for raw_col, sql in raw_exprs.items())
    )
    value_exprs = {
        name: _value(json_expr, path, raw_col, scalars)
        for (name, path), raw_col in zip(paths.items(), raw_exprs)
    }
    return with_columns_evaluated_once(extracted_df, value_exprs).drop(
        "_seal", *top_cols, *raw_exprs
    )


def where_json_equals(
    df: DataFrame, column: str, path: str, value: str, output_col: str
) -> DataFrame:
    """Filter to rows whose JSON value at ``path`` equals ``value``, and add that value as ``output_col``.

    A scalar appears verbatim in its document unless it uses escapes. Documents that contain neither the
    scalar nor a backslash are therefore filtered out at the scan, without being parsed.
    """
    if not value.startswith(("{", "[")):
        json_col = col(identifier(column))
        df = df.filter(json_col.contains(value) | json_col.contains("\\"))
    return with_json_values(df, column, {output_col: path}).filter(
        col(identifier(output_col)) == value
    )


def is_json_string(json_expr: str, path: str) -> str:
    """Build SQL that checks whether the SQL expression ``json_expr`` has a JSON string at ``path``.

    The check reparses the document.
    """
    return f"""startswith({_extract_json_sql(json_expr, path)}, '"')"""


def _extract_json_sql(json_expr: str, path: str) -> str:
    """Build SQL that extracts the value at ``path`` as JSON.

    With a wildcard path, Spark keeps the quotes around strings and leaves emoji unescaped.
    """
    return (
        f"get_json_object('[' || {json_expr} || ']', {string_literal('$[*].' + path)})"
    )


def _append_sentinel_field(json_expr: str) -> str:
    """Build SQL that appends a sentinel field, which the parser reaches only if the object has no trailing text.

    Documents that may contain single quotes or unescaped control characters must also pass a strict parser.
    """
    trimmed = rf"trim(TRAILING ' \t\r\n' FROM {json_expr})"
    body = f"IF(endswith({json_expr}, '}}'), {json_expr}, {trimmed})"
    strict_check = f"{json_expr} RLIKE {string_literal(_NO_APOSTROPHE_OR_CONTROL)} OR try_parse_json({json_expr}) IS NOT NULL"
    unclosed_body = f"CAST(substring(CAST({body} AS BINARY), 1, octet_length({body}) - 1) AS STRING)"
    return f"""IF(endswith({body}, '}}') AND ({strict_check}), {unclosed_body} || ',"{_NUMBER_SENTINEL}":1}}', NULL)"""


def _draft(json_expr: str, path: str, top_col: str) -> str:
    """Build SQL for the raw value as Spark returns it, given the column holding the path's top-level field."""
    first_separator = re.search(r"[.\[]", path)
    if not first_separator:
        return f"IF(_seal IS NULL, NULL, {top_col})"
    nested_value = f"get_json_object({json_expr}, {string_literal('$.' + path)})"
    opening_bracket = first_separator[0].replace(".", "{")
    return f"IF(_seal IS NOT NULL AND startswith({top_col}, '{opening_bracket}'), {nested_value}, NULL)"


def _value(json_expr: str, path: str, raw_col: str, scalars: bool) -> str:
    """Build SQL for the final value, reparsing where ``raw_col`` may have lost the JSON type or formatting.

    Spark normalizes 1.50 to 1.5 and -0 to 0, so such numbers are wrapped in sentinel-prefixed strings
    before parsing. It also returns a null array element as the string ``null``.
    """
    looks_nested = f"(startswith({raw_col}, '{{') OR startswith({raw_col}, '['))"
    maybe_normalized = f"""(contains({raw_col}, '.') AND {raw_col} RLIKE {string_literal(_FRACTIONAL_NUMBER)})
        OR contains({raw_col}, 'Infinity') OR contains({raw_col}, '\\\\uD')
        OR (({raw_col} = '0' OR {looks_nested}) AND contains({json_expr}, '-0'))"""
    marked_json = f"""regexp_replace({json_expr}, {string_literal(_NEXT_NORMALIZABLE_NUMBER)}, '$1"{_NUMBER_SENTINEL}$2"')"""
    original_text = f"regexp_replace({_extract_json_sql(marked_json, path)}, {string_literal(_MARKED_NUMBER)}, '$1')"
    return f"""CASE
        WHEN {raw_col} IS NULL THEN NULL
        {f"WHEN {raw_col} = 'null' AND NOT {is_json_string(json_expr, path)} THEN NULL" if path.endswith("]") else ""}
        {f"WHEN {looks_nested} AND NOT {is_json_string(json_expr, path)} THEN NULL" if scalars else ""}
        WHEN ({maybe_normalized}) AND NOT startswith({original_text}, '"') THEN {original_text}
        ELSE {raw_col} END"""
