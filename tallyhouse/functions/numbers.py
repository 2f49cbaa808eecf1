"""Parse numeric strings. Malformed or out-of-range values return null, or raise an error if ``strict`` is set.

``try_cast`` alone is too lenient for monetary values: it also accepts exponents, ``.5`` and non-ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, try_divide, when

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_bigint(text: Column, *, strict: bool = False) -> Column:
    """Parse an integer string (no decimal point), ignoring leading and trailing spaces."""
    return _parse_number(text, _INTEGER_PATTERN, "bigint", strict)


def parse_decimal(
    text: Column, precision: int = 18, scale: int = 2, *, strict: bool = False
) -> Column:
    """Parse a decimal string, rounding half away from zero to ``scale`` places and ignoring surrounding spaces."""
    return _parse_number(
        text, _DECIMAL_PATTERN, f"decimal({precision},{scale})", strict
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def _parse_number(text: Column, pattern: str, data_type: str, strict: bool) -> Column:
    number = when(text.rlike(pattern), text.try_cast(data_type))
    if not strict:
        return number
    return coalesce(
        number,
        when(text.isNotNull(), raise_error(concat(lit(f"not a {data_type}: "), text))),
    )
