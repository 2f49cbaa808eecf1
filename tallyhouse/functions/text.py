"""String functions that treat null, empty and blank strings as distinct values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, split, trim

# Only these characters separate words. Non-breaking and ideographic spaces count as part of a word.
WORD_SEPARATORS = " \t\r\n"


def is_missing(text: Column) -> Column:
    """Check whether a string is null or empty. It is not trimmed, so a space is not missing."""
    return text.isNull() | (text == "")


def is_spaces(text: Column) -> Column:
    """Check whether a string is non-empty and contains only spaces (U+0020)."""
    return (text != "") & (trim(text) == "")


def split_words(text: Column) -> Column:
    """Split text into an array of words. Consecutive separators produce empty strings."""
    for separator in WORD_SEPARATORS[1:]:
        text = replace(text, lit(separator), lit(" "))
    return split(text, " ")
