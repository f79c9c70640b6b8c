"""String helpers. Whitespace and case handling are ASCII-only throughout."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnLike, column

_ELLIPSIS = "..."
_CONTROL_CHAR_ESCAPES = {"\n": r"\n", "\r": r"\r", "\t": r"\t"}


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip(text: ColumnLike) -> Column:
    """Trim leading and trailing whitespace, including tabs and newlines."""
    return F.btrim(text, F.lit(string.whitespace))


def find_all(text: ColumnLike, pattern: str, group: int = 0) -> Column:
    """Return all matches of a regular expression, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def split_words(text: ColumnLike) -> Column:
    """Split text into whitespace-delimited words."""
    return find_all(text, r"\S+")


def split_lines(text: ColumnLike) -> Column:
    """Split on line feeds only. A trailing line feed adds no extra line, and null or empty text returns null."""
    text = column(text)
    trimmed = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return F.when(text != "", F.split(trimmed, "\n"))


def split_key_value(text: Column, separator: str) -> Column:
    """Split on the first ``separator`` into ``(key, value)``. The value is ``''`` if the separator is missing."""
    key = F.substring_index(text, separator, 1)
    return F.struct(
        key.alias("key"),
        F.substr(text, F.length(key) + len(separator) + 1).alias("value"),
    )


def format_cell(value: ColumnLike, width: int = 20) -> Column:
    """Format a value as ``DataFrame.show`` does: on one line, with ``NULL`` for null, truncated to ``width``."""
    text = F.coalesce(column(value).cast("string"), F.lit("NULL"))
    for control_char, escaped in _CONTROL_CHAR_ESCAPES.items():
        text = F.replace(text, F.lit(control_char), F.lit(escaped))
    suffix = _ELLIPSIS if width > len(_ELLIPSIS) else ""
    truncated = F.concat(F.substring(text, 1, width - len(suffix)), F.lit(suffix))
    return F.when(F.length(text) > width, truncated).otherwise(text)
