"""SQL text helpers for splitting statements, fingerprinting queries and extracting table names.

The patterns are valid in both Java and Python. Their quantifiers are possessive, so input of any
length is matched without backtracking or recursion.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnLike
from runledger.functions.text import ascii_lower, find_all

# An unterminated literal, quoted identifier or comment extends to the end of the input.
LITERAL = r"""'(?:[^'\\]++|\\.?)*+'?|"(?:[^"\\]++|\\.?)*+"?"""
QUOTED_NAME = r"`[^`]*+`?"
COMMENT = r"--[^\n]*+|/\*(?:[^*]++|\*(?!/))*+(?:\*/)?"

_STATEMENT = rf"""(?s)(?:[^;'"`/-]++|{LITERAL}|{QUOTED_NAME}|{COMMENT}|[/-])++"""
_HAS_CODE = rf"(?s)\A(?:\s++|{COMMENT})*+."
# \G resumes where the previous literal ended, so quotes inside comments are skipped.
_NEXT_LITERAL = rf"""(?s)\G((?:[^'"/-]++|{COMMENT}|[/-])*+)(?:{LITERAL})"""


def split_statements(script: str) -> list[str]:
    """Split a script into executable statements, dropping blank and comment-only fragments."""
    fragments = re.findall(_STATEMENT, script)
    return [
        fragment.strip(string.whitespace)
        for fragment in fragments
        if re.match(_HAS_CODE, fragment, re.ASCII)
    ]


def statements_sql(script_expr: str) -> str:
    """Build the SQL equivalent of :func:`split_statements` for the SQL expression ``script_expr``."""
    fragments = f"regexp_extract_all({script_expr}, {_quote_literal(_STATEMENT)}, 0)"
    statements = (
        f"filter({fragments}, piece -> piece RLIKE {_quote_literal(_HAS_CODE)})"
    )
    return f"transform({statements}, piece -> btrim(piece, {_quote_literal(string.whitespace)}))"


def fingerprint_sql(expr: str) -> str:
    """Build a SQL expression that fingerprints the query text produced by the SQL expression ``expr``.

    Literals and numbers become ``?``, and lists of them collapse to a single ``?``. Comments are
    removed, whitespace is collapsed and ASCII letters are lowercased.
    """
    expr = _regexp_replace_sql(expr, _NEXT_LITERAL, "$1?")
    expr = _regexp_replace_sql(expr, COMMENT, " ")
    expr = _regexp_replace_sql(expr, r"(?<![\w.])\d[\w.]*+", "?")
    expr = _regexp_replace_sql(expr, r"\s++", " ")
    expr = _regexp_replace_sql(expr, r"\?(?: ?, ?\?)++", "?")
    return f"translate(trim({expr}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def extract_tables_read(sql_text: ColumnLike) -> Column:
    """Extract the distinct, lowercased qualified names that follow ``from`` or ``join`` anywhere in the text."""
    return _qualified_names_after(sql_text, "from|join")


def extract_tables_written(sql_text: ColumnLike) -> Column:
    """Extract the distinct, lowercased qualified names of tables that the SQL inserts into, overwrites or creates."""
    return _qualified_names_after(
        sql_text, "into|overwrite table|create table|not exists"
    )


def _qualified_names_after(sql_text: ColumnLike, keywords: str) -> Column:
    keyword_pattern = f"(?:{keywords}) ".replace(" ", r"[^\w.]++")
    names = find_all(sql_text, rf"(?i)(?<![\w.]){keyword_pattern}(\w*+\.[\w.]*+)", 1)
    return F.array_distinct(F.transform(names, ascii_lower))


def _regexp_replace_sql(expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({expr}, {_quote_literal(pattern)}, {_quote_literal(replacement)})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
