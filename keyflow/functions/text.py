"""Tokenising and line-cutting expressions.

A token is a maximal run of characters other than the six ASCII separators
space, tab, line feed, carriage return, form feed and vertical tab. Tokens compare
exactly: case, punctuation, emoji and non-ASCII spaces (U+3000, U+00A0) stay part of
the token. Splitting happens in the JVM (a regular-expression split), so a token
stream never leaves whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six token separators as a Java regular-expression class:
# space, tab, line feed, carriage return, form feed, vertical tab.
SEPARATORS = r"[ \t\n\r\f\x0B]"
SEPARATOR_RUN = SEPARATORS + "+"


def raw_split(line: Column) -> Column:
    """Split at separator runs; leading and trailing separators leave empty strings."""
    return F.split(line, SEPARATOR_RUN)


def strip_leading(line: Column) -> Column:
    """The line without its leading separators, so a split can only end in an empty token."""
    return F.regexp_replace(line, "^" + SEPARATOR_RUN, "")


def tokens(line: Column) -> Column:
    """Array of the non-empty tokens of ``line`` in order; a null line gives null."""
    return F.filter(raw_split(line), lambda t: t != F.lit(""))


def split_first(value: Column, sep: str) -> tuple[Column, Column]:
    """Cut ``value`` at the first occurrence of the literal ``sep``.

    Returns ``(head, rest)``; both are null when ``value`` is null or lacks ``sep``.
    Nothing is trimmed, so ``head + sep + rest`` equals ``value``.
    """
    parts = F.split(value, _literal_regex(sep), 2)
    has_sep = F.size(parts) == 2
    return (F.when(has_sep, F.get(parts, 0)), F.when(has_sep, F.get(parts, 1)))


def trim_blanks(value: Column) -> Column:
    """Remove leading and trailing spaces and tabs (Spark's plain ``trim`` keeps tabs)."""
    return F.trim(value, F.lit(" \t"))


def _literal_regex(text: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + c if c in special else c for c in text)
