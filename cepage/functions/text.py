"""Text column expressions: cleaning, concatenation and tokenizing.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
# Everything that is not an ASCII letter, digit or Java white space.
SPECIAL_CHARS = "[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]+"


def strip_special_chars(col: Column, pattern: str = SPECIAL_CHARS) -> Column:
    """Delete every run of characters matching ``pattern``, leaving no gap."""
    return F.regexp_replace(col, pattern, "")


def concat_text(*parts: Column, sep: str = " ") -> Column:
    """Join parts with ``sep``; null when any part is null (unlike concat_ws)."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(part)
    return F.concat(*pieces)


def tokenize(col: Column, keep_empty: bool = False) -> Column:
    """Lower-case and split at each white-space character.

    By default empty tokens are dropped, so runs of white space and leading or
    trailing blanks give no token.  With ``keep_empty`` the result follows
    Java's ``String.split``: leading and inner empty tokens stay, trailing ones
    go, and an input of only white space gives an empty list.
    """
    lowered = F.lower(col)
    if not keep_empty:
        return F.filter(F.split(lowered, WHITESPACE_CLASS), lambda t: t != F.lit(""))
    trimmed = F.regexp_replace(lowered, WHITESPACE_CLASS + "+$", "")
    return (F.when(lowered.isNull(), F.lit(None))
            .when((trimmed == F.lit("")) & (lowered != F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WHITESPACE_CLASS)))


def clean_tokens(col: Column) -> Column:
    """Strip special characters, lower-case and tokenize in one expression."""
    return tokenize(strip_special_chars(col))
