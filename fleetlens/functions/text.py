"""Whitespace handling and word splitting.

Word and strip rules follow Python's notion of white space: the Unicode
White_Space property plus the four information separators U+001C to U+001F.
Java's plain ``\\s`` and Spark's ``trim`` both cover less than that, so the
class is spelled out once here and used everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters plus U+001C..U+001F, as a regex class that both
# Java regex and RE2 read the same way. U+200B (zero-width space) is not in it.
WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_EDGES = rf"\A{WHITESPACE}+|{WHITESPACE}+\z"
_RUNS = rf"{WHITESPACE}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (the full Unicode set).

    The regular expression only runs when the first or last character is
    white space, which keeps the common case to two one-character tests.
    """
    text = _col(c)
    edges = F.concat(F.substring(text, 1, 1), F.substring(text, -1, 1))
    return F.when(edges.rlike(WHITESPACE), F.regexp_replace(text, _EDGES, "")).otherwise(text)


def tokens(c: Column | str) -> Column:
    """Split text at runs of white space; no empty words come out."""
    return F.array_remove(F.split(_col(c), _RUNS, -1), "")
