"""The same cell readings as Spark SQL expression text.

Log parsing nests these readings inside higher-order functions. Written as
SQL text, a whole parse reaches the JVM in one call, where Catalyst parses
and resolves it. Built from Column objects, the same tree takes over a
thousand round trips from Python. The plans are identical either way.
Regular expressions go in raw string literals (``r'...'``), so no backslash
escaping depends on session settings.
"""

from __future__ import annotations

from fleetlens.functions.parse import DECIMAL_PATTERN, DURATION_PATTERN, INTEGER_PATTERN
from fleetlens.functions.text import WHITESPACE

_EDGES = r"\A" + WHITESPACE + r"+|" + WHITESPACE + r"+\z"


def raw(pattern: str) -> str:
    """A raw SQL string literal holding ``pattern`` unchanged."""
    if "'" in pattern:
        raise ValueError("pattern must not contain a single quote")
    return "r'" + pattern + "'"


def text(value: str) -> str:
    """A SQL string literal for arbitrary text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name(column: str) -> str:
    """A column reference, quoted so any name is safe."""
    return "`" + column.replace("`", "``") + "`"


def strip_ws(x: str) -> str:
    edges = "concat(substring(%s, 1, 1), substring(%s, -1, 1))" % (x, x)
    return "CASE WHEN %s RLIKE %s THEN regexp_replace(%s, %s, '') ELSE %s END" % (
        edges, raw(WHITESPACE), x, raw(_EDGES), x,
    )


def _checked_cast(x: str, pattern: str, dtype: str) -> str:
    s = strip_ws(x)
    return "CASE WHEN %s RLIKE %s THEN try_cast(%s AS %s) WHEN %s RLIKE %s THEN try_cast(%s AS %s) END" % (
        x, raw(pattern), x, dtype, s, raw(pattern), s, dtype,
    )


def to_number(x: str) -> str:
    """Decimal text to DOUBLE, NULL otherwise."""
    return _checked_cast(x, DECIMAL_PATTERN, "DOUBLE")


def to_integer(x: str) -> str:
    """Integer text to BIGINT, NULL otherwise (also beyond 64 bits)."""
    return _checked_cast(x, INTEGER_PATTERN, "BIGINT")


# A duration without any white space, the common case.
_PLAIN_DURATION = r"\A[+-]?[0-9]+:[+-]?[0-9]+\z"


def duration_minutes(x: str) -> str:
    """``H:MM`` text to INT minutes, NULL when malformed.

    Text without white space takes a short path with no stripping.
    """

    def minutes_of(part) -> str:
        hours = "try_cast(%s AS BIGINT)" % part("split_part(%s, ':', 1)" % x)
        mins = "try_cast(%s AS BIGINT)" % part("split_part(%s, ':', 2)" % x)
        return "try_cast(try_add(try_multiply(%s, 60), %s) AS INT)" % (hours, mins)

    return "CASE WHEN %s RLIKE %s THEN %s WHEN %s RLIKE %s THEN %s END" % (
        x, raw(_PLAIN_DURATION), minutes_of(lambda p: p),
        x, raw(DURATION_PATTERN), minutes_of(strip_ws),
    )


def equals_count(x: str) -> str:
    """Number of ``=`` characters in ``x``."""
    return "(length(%s) - length(replace(%s, '=', '')))" % (x, x)
