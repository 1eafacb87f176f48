"""Typed readings of the text cells found in logs and route summaries.

Every conversion returns NULL for text that does not have the expected shape
instead of raising, so one bad cell never fails a job. The shape is checked
with a regular expression before the cast because Spark's own cast accepts
forms such as ``1d``, ``2f`` or ``Infinity`` that are not numbers here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import WHITESPACE, strip_ws

# A decimal number: optional sign, ASCII digits, optional fraction and exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and ASCII digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A duration H:MM: two integers around one colon, white space allowed around each.
DURATION_PATTERN = (
    rf"\A{WHITESPACE}*[+-]?[0-9]+{WHITESPACE}*:{WHITESPACE}*[+-]?[0-9]+{WHITESPACE}*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: Column | str) -> Column:
    """True when the text, stripped of outer white space, is a decimal number."""
    return strip_ws(_col(c)).rlike(DECIMAL_PATTERN)


def _by_name(c: Column | str, builder_name: str) -> Column | None:
    """The reading as one SQL expression when ``c`` names a column (one JVM call)."""
    if not isinstance(c, str):
        return None
    from fleetlens.functions import sql

    return F.expr(getattr(sql, builder_name)(sql.name(c)))


def to_number(c: Column | str, dtype: str = "double") -> Column:
    """Decimal text to a number, NULL otherwise.

    ``dtype="float"`` rounds the value to the nearest 32-bit float, as a label
    stored in single precision would be.
    """
    fast = _by_name(c, "to_number")
    if fast is not None:
        return fast.cast(dtype) if dtype != "double" else fast
    text = _col(c)
    s = strip_ws(text)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")).when(
        s.rlike(DECIMAL_PATTERN), s.try_cast("double")
    )
    return value.cast(dtype) if dtype != "double" else value


def to_integer(c: Column | str) -> Column:
    """Integer text (sign and ASCII digits, outer white space allowed) to bigint.

    NULL for anything else, including ``3.0`` and values beyond 64 bits.
    """
    fast = _by_name(c, "to_integer")
    if fast is not None:
        return fast
    text = _col(c)
    s = strip_ws(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")).when(
        s.rlike(INTEGER_PATTERN), s.try_cast("bigint")
    )


def is_duration(c: Column | str) -> Column:
    """True when the text is exactly two colon-separated integers."""
    return _col(c).rlike(DURATION_PATTERN)


def duration_minutes(c: Column | str) -> Column:
    """``H:MM`` to ``60*H + MM`` minutes as int; NULL when malformed.

    There is no range check: ``25:75`` is 1575 and ``-1:30`` is -30.
    """
    fast = _by_name(c, "duration_minutes")
    if fast is not None:
        return fast
    text = _col(c)
    hours = strip_ws(F.split_part(text, F.lit(":"), F.lit(1))).try_cast("bigint")
    minutes = strip_ws(F.split_part(text, F.lit(":"), F.lit(2))).try_cast("bigint")
    total = F.try_add(F.try_multiply(hours, F.lit(60)), minutes)
    return F.when(is_duration(text), total.try_cast("int"))


def route_day_id(route: Column | str, stop_date: Column | str) -> Column:
    """``route + '_' + stop_date``; NULL when either part is NULL."""
    return F.concat(_col(route), F.lit("_"), _col(stop_date))
