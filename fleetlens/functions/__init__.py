"""Column expressions shared by the operators (all JVM-side built-ins)."""

from fleetlens.functions.parse import (
    DECIMAL_PATTERN,
    DURATION_PATTERN,
    INTEGER_PATTERN,
    duration_minutes,
    is_decimal,
    is_duration,
    to_integer,
    to_number,
    route_day_id,
)
from fleetlens.functions.text import WHITESPACE, strip_ws, tokens

__all__ = [
    "DECIMAL_PATTERN",
    "DURATION_PATTERN",
    "INTEGER_PATTERN",
    "WHITESPACE",
    "duration_minutes",
    "is_decimal",
    "is_duration",
    "route_day_id",
    "strip_ws",
    "to_integer",
    "to_number",
    "tokens",
]
