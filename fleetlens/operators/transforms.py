"""Row-wise transforms: pairing, mapping to lists, flattening and filters.

Each is a single narrow projection or filter that Spark fuses into the scan's
generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parse import to_integer


def pair_with_one(df: DataFrame, cols: Sequence[str], name: str = "one") -> DataFrame:
    """Keep ``cols`` and add the constant 1."""
    return df.select(*cols, F.lit(1).alias(name))


def map_to_array(df: DataFrame, key: str, exprs: Sequence[Column], name: str = "values") -> DataFrame:
    """One list per row built from ``exprs``."""
    return df.select(key, F.array(*exprs).alias(name))


def flat_map(df: DataFrame, key: str, exprs: Sequence[Column], index: str = "k", name: str = "value") -> DataFrame:
    """One row per element of the list built from ``exprs``, with its position."""
    return df.select(key, F.posexplode(F.array(*exprs)).alias(index, name))


def filter_not_equal(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows whose ``col`` equals ``value`` exactly; NULLs are kept."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def filter_odd(df: DataFrame, key: str, col: str, name: str = "n") -> DataFrame:
    """Rows whose text is an odd 64-bit integer, with the number.

    Negative numbers count (``pmod(-3, 2)`` is 1); ``3.0`` and ``x5`` are not
    integers.
    """
    n = to_integer(F.col(col))
    return df.select(key, n.alias(name)).where(F.pmod(F.col(name), F.lit(2)) == 1)


def select_group(df: DataFrame, col: str, value: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly, projected to ``keep``."""
    return df.where(F.col(col) == F.lit(value)).select(*keep)
