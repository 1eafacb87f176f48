"""Cell readings against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from fleetlens.functions import duration_minutes, to_integer, to_number

# Characters that matter to the rules: digits, signs, separators, letters and white space.
ALPHABET = list("0123456789+-.eE:,_ adx") + ["\t", " ", "　", "​"]
cells = st.lists(st.text(alphabet=ALPHABET, max_size=8), min_size=1, max_size=60)


def py_number(s):
    t = s.strip()
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def py_integer(s):
    t = s.strip()
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    return None


def py_minutes(s):
    parts = s.split(":")
    if len(parts) != 2:
        return None
    h, m = (py_integer(p) for p in parts)
    if h is None or m is None:
        return None
    v = 60 * h + m
    return v if -(2**31) <= v < 2**31 else None


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(cells)
def test_cell_readings_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    # A column name takes the one-expression path, a Column the Column-API path.
    got = df.select(
        "i",
        to_number("t").alias("n"), to_integer("t").alias("k"), duration_minutes("t").alias("m"),
        to_number(F.col("t")).alias("n2"), to_integer(F.col("t")).alias("k2"), duration_minutes(F.col("t")).alias("m2"),
    ).collect()
    for r in got:
        t = texts[r["i"]]
        assert r["n"] == r["n2"] == py_number(t), t
        assert r["k"] == r["k2"] == py_integer(t), t
        assert r["m"] == r["m2"] == py_minutes(t), t
