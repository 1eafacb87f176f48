"""Word jobs over free-text note lines.

Words are cut at runs of Unicode white space (see ``functions.text``) and
compared by exact code points. Counting is a hash aggregation with map-side
combining, so frequent words shrink to one row per map task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import tokens
from fleetlens.operators.rollup import top_k

# Groups of words with a sketch each, words a sketch reports and words it tracks.
SKETCHES, REPORTED, TRACKED = 64, 200, 1000


def tokenize_lines(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """One row per word occurrence: ``line_id, pos, word``."""
    return lines.select(
        F.col(id_col).alias("line_id"),
        F.posexplode(tokens(F.col(value_col))).alias("pos", "word"),
    )


def words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per word occurrence, word only."""
    return lines.select(F.explode(tokens(F.col(value_col))).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of each distinct word: ``word, count``."""
    return words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties broken by code point order."""
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select("rank", "word", "count")


def heavy_hitters(word_rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Words whose share of all occurrences exceeds ``share``, with approximate counts.

    Words are dealt to ``SKETCHES`` groups by their hash, and each group keeps a
    sketch of its most frequent words, built before the shuffle and merged
    after it. A sketch of ``TRACKED`` words errs by a small part of its own
    group's occurrences. Words are returned when their estimate is at least
    three quarters of ``share``, so every word above ``share`` is in and none
    below half of it is.
    """
    group = F.pmod(F.xxhash64("word"), F.lit(SKETCHES))
    sketches = word_rows.groupBy(group.alias("part")).agg(
        F.expr(f"approx_top_k(word, {REPORTED}, {TRACKED})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    total = sketches.agg(F.sum("n")).scalar()
    found = sketches.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("count"))
    return found.where(F.col("count") >= F.lit(0.75 * share) * total)
