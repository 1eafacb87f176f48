"""Jobs over the free-text note lines: word counts and row-wise exercises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import transforms as tr
from fleetlens.operators import words as w
from fleetlens.plans.common import text_lines


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each white-space separated word over all note lines."""
    return w.word_count(text_lines(spark, base_dir))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word occurrence with its position in the line."""
    return w.tokenize_lines(text_lines(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, exactly."""
    return w.top_words(w.word_count(text_lines(spark, base_dir)), k)


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words above one percent of all occurrences, with approximate counts."""
    return w.heavy_hitters(w.words(text_lines(spark, base_dir)))


def pair_with_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every note line paired with the number one."""
    return tr.pair_with_one(text_lines(spark, base_dir), ["line_id", "value"])


def _xs(line_id: str = "line_id"):
    x = F.col(line_id)
    return [x, x * F.lit(100), F.lit(42).cast("bigint")]


def map_to_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line number x mapped to the list [x, 100x, 42]."""
    return tr.map_to_array(text_lines(spark, base_dir), "line_id", _xs())


def flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line number x flattened to the rows x, 100x and 42."""
    return tr.flat_map(text_lines(spark, base_dir), "line_id", _xs())


def filter_not_equal(spark: SparkSession, base_dir: str, value: str = "b") -> DataFrame:
    """Note lines whose text is not exactly ``value``."""
    return tr.filter_not_equal(text_lines(spark, base_dir), "value", value).select("line_id", "value")


def filter_odd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Note lines holding an odd integer, with the number."""
    return tr.filter_odd(text_lines(spark, base_dir), "line_id", "value")
