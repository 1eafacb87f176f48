"""Groups of linked rows: connected components of a distributed table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored


def merge(roots: np.ndarray, members: np.ndarray) -> None:
    """Give all nodes that share a root with one of ``members`` the smallest of these roots."""
    found = np.unique(roots[members])
    if len(found) > 1:
        roots[np.isin(roots, found[1:])] = found[0]


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each step
    keeps the groups connected and the paths get shorter by a factor, so long
    chains take few rounds. Each round's links are stored in the shared
    folder. Links of a node with itself and null nodes are ignored.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    pairs = stored(links.where("a != b").select(high, low).distinct(), "links")
    seen = None
    while (state := pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = state
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        pairs = stored(small.where("a != b").distinct(), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
