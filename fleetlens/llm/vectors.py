"""Near-duplicate embeddings: every pair compared, most of them in 8-bit integers.

Vectors are scaled to length one and rounded to 8-bit integers. The length of
what the rounding took away bounds how far the cosine of two vectors can be
from the product of their rounded forms. A pair whose product plus bound stays
below the threshold is no link, one whose product minus bound reaches it is
one, and only the pairs between are computed anew in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.graph import components, merge
from fleetlens.llm.tables import stored, tiles

TILE_ROWS = 4096
BLOCK_ROWS = 256
# Pairs computed in double precision at a time.
EXACT_PAIRS = 20_000
# More than what double precision can err in a cosine.
ROUNDING = 1e-12


def usable(embedding: str) -> F.Column:
    """Whether a vector has a direction: not null, not zero and all its components finite."""
    each = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(each & F.exists(embedding, lambda x: x != 0), F.lit(False))


class Quantised:
    """A tile of vectors with their 8-bit forms and the lengths of the rounding errors."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow or underflow in squares
        self.exact /= np.linalg.norm(self.exact, axis=1, keepdims=True)
        self.step = np.abs(self.exact).max(axis=1) / 127
        self.codes = np.rint(self.exact / self.step[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.exact - self.codes * self.step[:, None], axis=1)
        # Sums of 8-bit products are whole numbers; 32-bit floats hold them exactly up to 2^24.
        self.kind = np.float32 if vectors.shape[1] * 127**2 < 2**24 else np.float64
        self.wide = self.codes.astype(self.kind)


def linked(a: Quantised, b: Quantised, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs with a cosine of at least ``threshold``; each pair once if both tiles are the same."""
    slack = a.error.max() + b.error.max() + a.error.max() * b.error.max()
    floor = (threshold - slack) / (a.step.max() * b.step.max()) if threshold > slack else -np.inf
    for at in range(0, len(a.codes), BLOCK_ROWS):
        products = a.wide[at : at + BLOCK_ROWS] @ b.wide.T
        i, j = np.nonzero(products >= floor)
        if same:
            i, j = i[later := j > i + at], j[later]
        about = products[i, j] * a.step[i + at] * b.step[j]
        i += at
        bound = a.error[i] + b.error[j] + a.error[i] * b.error[j] + ROUNDING
        sure = about - bound >= threshold
        for k in np.array_split(open_ := np.flatnonzero(~sure & (about + bound >= threshold)), len(open_) // EXACT_PAIRS + 1):
            sure[k] = np.einsum("ij,ij->i", a.exact[i[k]], b.exact[j[k]]) >= threshold
        yield i[sure], j[sure]


def tile_links(a: pa.StructArray, b: pa.StructArray, threshold: float, same: bool) -> list[np.ndarray]:
    """Of every vector that has links here: its node, how many rows it is linked with, and a node it is joined to."""
    tile = [{f: x.field(f) for f in ("node", "copies", "embedding")} for x in ((a,) if same else (a, b))]
    nodes, copies = (np.concatenate([t[f].to_numpy() for t in tile]) for f in ("node", "copies"))
    packed = [Quantised(t["embedding"].flatten().to_numpy().astype(np.float64).reshape(len(t["node"]), -1)) for t in tile]
    shift = 0 if same else len(a)
    roots, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    for i, j in linked(packed[0], packed[-1], threshold, same):
        j = j + shift
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        starts = np.flatnonzero(np.diff(i, prepend=-1))  # pairs come row by row
        for node, members in zip(i[starts], np.split(j, starts[1:])):
            merge(roots, np.append(members, node))
    found = np.flatnonzero(links)
    return [nodes[found], links[found], nodes[roots[found]]]


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Rows are linked if their cosine, in double precision, is at least
    ``threshold`` (over 0). ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and
    ``kept`` marks the row that has it. Vectors that are null, empty, zero or
    hold null or non-finite components have no links, and vectors of different
    lengths are not linked. Equal vectors are compared once and counted as
    often as they come. A row without ``vec_id`` is linked like any other but
    names no group. Other columns are ignored.

    Tiles of vectors meet in a round, each with half of the others, so every
    pair of tiles meets once and all tasks get the same number of pairs.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    valid = rows.where(usable("embedding"))
    equal = valid.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(equal.select(F.monotonically_increasing_id().alias("node"), F.size("embedding").alias("dim"), "*"), "vectors")
    packed = stored(tiles(distinct, ["dim"], "node", ["node", "copies", "embedding"], TILE_ROWS), "tiles")
    step = F.explode(F.sequence(F.lit(0), F.floor(F.col("tiles") / 2)))
    left = packed.select("dim", "tile", "tiles", F.col("members").alias("a"), step.alias("step"))
    # With an even number of tiles the opposite ones would meet twice.
    left = left.where("step * 2 < tiles or tile < step").withColumn("other", F.expr("pmod(tile + step, tiles)"))
    right = packed.select("dim", F.col("tile").alias("other"), F.col("members").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                same, a, b = (batch.column(c)[k] for c in range(3))
                found = tile_links(a.values, b.values, threshold, same.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["node", "links", "root"])

    met = left.join(right, ["dim", "other"]).select(F.expr("step = 0").alias("same"), "a", "b")
    links = stored(met.mapInArrow(compare, "node long, links long, root long"), "vector-links")
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (
        distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    found = named.join(first, "component").select("embedding", n_links, "component_id")
    linked_rows = valid.join(found, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable("embedding")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked_rows.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
