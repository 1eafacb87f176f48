"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

Each of several tables turns all vectors by a pseudo-random rotation (three
rounds of sign flips and a fast Hadamard transform) and files a vector under
the signed axis it then lies nearest to. A query looks in the buckets of its
nearest axes in every table, and what it finds there is ranked by the exact
cosine of the original vectors.

Measured on 51,000 unit vectors of 64 dimensions whose nearest neighbours lie
at a cosine of only 0.4, the defaults find more than nine in ten of the true
five nearest. Such far neighbours need about half of all vectors to be looked
at; nearer ones are found with fewer ``probes``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored, tiles
from fleetlens.llm.vectors import usable

TABLES = 4
PROBES = 24
SEED = 20
INDEX_TILE, QUERY_TILE = 8192, 1024
# Tiles of either kind that meet in one task.
BLOCK_TILES = 16
# More than what a matrix product can err in a cosine.
ROUNDING = 1e-9


def signed_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """How far each turned vector reaches along every axis and, in the second half, against it."""
    rows, dim = vectors.shape
    size = 1 << max(0, dim - 1).bit_length()
    turned = np.zeros((rows, size))
    turned[:, :dim] = vectors
    signs = np.random.default_rng([SEED, table, dim]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        turned *= flips
        half = 1
        while half < size:
            pairs = turned.reshape(rows, -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
            half *= 2
    return np.hstack([turned, -turned])


def filed(vectors: DataFrame, tables: int, probes: int | None) -> DataFrame:
    """``(dim, place, vec_id, embedding)``: each vector under its ``probes`` nearest axes (None: all) of every table."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for dim in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == dim))
                matrix = rows.column(1).flatten().to_numpy().reshape(-1, dim)
                for table in range(tables):
                    reach = signed_axes(scaled(matrix), table)
                    width = reach.shape[1]
                    nearest = np.argsort(-reach, axis=1, kind="stable")[:, :probes]
                    took = rows.take(pa.array(np.repeat(np.arange(len(matrix)), nearest.shape[1])))
                    places = (nearest + table * width).ravel().astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), dim, np.int32)), pa.array(places), *took.columns], ["dim", "place", "vec_id", "embedding"])

    return vectors.mapInArrow(place, "dim int, place int, vec_id long, embedding array<double>")


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors in the same directions whose squares neither overflow nor vanish; a power of 2 changes no digit."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def rank(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the largest cosine, ties to smaller ids; ``near`` has the cosines up to rounding."""
    if len(near) > k:
        at = np.flatnonzero(near >= np.partition(near, -k)[-k] - ROUNDING)
        vectors, ids = vectors[at], ids[at]
    # Summed row by row, so that equal vectors get equal scores.
    scores = (vectors * query).sum(axis=1) / (np.sqrt((vectors**2).sum(axis=1)) * np.sqrt((query**2).sum()))
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def meeting(held: DataFrame, asked: DataFrame) -> DataFrame:
    """``(a, b)``: every tile of vectors with every tile of queries at the same place.

    A place with many tiles is cut into blocks, and each pair of blocks meets by itself.
    """
    place, block = ["dim", "place"], F.floor(F.col("tile") / BLOCK_TILES)

    def copies(own: DataFrame, other: DataFrame, names: list[str], members: str) -> DataFrame:
        blocks = other.select(*place, F.ceil(F.col("tiles") / BLOCK_TILES).alias("blocks")).distinct()  # one row a place
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        return own.join(blocks, place).select(*place, block.alias(names[0]), each.alias(names[1]), F.col("members").alias(members))

    left, right = copies(held, asked, ["block", "other"], "a"), copies(asked, held, ["other", "block"], "b")
    return left.join(right, [*place, "block", "other"]).select("a", "b")


def search(index: DataFrame, queries: DataFrame, k: int, tables: int, probes: int | None) -> DataFrame:
    """``(query_id, vec_id, score)``: the ``k`` nearest found in each place that a query looks in."""
    columns = ["vec_id", "embedding"]
    held = tiles(stored(filed(index, tables, 1), "index"), ["dim", "place"], "vec_id", columns, INDEX_TILE)
    asked = tiles(stored(filed(queries, tables, probes), "probes"), ["dim", "place"], "vec_id", columns, QUERY_TILE)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k_row in range(batch.num_rows):
                (ids, vectors), (query_ids, asking) = (
                    (x.field("vec_id").to_numpy(), scaled(x.field("embedding").flatten().to_numpy().reshape(len(x), -1))) for x in (batch.column(c)[k_row].values for c in (0, 1))
                )
                unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                near = asking @ unit.T / np.linalg.norm(asking, axis=1, keepdims=True)
                out = []
                for q, query in enumerate(asking):
                    other = ids != query_ids[q]
                    found, scores = rank(query, vectors[other], ids[other], k, near[q, other])
                    out.append((np.full(len(found), query_ids[q]), found, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return meeting(held, asked).mapInArrow(compare, "query_id long, vec_id long, score double")


def best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` nearest vectors found, nearest first.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored.
    The score is the cosine in double precision, ties go to the smaller
    ``vec_id``, and a vector is no neighbour of a query with its own
    ``vec_id``. Rows without ``vec_id`` and vectors that are null, empty, zero
    or hold null or non-finite components take no part; vectors of another
    length than the query's are no candidates. A query that finds fewer than
    ``k`` neighbours is compared with all vectors.

    Of equal vectors only the ``k + 1`` with the smallest ids can be among the
    nearest, so the index holds no more of them.
    """
    valid = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & usable("embedding"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    index = stored(valid(vectors).distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n"), "vectors")
    asked = stored(valid(queries).distinct(), "queries")
    found = stored(best(search(index, asked, k, tables, probes), k), "neighbours")
    short = asked.join(found.where(F.col("rank") == k), F.col("query_id") == asked.vec_id, "left_anti")
    if not short.isEmpty():
        rest = best(search(index, short, k, 1, None), k)
        found = found.join(short, F.col("query_id") == short.vec_id, "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")
