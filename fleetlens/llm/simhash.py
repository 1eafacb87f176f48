"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A document's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it. Two documents are linked if their fingerprints differ
in at most ``max_bits`` bits, and groups are the connected components.

Equal fingerprints are compared once. The others are packed into tiles by how
many bits are set in each quarter of the fingerprint. Every differing bit
changes one of these four counts by one, so tiles whose counts differ by more
than ``max_bits`` in all can hold no link and never meet. The rest are
compared whole, with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.graph import components, merge
from fleetlens.llm.tables import stored, tiles

HASH_SEED = 42
QUARTERS = (0, 16, 32, 48)
# A bit count takes 5 bits of a cell number; counts start at 8, so that a neighbour's never leaves its 5 bits.
CELL_BITS, CELL_START = 5, 8
TILE_ROWS = 4096
# Fingerprints of a tile compared with a whole other tile at a time, and shingles counted at a time.
BLOCK_ROWS = 64
BLOCK_SHINGLES = 100_000


def fingerprint(text: bytes, size: int) -> int:
    """SimHash over shingles of ``size`` words, of the text with A-Z in lower case; 0 for no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(size, len(words)) - 1 :].tolist()
    set_in = np.zeros(64, np.int64)
    for a in range(0, len(ends), BLOCK_SHINGLES):
        spans = zip(starts[a : a + BLOCK_SHINGLES], ends[a : a + BLOCK_SHINGLES])
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_in * 2 > len(ends), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int, same: bool) -> Iterator[tuple[int, int]]:
    """Links between two tiles, as few as join what all of them join; numbers of ``b`` follow those of ``a``."""
    roots = np.arange(len(a) if same else len(a) + len(b))
    shift = 0 if same else len(a)
    for at in range(0, len(a), BLOCK_ROWS):
        near = np.bitwise_count(a[at : at + BLOCK_ROWS, None] ^ b[None, :]) <= max_bits
        for row in np.flatnonzero(near.any(axis=1)):
            merge(roots, np.append(np.flatnonzero(near[row]) + shift, at + row))
    for node in np.flatnonzero(roots != np.arange(len(roots))):
        yield int(node), int(roots[node])


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints reachable over at most ``max_bits`` differing bits a step."""
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", q).bitwiseAND(0xFFFF)) + CELL_START for q in QUARTERS]
    cell = sum((c * (1 << CELL_BITS * i) for i, c in enumerate(counts)), F.lit(0))
    packed = stored(tiles(distinct.select("fingerprint", cell.alias("cell")), ["cell"], "fingerprint", ["fingerprint"], TILE_ROWS), "tiles")
    steps = [d for d in product(range(-max_bits, max_bits + 1), repeat=len(QUARTERS)) if sum(map(abs, d)) <= max_bits and d >= (0,) * len(d)]
    near = F.array([F.col("cell") + sum(x << CELL_BITS * i for i, x in enumerate(d)) for d in steps])
    # Every pair of tiles is a key of its own, so a cell with many tiles is compared in many tasks.
    cells = packed.select("cell", "tiles").distinct()
    met = cells.select("cell", F.explode(near).alias("other")).join(cells.select(F.col("cell").alias("other"), F.col("tiles").alias("others")), "other")
    partners = met.groupBy("cell").agg(F.collect_list(F.struct("other", "others")).alias("partners"))
    left = packed.join(partners, "cell").select("cell", "tile", F.col("members.fingerprint").alias("a"), F.explode("partners").alias("partner"))
    left = left.select("cell", "tile", "a", "partner.other", F.explode(F.sequence(F.lit(0), F.col("partner.others") - 1)).alias("other_tile"))
    right = packed.select(F.col("cell").alias("other"), F.col("tile").alias("other_tile"), F.col("members.fingerprint").alias("b"))
    pairs = left.where("cell != other or tile <= other_tile").join(right, ["other", "other_tile"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for same, a, b in zip(*batch.columns):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                nodes = np.concatenate([a, b])
                links += [(nodes[x], nodes[y]) for x, y in close_pairs(a, b, max_bits, same.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    same = F.expr("cell = other and tile = other_tile").alias("same")
    return pairs.select(same, "a", "b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, its own
    included. Other columns are ignored. Documents without words have the
    fingerprint 0 and are linked like any other; a null text is one of them.
    Rows that repeat a ``doc_id`` are returned as often as they come. A row
    without ``doc_id`` links like any other but names no group; a group of
    such rows alone has a null ``component_id``. ``max_bits`` is at most 8.
    """
    if not 0 <= max_bits <= CELL_START - 1:
        raise ValueError("max_bits must be from 0 to 7")
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return prints.join(named.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The first row of every group of near duplicates, with the columns of ``docs``.

    The first is the one with the smallest ``doc_id``; rows without one come
    last. Of rows that share it, or have none, one stays too.
    """
    # Row numbers are stored, as they can differ when they are computed again.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-rows")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, max_bits)
    named = found.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")
