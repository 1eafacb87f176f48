"""Passages that documents share, word for word or nearly so.

A paragraph is a line of a text with at least ``min_words`` words, or as many
words in neighbouring shorter lines, up to a blank or a long one. Equal
paragraphs are counted as one. The others are found by MinHash: the smallest of
many hashes over a paragraph's shingles agree as often as its shingles do, so
paragraphs that agree in a whole band of them are compared by the exact Jaccard
similarity of their shingles. Groups are the connected components of the
paragraphs that reach the threshold, and each group keeps its first paragraph.

A passage can also repeat inside paragraphs that otherwise differ. Every run of
``run_words`` words or more that two documents share is therefore found as well,
wherever it lies and however its lines are broken: by the search for repeated
strings of :mod:`fleetlens.llm.suffixes`, over codes of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.graph import components, merge
from fleetlens.llm.suffixes import repeated_ranges
from fleetlens.llm.tables import stored, tiles

# Two passages at a similarity of 0.8 share one of 8 bands of 3 hashes with a probability of 0.997.
BANDS, BAND_ROWS = 8, 3
SEED = 11
TILE_ROWS = 1024
# Documents whose paragraphs are told at a time.
BLOCK_ROWS = 500
# Bytes that stand for a word where texts are searched for shared runs.
WORD_BYTES = 4
# An odd factor has an inverse modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Distinct 32-bit hashes of the shingles."""
    count = len(words) - size + 1
    return np.unique(np.array([xxhash.xxh32_intdigest(b" ".join(words[i : i + size])) for i in range(count)], np.uint32))


def content_of(words: list[bytes]) -> bytes:
    return xxhash.xxh128_digest(b" ".join(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, from the hashes of the words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    powers, inverse = (np.cumprod(np.full(len(words), f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 2**64)))
    sums = np.cumsum(np.append(np.uint64(0), words * powers))
    runs = (sums[size:] - sums[:-size]) * inverse[: len(words) - size + 1]
    return (runs ^ (runs >> np.uint64(32))) * np.uint64(FACTOR)


def paragraphs(lengths: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and lengths of the paragraphs, from the words of each line."""
    short = (lengths > 0) & (lengths < min_words)
    lines = np.flatnonzero(~(short & np.append(False, short[:-1])))
    starts, sizes = (np.cumsum(lengths) - lengths)[lines], np.add.reduceat(lengths, lines)
    return starts[sizes >= min_words], sizes[sizes >= min_words]


def band_keys(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each span of shingles one number for each band of smallest hashes."""
    edges, padded = np.stack([starts, ends], axis=1).ravel(), np.append(shingles, np.uint64(0))
    keys = []
    for odd, added in zip(*factors):
        hashes = padded * odd[:, None] + added[:, None]
        hashes ^= hashes >> np.uint64(32)
        least = np.minimum.reduceat(hashes, edges, axis=1)[:, ::2]
        keys.append((least * np.array([[1], [3**33], [5**25]], np.uint64)).sum(axis=0))
    return np.stack(keys, axis=1).view(np.int64)


def passages(docs: DataFrame, shingle_words: int, min_words: int) -> DataFrame:
    """``(doc_id, passage, words, content, bands)`` of every paragraph; ``passage`` is the number of its first word."""
    draw = np.random.default_rng(SEED)
    factors = draw.integers(0, 2**63, (2, BANDS, BAND_ROWS), dtype=np.uint64)
    factors[0] |= np.uint64(1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, BLOCK_ROWS) for whole in batches for at in range(0, whole.num_rows, BLOCK_ROWS)):
            counts, starts, sizes, contents, bands = [], [], [], [], []
            for text in batch.column(1):
                lines = [line.split() for line in (text.as_py() or b"").lower().split(b"\n")]
                words = [word for line in lines for word in line]
                hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
                at, length = paragraphs(np.array([len(line) for line in lines]), min_words)
                if len(at):
                    starts += at.tolist()
                    sizes += length.tolist()
                    contents += [content_of(words[i : i + n]) for i, n in zip(at, length)]
                    bands += list(band_keys(run_hashes(hashes, shingle_words), at, at + length - shingle_words + 1, factors))
                counts.append(len(at))
            columns = [np.repeat(batch.column(0).to_numpy(), counts), starts, sizes, contents, bands]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "passage", "words", "content", "bands"])

    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(find, "doc_id long, passage int, words int, content binary, bands array<long>")


def word_codes(text: bytes) -> bytes:
    """4 bytes in place of every word, A-Z counting as lower case."""
    return b"".join([xxhash.xxh32_digest(word) for word in text.lower().split()])


def shared_runs(docs: DataFrame, run_words: int) -> DataFrame:
    """``(doc_id, passage, words, first_doc_id, first_passage, removed)`` for the runs that an earlier document holds too."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = repeated_ranges(texts, WORD_BYTES * run_words, word_codes).where("doc_id != first_doc_id")
    # A range may begin or end inside a word where codes have some bytes in common by chance.
    begin, end = F.ceil(F.col("start") / WORD_BYTES), F.floor((F.col("start") + F.col("count") - 1) / WORD_BYTES) + run_words
    shift = F.expr(f"(start - first_start) div {WORD_BYTES}")
    spans = found.where(f"(start - first_start) % {WORD_BYTES} = 0").select("doc_id", begin.cast("int").alias("passage"), (end - begin).cast("int").alias("words"), "first_doc_id", (begin - shift).cast("int").alias("first_passage"))
    spans = stored(spans.where(F.col("words") >= run_words), "shared-runs")
    firsts = spans.select(F.col("first_doc_id").alias("doc_id"), F.col("first_passage").alias("passage"), "words", "first_doc_id", "first_passage").distinct()
    return joined_spans(spans.union(firsts))


def joined_spans(spans: DataFrame) -> DataFrame:
    """Spans that overlap or touch, and do so in the first document too, made one."""
    pair = ["doc_id", "first_doc_id", "shift"]
    in_order = Window.partitionBy(*pair).orderBy("passage", "words")
    reached = F.max(F.col("passage") + F.col("words")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("shift", F.col("passage") - F.col("first_passage")).withColumn("begins", F.coalesce(F.col("passage") > reached, F.lit(True)).cast("int"))
    numbered = begins.withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*pair, "run").agg(F.min("passage").alias("passage"), F.max(F.col("passage") + F.col("words")).alias("end"))
    removed = (F.col("doc_id") != F.col("first_doc_id")) | (F.col("shift") != 0)
    return runs.select("doc_id", "passage", (F.col("end") - F.col("passage")).alias("words"), "first_doc_id", (F.col("passage") - F.col("shift")).alias("first_passage"), removed.alias("removed"))


def shingles_of(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``(node, shingles)`` for the passages listed in ``nodes(node, content, first)``, from the texts they first occur in."""
    wanted = nodes.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("node", "content", "first.passage", "first.words")).alias("wanted"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, asked in zip(*batch.columns):
                everything = (text.as_py() or b"").lower().split()
                for want in asked.as_py():
                    words = everything[want["passage"] : want["passage"] + want["words"]]
                    if content_of(words) == want["content"]:  # rows that repeat a doc_id may differ
                        rows.append((want["node"], shingle_hashes(words, shingle_words).view(np.int32)))
            columns = list(zip(*rows)) or [()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.list_(pa.int32()))], ["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).join(wanted, "doc_id").select("text", "wanted")
    return texts.mapInArrow(find, "node long, shingles array<int>").dropDuplicates(["node"])


def similar(a: pa.StructArray, b: pa.StructArray, threshold: float, same: bool) -> list[tuple[int, int]]:
    """Links that join the passages of two tiles as all pairs with a Jaccard similarity of ``threshold`` do."""
    nodes = np.concatenate([x.field("node").to_numpy() for x in ((a,) if same else (a, b))])
    sets = [set(s.values.to_numpy().tolist()) for x in ((a,) if same else (a, b)) for s in x.field("shingles")]
    roots = np.arange(len(nodes))
    for i in range(len(a)):
        start = i + 1 if same else len(a)
        for j in np.flatnonzero(roots[start:] != roots[i]) + start:
            if roots[j] != roots[i]:
                both = len(sets[i] & sets[j])
                if both >= threshold * (len(sets[i]) + len(sets[j]) - both):
                    merge(roots, np.array([i, j]))
    return [(nodes[i], nodes[roots[i]]) for i in np.flatnonzero(roots != np.arange(len(roots)))]


def repeated_passages(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, min_words: int = 20, run_words: int = 50) -> DataFrame:
    """``(doc_id, passage, words, first_doc_id, first_passage, removed)`` for every passage that occurs again.

    ``passage`` is the number of its first word in the text, from 0, and
    ``words`` its length. Rows are whole paragraphs and whole runs of words
    that two documents share, which may overlap. The first passage of a group of
    paragraphs is the one in the smallest ``doc_id``, nearest to its start; all
    others are to be removed. A shared run is to be removed where an earlier
    document holds it; of several one is told. A-Z count as lower case and white
    space only separates words. Null and empty texts have no passages, nor
    have documents without ``doc_id``. Rows that repeat a ``doc_id`` are one
    document, so they alone make no repetition. Other columns are ignored.
    """
    if min_words < shingle_words:
        raise ValueError("a paragraph needs at least the words of a shingle")
    docs = docs.where("doc_id is not null")
    found = stored(passages(docs, shingle_words, min_words), "passages")
    place = F.struct("doc_id", "passage", "words")
    distinct = found.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.min_by("bands", place).alias("bands"))
    distinct = stored(distinct.select(F.monotonically_increasing_id().alias("node"), "*"), "distinct-passages")
    banded = distinct.select("node", F.posexplode("bands").alias("band", "key"))
    buckets = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
    # Bands mostly find the same passages again; one bucket for each set of passages is enough.
    chosen = buckets.where("n > 1").groupBy("n", "members").agg(F.min(F.struct("band", "key")).alias("bucket")).select("bucket.*")
    members = stored(banded.join(chosen, ["band", "key"]), "bucket-members")
    candidates = distinct.drop("bands").join(members.select("node").distinct(), "node")
    compared = members.join(shingles_of(docs, candidates, shingle_words), "node")
    packed = stored(tiles(stored(compared, "bucket-shingles"), ["band", "key"], "node", ["node", "shingles"], TILE_ROWS), "tiles")
    # Every pair of tiles is a key of its own, so a common band is compared in many tasks.
    left = packed.select("band", "key", "tile", F.col("members").alias("a"), F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("other"))
    right = packed.select("band", "key", F.col("tile").alias("other"), F.col("members").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for same, a, b in zip(*batch.columns) for link in similar(a.values, b.values, threshold, same.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    met = left.join(right, ["band", "key", "other"]).select((F.col("tile") == F.col("other")).alias("same"), "a", "b")
    groups = components(met.mapInArrow(compare, "a long, b long"))
    named = distinct.drop("bands").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ends = named.groupBy("component").agg(F.min("first").alias("group_first"), F.max("last").alias("group_last")).where("group_first != group_last")
    member = named.join(ends, "component").select("content", "group_first")
    spans = found.select("doc_id", "passage", "words", "content").join(member, "content")
    whole = spans.select(
        "doc_id",
        "passage",
        "words",
        F.col("group_first.doc_id").alias("first_doc_id"),
        F.col("group_first.passage").alias("first_passage"),
        (place != F.col("group_first")).alias("removed"),
    )
    return whole.union(shared_runs(docs, run_words)).distinct()
