"""Long strings that occur earlier in the corpus, found by sorting suffixes.

A text repeats itself or an earlier one where ``span`` bytes in a row have
stood before. Every window of ``span`` bytes holds one anchor, the shorter
string in it with the smallest hash, so equal windows have equal anchors at
equal places. Neighbouring windows with one anchor travel as one segment, and
only segments whose anchor occurs again are looked at further:

* Segments that are equal as a whole repeat all their windows.
* Of the others, the first of each kind is fetched as text. The suffixes that
  start in it are put in order by a mergesort. Prefix hashes and a binary search
  for the length that two suffixes have in common replace the comparison byte
  by byte, and equal neighbours are then compared in full.

An anchor with more different surroundings than ``MANY`` is too much for one
task; hashes of its single windows are compared by Spark instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

# Windows that can share an anchor.
WINDOWS = 61
# Bytes hashed at a time; longer texts are taken in pieces.
PIECE = 1 << 18
# Segments compared before they leave a map task, and bytes of segments sorted at a time.
BLOCK_SEGMENTS, SORTED_BYTES = 1 << 18, 1 << 20
MANY = 2048
PARTS = 64
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class PrefixHashes:
    """Hashes of any stretch of some bytes, from sums over its beginnings."""

    size = PIECE + SORTED_BYTES
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, which: int = 0):
        if which not in self.tables:
            powers, inverse = (np.cumprod(np.full(self.size, f, np.uint64)) for f in (FACTORS[which], pow(FACTORS[which], -1, 2**64)))
            self.tables[which] = np.random.default_rng(which).integers(0, 2**64, 256, np.uint64), powers, inverse
        values, powers, self.inverse = self.tables[which]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(FACTORS[1])
    return hashes ^ (hashes >> np.uint64(29))


def segments(text: bytes, span: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, hash of the whole, first window, number of windows and place of the anchor of every segment."""
    gram = span - WINDOWS + 1
    for at in range(0, len(text) - span + 1, PIECE):
        data = np.frombuffer(text, np.uint8, min(PIECE + span - 1, len(text) - at), at)
        hashes = PrefixHashes(data)
        anchors = mixed((hashes.sums[gram:] - hashes.sums[:-gram]) * hashes.inverse[: len(data) - gram + 1])
        # The smallest hash, of equal ones the first: half of each number is the hash, half the place.
        least, width = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64), 1
        while width < WINDOWS:
            step = min(width, WINDOWS - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(first, append=len(place))
        yield anchors[place[first]], mixed(hashes.of(first, count + span - 1)), first + at, count, place[first] - first


SEGMENT = "key long, whole int, doc_id long, version int, start int, count int, anchor int, first_doc_id long, first_start int"
NAMES = [c.split()[0] for c in SEGMENT.split(", ")]


def segment_rows(docs: DataFrame, span: int, code: Callable[[bytes], bytes]) -> DataFrame:
    """All segments; those that stood earlier in the same block of documents have ``first_doc_id`` and ``first_start``."""
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]

    def block(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        key, whole, doc_id, version, start, count, anchor = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((start, version, doc_id, whole, key))
        changed = lambda *columns: np.append(True, np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0))
        begins = changed(key, whole)
        moves = np.cumsum(changed(doc_id, version, start) & ~begins)
        known = np.zeros(len(key), bool)
        known[order] = moves > np.maximum.accumulate(np.where(begins, moves, 0))
        leader = np.empty(len(key), np.int64)
        leader[order] = order[np.maximum.accumulate(np.where(begins, np.arange(len(key)), 0))]
        first_doc_id, first_start = doc_id[leader], start[leader]
        # Known segments that follow each other are told as one, under a key that no other row has.
        at = np.flatnonzero(known)
        steady = [np.diff(c[at]) == 0 for c in (doc_id, version, first_doc_id, first_start - start)]
        follows = np.all(steady, axis=0) & (start[at][1:] == (start + count)[at][:-1])
        runs = np.flatnonzero(np.append(True, ~follows)[: len(at)])
        if len(at):
            count[at[runs]] = np.add.reduceat(count[at], runs)
            key[at] = mixed(doc_id[at].view(np.uint64) * np.uint64(FACTORS[0]) + start[at].astype(np.uint64))
        kept = np.append(np.flatnonzero(~known), at[runs])
        columns = (key.view(np.int64), whole, doc_id, version, start, count, anchor, first_doc_id, first_start)
        unknown = [None] * 7 + [~known[kept]] * 2
        return pa.RecordBatch.from_arrays([pa.array(c[kept].astype(t.to_pandas_dtype()), t, mask=m) for c, t, m in zip(columns, kinds, unknown)], NAMES)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = code(text.as_py() or b"")
                for key, whole, start, count, anchor in segments(text, span):
                    same = lambda value, kind: np.full(len(key), value, kind)
                    found.append((key, whole.astype(np.uint32).view(np.int32), same(doc_id, np.int64), same(version_of(text), np.int32), start, count, anchor))
                    size += len(key)
                if size > BLOCK_SEGMENTS:
                    yield block(found)
                    found, size = [], 0
        if found:
            yield block(found)

    return docs.select("doc_id", "text").mapInArrow(find, SEGMENT)


def version_of(text: bytes) -> int:
    """Tells apart the texts of rows that repeat a ``doc_id``."""
    return crc32(text) >> 8


def packed(docs: DataFrame, code: Callable[[bytes], bytes] = bytes) -> DataFrame:
    """``(doc_id, packed)``: the texts compressed, as they are shuffled whole."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        press = zstandard.ZstdCompressor()
        return pa.array([press.compress(code(t.as_py() or b"")) for t in texts], pa.binary())

    return docs.select("doc_id", pack("text").alias("packed"))


def suffix_order(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes within their groups, and whether each one's first ``span`` bytes are those of the one before.

    ``groups`` ascends. Sorted runs are merged in pairs: every suffix looks up
    by binary search how many of the other run come before it.
    """
    hashes = PrefixHashes(data)

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Below 0, 0 or above 0, as the suffix at ``a`` is smaller than, equal to or larger than that at ``b``."""
        result = np.zeros(len(a), np.int64)
        open_ = np.flatnonzero(hashes.of(a, span) != hashes.of(b, span))
        a, b = a[open_], b[open_]
        common, step = np.zeros(len(a), np.int64), 1 << (span - 1).bit_length() - 1
        while step:
            longer = common + step < span
            size = np.where(longer, step, 0)
            common += size * (hashes.of(a + common, size) == hashes.of(b + common, size))
            step //= 2
        result[open_] = data[a + common].astype(np.int64) - data[b + common]
        return result

    order = np.arange(len(starts))
    first = np.searchsorted(groups, groups)
    end = np.searchsorted(groups, groups, "right")
    width, largest = 1, (end - first).max(initial=0)
    while width < largest:
        place = np.arange(len(order))
        run = (place - first) // width
        left = run % 2 == 0
        low = np.where(left, first + (run + 1) * width, first + (run - 1) * width)
        met = np.flatnonzero(low < end)
        low, high = low[met], np.minimum(low[met] + width, end[met])
        other, own, ties = low.copy(), starts[order[met]], ~left[met]
        active = np.arange(len(met))
        while len(active):
            middle = (low[active] + high[active]) // 2
            before = compare(starts[order[middle]], own[active])
            goes_on = (before < 0) | ((before == 0) & ties[active])
            low[active] = np.where(goes_on, middle + 1, low[active])
            high[active] = np.where(goes_on, high[active], middle)
            active = active[low[active] < high[active]]
        target = place.copy()
        # Its own run's part before it, and the other run's.
        target[met] = np.where(left[met], met, met - width) + low - other
        merged = np.empty_like(order)
        merged[target] = order
        order, width = merged, 2 * width
    at = starts[order]
    same = np.append(False, (groups[1:] == groups[:-1]) & (hashes.of(at[1:], span) == hashes.of(at[:-1], span)))
    windows = np.lib.stride_tricks.sliding_window_view(data, span)
    for part in np.array_split(np.flatnonzero(same), same.sum() // 50_000 + 1):
        same[part] = (windows[at[part]] == windows[at[part - 1]]).all(axis=1)
    return order, same


MARK = "doc_id long, version int, start int, count int, first_doc_id long, first_start int"


def sort_suffixes(rows: list[dict], span: int) -> pa.RecordBatch:
    """The windows of some whole groups of segments that an earlier segment of the group holds."""
    data = np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8)
    column = lambda name: np.array([r[name] for r in rows], np.int64)
    count, start, anchor, key = (column(c) for c in ("count", "start", "anchor", "key"))
    sizes = count + span - 1
    row = np.repeat(np.arange(len(rows)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(sizes) - sizes, count) + inside
    # Equal windows have their anchor at the same place.
    group = np.cumsum(np.append(0, np.diff(key) != 0))[row] * WINDOWS + anchor[row] - inside
    by_group = np.argsort(group, kind="stable")
    order, same = suffix_order(data, at[by_group], group[by_group], span)
    leader = np.empty(len(row), np.int64)
    leader[by_group[order]] = by_group[order][np.maximum.accumulate(np.where(same, 0, np.arange(len(row))))]
    again = np.sort(by_group[order[same]])
    # Windows that follow each other, and do so where they stood first, are told as one.
    steps = [np.diff(x) for x in (again, row[again], leader[again], row[leader[again]])]
    begins = np.flatnonzero(np.append(True, np.any([d != want for d, want in zip(steps, (1, 0, 1, 0))], axis=0))[: len(again)])
    doc_id, version, place = column("doc_id")[row], column("version")[row], start[row] + inside
    one, first = again[begins], leader[again[begins]]
    columns = [doc_id[one], version[one], place[one], np.diff(begins, append=len(again)), doc_id[first], place[first]]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t, safe=False) for c, t in zip(columns, kinds)], [c.split()[0] for c in MARK.split(", ")])


def repeated_in_groups(fetched: DataFrame, span: int) -> DataFrame:
    """Marks for the segments that share an anchor with few others: each group meets in one task."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if rows and all(row[c] == rows[-1][c] for c in ("key", "doc_id", "version", "start")):
                    continue  # the table holds this document twice
                if size > SORTED_BYTES // 2 and row["key"] != rows[-1]["key"]:
                    yield sort_suffixes(rows, span)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["bytes"])
        if rows:
            yield sort_suffixes(rows, span)

    return fetched.repartition("key").sortWithinPartitions("key", "doc_id", "version", "start").mapInArrow(find, MARK)


def repeated_windows(fetched: DataFrame, span: int) -> DataFrame:
    """Marks for the segments of very common anchors, window by window: all but the first of equal hashes of 128 bits."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.column("count").to_numpy()
            hashes = [[], []]
            for n, text in zip(count, batch.column("bytes")):
                for which, into in enumerate(hashes):
                    into.append(PrefixHashes(np.frombuffer(text.as_py(), np.uint8), which).of(np.arange(n), span).view(np.int64))
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            doc_id, version, start = (np.repeat(batch.column(c).to_numpy(), count) for c in ("doc_id", "version", "start"))
            columns = [*(np.concatenate(h) for h in hashes), doc_id, version, (start + inside).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "more", "doc_id", "version", "start"])

    place = F.struct("doc_id", "version", "start")
    rows = fetched.mapInArrow(find, "hash long, more long, doc_id long, version int, start int").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    local = rows.withColumn("first", F.min(place).over(Window.partitionBy("hash", "more", "part")))
    leading = local.where(place == F.col("first")).withColumn("first", F.min(place).over(Window.partitionBy("hash", "more")))
    again = local.union(leading).where(place != F.col("first"))
    return again.select("doc_id", "version", "start", F.lit(1).alias("count"), F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))


def repeated_ranges(docs: DataFrame, span: int, code: Callable[[bytes], bytes] = bytes) -> DataFrame:
    """``(doc_id, version, start, count, first_doc_id, first_start)``: runs of windows that stood earlier, and where.

    ``docs`` has a known ``doc_id`` and a binary ``text``, and ``code`` turns
    texts into the bytes that are searched. ``start`` is the byte that the
    first window starts at. Of several earlier
    places one is told, whose own windows are told in turn if they are repeats.
    """
    place = F.struct("doc_id", "version", "start")
    by_key, equal = Window.partitionBy("key"), Window.partitionBy("key", "whole").orderBy("doc_id", "version", "start")
    known = F.col("first_doc_id").isNotNull()
    met = segment_rows(docs, span, code).withColumn("met", F.count(F.lit(1)).over(by_key)).where(known | (F.col("met") > 1))
    found = stored(met.withColumn("nth", F.row_number().over(equal)).withColumn("first", F.first(place).over(equal)), "repeated-segments")
    earlier = [F.coalesce("first_doc_id", "first.doc_id").alias("first_doc_id"), F.coalesce("first_start", "first.start").alias("first_start")]
    sure = found.where(known | (place != F.col("first"))).select("doc_id", "version", "start", "count", *earlier)
    kinds = found.where(~known & (F.col("nth") == 1)).withColumn("kinds", F.count(F.lit(1)).over(by_key)).where("kinds > 1")
    wanted = kinds.groupBy("doc_id").agg(F.collect_list(F.struct("key", "version", "start", "count", "anchor", "kinds")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "doc_id", "version", "start", "count", "anchor", "kinds"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc_id, text, asked in zip(*(c.to_pylist() for c in batch.columns)):
                text = press.decompress(text)
                version = version_of(text)
                rows += [a | {"doc_id": doc_id, "bytes": text[a["start"] : a["start"] + a["count"] + span - 1]} for a in asked if a["version"] == version]
            yield pa.RecordBatch.from_arrays([*(pa.array([r[n] for r in rows], t) for n, t in zip(names, types)), pa.array([r["bytes"] for r in rows], pa.binary())], [*names, "bytes"])

    schema = "key long, doc_id long, version int, start int, count int, anchor int, kinds long, bytes binary"
    fetched = stored(packed(docs, code).join(wanted, "doc_id").select("doc_id", "packed", "wanted").mapInArrow(cut, schema), "segment-texts")
    few = repeated_in_groups(fetched.where(F.col("kinds") <= MANY), span)
    return sure.union(few).union(repeated_windows(fetched.where(F.col("kinds") > MANY), span))


def drop_repeated_strings(docs: DataFrame, span: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs(doc_id, text)``.

    Removed is every byte covered by a string of ``span`` bytes that also
    starts earlier: in a smaller ``doc_id`` or further ahead in the same text.
    ``kept`` is binary, as a removed string can end inside a character, and
    ``n_spans`` counts the gaps. A null text counts as empty. Rows without
    ``doc_id`` stay whole and are no reason to remove anything elsewhere. Equal
    rows with one ``doc_id`` are one document; differing texts under one
    ``doc_id`` are several. Other columns are ignored.
    """
    if span < WINDOWS + 15:
        raise ValueError("anchors of shorter strings would tell too little")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    named = texts.where("doc_id is not null")
    marks = repeated_ranges(named, span).groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "count")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns):
                text = press.decompress(text.as_py())
                own = [m for m in found.as_py() or [] if m["version"] == version_of(text)]
                change = np.zeros(len(text) + 1, np.int64)
                starts, counts = (np.array([m[c] for m in own], np.int64) for c in ("start", "count"))
                np.add.at(change, starts, 1)
                np.add.at(change, starts + counts + span - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if own else text
                rows.append((doc_id.as_py(), len(text), len(text) - len(kept), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), kept))
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    both = packed(texts).join(marks, "doc_id", "left").select("doc_id", "packed", "marks")
    return both.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
