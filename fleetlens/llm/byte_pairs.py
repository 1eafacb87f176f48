"""Byte-pair encoding and decoding of whole texts.

A text is cut into pieces (an optional space and a run of letters, digits or
other signs, or white space), and each piece is encoded by backtracking:

* an Aho-Corasick automaton over the vocabulary finds the longest token that
  starts at a position;
* a token may follow another only if merging would have kept the border
  between the two (the pair-compatibility table);
* where no token fits, the last one is given up for its next shorter prefix,
  and the position is marked so that it is never tried again.

A sequence whose neighbours are all compatible is the only one that applying
the merges in order can give, so the result equals the merge procedure's, in
time linear in the piece. Decoding looks token bytes up in one buffer through
a table of offsets.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Runs between white space, each with the one space before it.
CHUNKS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# English contractions, letters, digits and other signs inside such a run.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")
# Entries of each cache, the longest text they hold, and entries of the pair-compatibility table.
CACHED = 300_000
CACHED_LENGTH = 48
BORDERS = 500_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files: itself, or 256 and up in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Recent:
    """A dictionary of bounded size: when it is full, the entries not used since it was last full go."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key: str) -> bytes | None:
        value = self.new.get(key)
        if value is None and (value := self.old.get(key)) is not None:
            self.put(key, value)
        return value

    def put(self, key: str, value: bytes) -> None:
        if len(key) > CACHED_LENGTH:
            return
        if len(self.new) >= self.size:
            self.old = dict(self.new)
            self.new.clear()
        self.new[key] = value


class BytePairs:
    """A byte-level vocabulary with its merges, from the JSON text of a tokenizer file."""

    def __init__(self, model: str):
        spec = json.loads(model)
        letters = byte_letters()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: token for token, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        count = max(tokens) + 1
        self.tokens = [tokens.get(i, b"") for i in range(count)]
        self.sizes = [len(t) for t in self.tokens]
        self.offsets = np.cumsum([0, *self.sizes])
        self.buffer = np.frombuffer(b"".join(self.tokens), np.uint8)
        # Bytes are searched as the first 256 characters, one character each.
        self.ids = {token.decode("latin-1"): i for token, i in vocab.items()}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.widest = max(map(len, self.ids))
        # The longest other token that each token starts with, or -1.
        self.shorter = [-1] * count
        for text, i in self.ids.items():
            self.shorter[i] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.ranks = [-1] * count
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (bytes(letters[c] for c in t) for t in (merge if isinstance(merge, list) else merge.split(" ")))
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.merges[pair] = rank
            if self.ranks[whole] < 0:
                self.parts[whole], self.ranks[whole] = pair, rank
        self.forget()
        strings = sorted(self.special, key=len, reverse=True)
        self.at_special = re.compile("(" + "|".join(map(re.escape, strings)) + ")") if strings else None

    def forget(self) -> None:
        """Start with empty caches."""
        self.borders: dict[tuple[int, int], bool] = {}
        self.coded = Recent(CACHED)

    def keeps_border(self, left: int, right: int) -> bool:
        """Whether merging the bytes of ``left`` then ``right`` ends in exactly these two tokens.

        Undoes the merges of both tokens, last one first. If the two pieces at
        the border could have merged with each other before the merge undone
        last, merging would have crossed the border. Among equal merges the
        leftmost goes first.
        """
        key, before, fits = (left, right), len(self.merges), True
        while fits:
            fits = self.merges.get((left, right), before) >= before
            a, b = self.ranks[left], self.ranks[right]
            if a < 0 and b < 0:
                break
            if a > b:
                before, left = a, self.parts[left][1]
            else:
                before, right = b + 1, self.parts[right][0]
        if len(self.borders) >= BORDERS:
            self.borders.clear()
        self.borders[key] = fits
        return fits

    def longest(self, piece: str, at: int) -> int:
        """The longest token that starts at a position."""
        rest = piece[at : at + self.widest]
        size = self.automaton.longest_prefix(rest)
        while (token := self.ids.get(rest[:size])) is None:
            size -= 1
        return token

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given as one character a byte."""
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        sizes, shorter, borders = self.sizes, self.shorter, self.borders
        size = len(piece)
        alive = [True] * (size + 1)
        out: list[int] = []
        at, last, token = 0, -1, self.longest(piece, 0)
        while at < size:
            while token >= 0:
                end = at + sizes[token]
                if alive[end]:
                    if last < 0:
                        break
                    fits = borders.get((last, token))
                    if fits or fits is None and self.keeps_border(last, token):
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at, last = end, token
                token = self.longest(piece, at) if at < size else -1
            else:
                alive[at] = False
                at -= sizes[last]
                token = shorter[out.pop()]
                last = out[-1] if out else -1
        return out

    def encode_chunk(self, chunk: str) -> bytes:
        """Coded token ids of a run between white space."""
        pieces = [chunk] if chunk.lstrip(" ").isalpha() else PIECES.findall(chunk)
        out = []
        for piece in pieces:
            coded = self.coded.get(piece)
            if coded is None:
                coded = array("i", self.encode_piece(piece.encode().decode("latin-1"))).tobytes()
                self.coded.put(piece, coded)
            out.append(coded)
        if len(out) == 1:
            return coded
        coded = b"".join(out)
        self.coded.put(chunk, coded)
        return coded

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the strings of special tokens give their ids."""
        out = []
        for part in self.at_special.split(text) if self.at_special else [text]:
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
            else:
                recent = self.coded.new.get
                out += [recent(c) or self.encode_chunk(c) for c in CHUNKS.findall(part)]
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        if not len(ids):
            return ""
        starts = self.offsets[ids]
        lengths = self.offsets[np.asarray(ids) + 1] - starts
        ends = np.cumsum(lengths)
        where = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return self.buffer[where].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(model: str) -> BytePairs:
    """One vocabulary for all tasks of a worker process."""
    return BytePairs(model)


@contextmanager
def of_task(model: str) -> Iterator[BytePairs]:
    """The vocabulary for one task.

    Worker processes outlive their tasks and go on to other work, so the
    caches, which grow larger than the vocabulary, go when the task ends.
    """
    codec = load(model)
    try:
        yield codec
    finally:
        codec.forget()
        pa.default_memory_pool().release_unused()


def ids_array(coded: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, coded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded) if coded else [], pa.int32()))


def encoder(spark: SparkSession, tokenizer_file: str):
    """A column function: the token ids of a text column, ``array<int>``.

    The file is read once, where the job is started, and its text travels to
    the executors. A null text has no tokens, like an empty one. Special
    tokens written out in a text give their own ids.
    """
    model = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with of_task(model.value) as codec:
            for texts in batches:
                yield ids_array([codec.encode(text.as_py() or "") for text in texts])

    return encode


def round_trip(spark: SparkSession, tokenizer_file: str):
    """A column function: token ids as of :func:`encoder` with the text decoded from them, ``token_ids`` and ``decoded``.

    Spark would run the encoder twice for a decoder called on its result.
    """
    model = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())

    @F.arrow_udf("token_ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with of_task(model.value) as codec:
            for texts in batches:
                coded = [codec.encode(text.as_py() or "") for text in texts]
                yield pa.StructArray.from_arrays([ids_array(coded), pa.array(map(codec.decode, coded), pa.string())], ["token_ids", "decoded"])

    return encode_and_decode


def decoder(spark: SparkSession, tokenizer_file: str):
    """A column function: the text of an ``array<int>`` column of token ids; null ids give an empty text."""
    model = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = load(model.value)
        return pa.array([codec.decode(row.values.to_numpy() if row.is_valid else []) for row in ids], pa.string())

    return decode
