"""Token ids in flat binary files that training jobs map into memory.

A folder holds, for each partition of the documents in ascending ``doc_id``
order:

* ``part-N.ids``: the token ids of its documents, one after another, as
  little-endian unsigned integers of 2 or 4 bytes;
* ``part-N.ends``: for each document the position in that file where it ends,
  as unsigned 64-bit integers;
* ``part-N.docs``: the documents' ids as signed 64-bit integers;

and ``index.json``, which names the parts with their first token's place in
the whole corpus. Those places are prefix sums over the parts' sizes, so no
task waits for another one.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.byte_pairs import SPACE, Recent, byte_letters

RUNS = re.compile(rf"[^{SPACE}]+")
SEPARATORS = r"[\x1c-\x1f]"
# Text encoded at a time, and words remembered between blocks.
BLOCK_BYTES = 2 << 20
KNOWN_WORDS = 300_000
NO_ID = np.iinfo(np.int64).min
# Token ids turned into one Arrow batch when files are read back; a longer document makes a batch of its own.
READ_TOKENS = 1 << 20


class RunTokenizer:
    """Encodes texts run by run between white space and remembers frequent runs.

    For byte-level tokenizers that write everything in lower case, split at
    white space and drop it, which makes the ids of a text those of its runs
    in order. Plain words need no splitting and go straight to the model.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {b: letter for letter, b in byte_letters().items()}
        self.known = Recent(KNOWN_WORDS)
        self.signs = {sign: self.coded(self.tokenizer.encode(sign, add_special_tokens=False).ids) for sign in ("", ".", ",")}

    @staticmethod
    def coded(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def encode_run(self, run: str) -> bytes:
        if not run:
            return b""
        sign = run[-1] if run[-1] in ".," else ""
        word = run[:-1] if sign else run
        # A capital sigma is the one letter whose lower case depends on its neighbours in Python, not in a tokenizer.
        word = "".join(map(str.lower, word)) if "\u03a3" in word else word.lower()
        if word.isalpha() and unicodedata.is_normalized("NFC", run):
            ids = self.known.get(word)
            if ids is None:
                ids = self.coded([t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))])
                self.known.put(word, ids)
            return ids + self.signs[sign] if sign else ids
        ids = self.coded(self.tokenizer.encode(run, add_special_tokens=False).ids)
        self.known.put(run, ids)
        return ids

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Token ids of every text; each distinct run is looked up once."""
        texts = texts.fill_null("")
        # Arrow also splits at the four separator control characters, which are no white space to a tokenizer.
        if pc.any(pc.match_substring_regex(texts, SEPARATORS)).as_py():
            runs = pa.array([RUNS.findall(text) for text in texts.to_pylist()], pa.list_(pa.string()))
        else:
            runs = pc.utf8_split_whitespace(texts)
        found, recent = runs.flatten().dictionary_encode(), self.known.new.get
        coded = [recent(run) or self.encode_run(run) for run in found.dictionary.to_pylist()]
        sizes, which = np.array([len(c) // 4 for c in coded], np.int64), found.indices.to_numpy()
        lengths = sizes[which]
        ends = np.cumsum(np.append(0, lengths))
        where = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], lengths)
        ids = np.frombuffer(b"".join(coded), np.uint32)[where]
        return np.split(ids, ends[runs.offsets.to_numpy()[1:-1]])


def blocks(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """The texts in slices of about ``BLOCK_BYTES``; a longer text is a slice of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    a = before = 0
    while a < len(ends):
        b = max(a + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield texts.slice(a, b - a)
        a, before = b, int(ends[b - 1])


@lru_cache(maxsize=2)
def load(model: str) -> RunTokenizer:
    """One tokenizer for all tasks of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return RunTokenizer(model)


def mounted(folder: str) -> Path:
    """The folder as a path of this machine; memory maps need a file system that is mounted everywhere."""
    place = urlparse(folder)
    if place.scheme not in ("", "file"):
        raise ValueError(f"token files need a folder mounted on every machine, not {folder}")
    return Path(place.path)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, width: int = 4) -> None:
    """Encode whole texts and write them in ascending ``doc_id`` order to a new folder.

    ``end_id`` closes every document. ``width`` is the size of a stored id in
    bytes, 2 or 4. A null text is empty: only the end id is stored. Rows that
    share a ``doc_id`` are stored one after another; rows without one come
    first. A task writes under a name of its own and renames the finished
    files, so a repeated task leaves whole files. No rows give an index
    without parts.
    """
    target, kind = mounted(folder), np.dtype(f"<u{width}")
    if max(Tokenizer.from_file(tokenizer_file).get_vocab().values()) > np.iinfo(kind).max:
        raise ValueError(f"the largest token id does not fit {width} bytes")
    target.mkdir(parents=True)
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, name = load(model.value), f"part-{TaskContext.get().partitionId():06d}"
        own, end = f".{uuid.uuid4().hex}", np.array([end_id], kind).tobytes()
        ids_at, ends, doc_ids = 0, [], []
        with open(target / f"{name}.ids{own}", "wb") as out:
            for batch in batches:
                doc_ids.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for ids in (ids for block in blocks(batch.column(1)) for ids in tokenizer.encode(block)):
                    out.write(ids.astype(kind).tobytes() + end)
                    ids_at += len(ids) + 1
                    ends.append(ids_at)
        (target / f"{name}.ends{own}").write_bytes(np.array(ends, "<u8").tobytes())
        (target / f"{name}.docs{own}").write_bytes(np.concatenate([np.empty(0, "<i8"), *doc_ids]).astype("<i8").tobytes())
        for suffix in ("ids", "ends", "docs"):
            os.replace(target / f"{name}.{suffix}{own}", target / f"{name}.{suffix}")
        yield pa.RecordBatch.from_pydict({"part": [name], "docs": [len(ends)], "tokens": [ids_at]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = sorted(ordered.mapInArrow(write, "part string, docs long, tokens long").where("docs > 0").collect())
    starts = accumulate((row.tokens for row in written), initial=0)
    parts = [{"part": row.part, "start": start, "docs": row.docs} for row, start in zip(written, starts)]
    (target / "index.json").write_text(json.dumps({"width": width, "parts": parts}))


def read_token_files(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``token_ids``.

    With ``packed`` the ids of a document are one binary value of little-endian
    unsigned 32-bit integers, which Spark's own functions can measure and digest.
    """
    target = mounted(folder)
    index = json.loads((target / "index.json").read_text())
    kind = np.dtype(f"<u{index['width']}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids = np.memmap(target / f"{part['part']}.ids", kind, "r")
            ends = np.memmap(target / f"{part['part']}.ends", "<u8", "r")
            doc_ids = np.memmap(target / f"{part['part']}.docs", "<i8", "r")
            a = first = 0
            while a < len(ends):
                b = max(a + 1, int(np.searchsorted(ends, first + READ_TOKENS, "right")))
                at = np.concatenate([[first], ends[a:b].astype(np.int64)])
                found, these = np.array(doc_ids[a:b]), ids[first : at[-1]].astype("<i4")
                if packed:
                    token_ids = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer((at - first) * 4), pa.py_buffer(these)]).cast(pa.binary())
                else:
                    token_ids = pa.ListArray.from_arrays((at - first).astype(np.int32), these)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, mask=found == NO_ID), pa.array(at[:-1] + part["start"]), token_ids], ["doc_id", "start", "token_ids"]
                )
                a, first = b, int(at[-1])

    parts = spark.createDataFrame([(p["part"], p["start"]) for p in index["parts"]], "part string, start long")
    spread = parts.repartition(max(1, len(index["parts"])), "part")
    return spread.mapInArrow(read, f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}")
