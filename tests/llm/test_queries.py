"""The operations over whole tables, against plain Python that states their results."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from fleetlens.llm import queries

FOLDERS = ["sf0.001", "odd"]
SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def groups(nodes: list, links: list[tuple]) -> dict:
    """The smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_repeated_lines(spark, folder):
    docs = {d["doc_id"]: (d["text"] or "").split("\n") for d in table(folder, "documents")}
    key = lambda line: line.strip(SPACE).translate(LOWER)
    first: dict[str, int] = {}
    for doc_id in sorted(docs):
        for line in docs[doc_id]:
            first.setdefault(key(line), doc_id)
    want = set()
    for doc_id, lines in docs.items():
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == doc_id]
        want.add((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert {tuple(r) for r in queries.repeated_lines(spark, folder).collect()} == want


def test_near_duplicate_documents(spark, folder):
    prints = {}
    for d in table(folder, "documents"):
        words = (d["text"] or "").encode().translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")).split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        prints[d["doc_id"]] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    ids = sorted(prints)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 3]
    root = groups(ids, links)
    want = {(i, f"{prints[i]:016x}", root[i]) for i in ids}
    assert {tuple(r) for r in queries.near_duplicate_documents(spark, folder).collect()} == want


def usable_vectors(folder: str) -> dict[int, np.ndarray]:
    rows = {r["vec_id"]: r["embedding"] for r in table(folder, "embeddings")}
    found = {i: np.array(v, float) for i, v in rows.items() if v and None not in v}
    return {i: v for i, v in found.items() if np.isfinite(v).all() and v.any()}


def test_near_duplicate_vectors(spark, folder):
    good = usable_vectors(folder)
    ids = sorted(good)
    cosine = lambda a, b: good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) if len(good[a]) == len(good[b]) else 0
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if cosine(a, b) >= 0.95]
    every = [r["vec_id"] for r in table(folder, "embeddings")]
    root, degree = groups(every, links), np.bincount([x for pair in links for x in pair], minlength=max(every) + 1)
    want = {(i, int(degree[i]), root[i], root[i] == i) for i in every}
    assert {tuple(r) for r in queries.near_duplicate_vectors(spark, folder).collect()} == want


def test_nearest_vectors(spark, data_dir):
    """At least nine in ten of the true neighbours are found, with exact scores and in order."""
    folder = f"{data_dir}/sf0.1"
    good = usable_vectors(folder)
    ids = np.array(sorted(good))
    unit = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    found: dict[int, list] = {}
    for row in sorted(queries.nearest_vectors(spark, folder).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append(row)
    asked = [i for i in ids if i % 50 == 0]
    assert sorted(found) == asked
    hits = 0
    for q in asked:
        scores = unit @ unit[np.searchsorted(ids, q)]
        scores[ids == q] = -2
        assert [r.rank for r in found[q]] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in found[q]] == sorted((-r.score, r.vec_id) for r in found[q])
        assert np.allclose([r.score for r in found[q]], [scores[np.searchsorted(ids, r.vec_id)] for r in found[q]], atol=1e-12)
        hits += len({r.vec_id for r in found[q]} & set(ids[np.lexsort((ids, -scores))[:5]].tolist()))
    assert hits >= 0.9 * 5 * len(asked)


def test_encoded_documents(spark, folder):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    want = set()
    for d in table(folder, "documents"):
        ids = tokenizer.encode(d["text"] or "", add_special_tokens=False).ids
        want.add((d["doc_id"], len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in queries.encoded_documents(spark, folder).collect()} == want


def test_token_file_documents(spark, folder):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    want, start = set(), 0
    for d in sorted(table(folder, "documents"), key=lambda d: d["doc_id"]):
        ids = [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 1]
        want.add((d["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in queries.token_file_documents(spark, folder).collect()} == want


def test_toxic_documents_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = {r.doc_id: r for r in queries.toxic_documents(spark, folder).collect()}
    assert len(found) == len(table(folder, "documents"))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for i, r in found.items())
    pairs = [(found[x["doc_id"]].predicted, x["toxic"]) for x in table(folder, "labels") if x["toxic"] is not None and found[x["doc_id"]].held_out]
    hit = sum(p and t for p, t in pairs)
    assert hit >= 0.9 * sum(t for _, t in pairs) and hit >= 0.8 * sum(p for p, _ in pairs)


def test_toxic_documents_with_few_examples(spark, data_dir):
    """With some 40 known toxic documents clean text is left alone, and partitioning doesn't matter."""
    folder = f"{data_dir}/sf0.01"
    found = {r.doc_id: r for r in queries.toxic_documents(spark, folder).collect()}
    clean = [found[x["doc_id"]].predicted for x in table(folder, "labels") if x["toxic"] == 0 and found[x["doc_id"]].held_out]
    assert sum(clean) <= len(clean) / 10
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet").repartition(n) for t, n in (("documents", 7), ("labels", 3)))
    again = docs.select("doc_id", queries.toxicity_score(docs, labels).alias("score"))
    assert {r.doc_id: r.score for r in again.collect()} == {i: r.score for i, r in found.items()}


def test_every_query_takes_odd_tables(spark, data_dir):
    assert os.environ["TOKENIZER_DIR"]
    for query in (queries.repeated_passages, queries.nearest_vectors, queries.mixture, queries.toxic_documents):
        query(spark, f"{data_dir}/odd").collect()
