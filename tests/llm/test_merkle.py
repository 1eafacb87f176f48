"""Hash trees over small tables, against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from fleetlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root(hashes: list[str]) -> str:
    while len(hashes) > 1:
        hashes = [digest(*hashes[i : i + 8]) for i in range(0, len(hashes), 8)]
    return hashes[0]


def rows_of(counts: dict) -> list[tuple]:
    languages = [lang for lang, n in counts.items() for _ in range(n)]
    return [(i * 7 % 1009, "s", lang, i, None if i % 5 == 0 else f"Text ė {i}", "x") for i, lang in enumerate(languages)]


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 9, None: 1}, {None: 73, "": 8, "de": 65, "é": 2, "z": 1}, {str(i): i % 4 + 1 for i in range(70)}])
def test_roots_and_proofs(spark, counts):
    rows = rows_of(counts)
    want = {lang: root([leaf(r) for r in sorted(r for r in rows if r[2] == lang)]) for lang in counts}
    whole = root([want[lang] for lang in sorted(counts, key=lambda x: (x is not None, (x or "").encode()))])
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = spark.createDataFrame([r[:4] + (r[4] and r[4].lower(),) + r[5:] for r in rows if r[0] != 7], SCHEMA)
    found = merkle.verify(merkle.manifest(docs), changed).collect()
    assert len(found) == len(rows)
    languages, texts = {r[0]: r[2] for r in rows}, {r[0]: r[4] for r in rows}
    for r in found:
        assert r.root == whole and r.subroot == want[languages[r.doc_id]]
        up = r.hash
        for beside in r.path:
            up = digest(beside.left, up, beside.right)
        assert up == whole
        assert r.verified == (texts[r.doc_id] is None and r.doc_id != 7) == (r.folded_root == whole)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a", ""), (1, "s", "en", 1, "a", ""), (1, "s", "en", 1, "b", ""), (None, None, None, None, None, None)], SCHEMA)
    found = merkle.verify(merkle.manifest(docs), docs).collect()
    assert len(found) == 4 and all(r.verified for r in found)
    assert merkle.verify(merkle.manifest(docs.limit(0)), docs).collect() == []
