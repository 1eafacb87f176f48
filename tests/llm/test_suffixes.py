"""Strings that occur earlier, in whole tables and in made-up texts, against a set of all strings seen."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from fleetlens.llm import suffixes


def without_repeats(texts: dict[int, str | None], span: int = 100) -> dict[int, tuple]:
    seen, found = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - span + 1):
            string = text[at : at + span]
            if string in seen:
                gone[at : at + span] = b"\1" * span
            seen.add(string)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        found[doc_id] = (len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g))
    return found


def cleaned(docs) -> dict[int, tuple]:
    rows = suffixes.drop_repeated_strings(docs).collect()
    assert len(rows) == len({r.doc_id for r in rows})
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}


@pytest.mark.parametrize("many", [3, 4096])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_dir, monkeypatch, folder, many):
    """The same whether common anchors are sorted in tasks or compared window by window."""
    monkeypatch.setattr(suffixes, "MANY", many)
    path = f"{data_dir}/{folder}/documents.parquet"
    want = without_repeats({r["doc_id"]: r["text"] for r in pq.read_table(path, columns=["doc_id", "text"]).to_pylist()})
    assert cleaned(spark.read.parquet(path)) == want


def test_made_up_texts(spark, monkeypatch):
    """Loops, shared pieces of about the least length, characters of several bytes, and a text in several pieces."""
    monkeypatch.setattr(suffixes, "PIECE", 500)
    draw = random.Random(3)
    noise = lambda n: "".join(draw.choices("abcd ė漢", k=n))
    shared = noise(300)
    texts = {i: noise(40) + shared[i * 7 : i * 7 + 60 + i * 8] + noise(50) for i in range(12)}
    texts |= {20: "x" * 2000, 21: "ab" * 90, 22: None, 23: "", 24: noise(3000) + shared + noise(10) + shared}
    docs = spark.createDataFrame([(i, t, "other") for i, t in texts.items()], "doc_id long, text string, marks string")
    assert cleaned(docs) == without_repeats(texts)


def test_rows_of_one_document_and_no_rows(spark):
    text = "".join(random.Random(4).choices("abcdef ", k=400))
    docs = spark.createDataFrame([(1, text), (1, text), (1, text[:150]), (None, text)], "doc_id long, text string")
    rows = sorted((r.n_bytes, r.n_removed) for r in suffixes.drop_repeated_strings(docs).collect())
    assert rows in ([(150, 0), (400, 0), (400, 0), (400, 0)], [(150, 150), (400, 0), (400, 0), (400, 0)], [(150, 0), (400, 0), (400, 150), (400, 150)])
    assert suffixes.drop_repeated_strings(docs.limit(0)).collect() == []
