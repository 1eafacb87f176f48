"""Runs of made-up texts, encoded block by block, against the tokenizer itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import queries, token_files

TEXTS = [None, "", "  ", "One two, two. ONE", "ΟΔΟΣ ΟΔΟΣ, İstanbul", "ė é　x y\u0085z", "a" * 3000, "\nend ", "same", "same"]


@pytest.mark.parametrize("texts", [TEXTS, [*TEXTS, "a\x1cb c\x1f"], [None], [""], []])
@pytest.mark.parametrize("size", [5, 1 << 20])
def test_blocks_of_texts(monkeypatch, texts, size):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", size)
    file = queries.tokenizer_file("word_bpe_49k.json")
    tokenizer, own = Tokenizer.from_file(file), token_files.load(open(file).read())
    got = [ids.tolist() for block in token_files.blocks(pa.array(texts, pa.string())) for ids in own.encode(block)]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_read_back_as_numbers_and_packed(spark, tmp_path):
    # Made-up texts, one without an id.
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "one two")], "doc_id long, text string")
    folder = str(tmp_path / "ids")
    token_files.write_token_files(docs, queries.tokenizer_file("word_bpe_49k.json"), end_id=1, folder=folder, width=2)
    listed = {(r.doc_id, r.start, tuple(r.token_ids)) for r in token_files.read_token_files(spark, folder).collect()}
    packed = token_files.read_token_files(spark, folder, packed=True).collect()
    assert len(listed) == len(packed) == len(TEXTS) + 1
    assert {(r.doc_id, r.start, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in packed} == listed


def test_files_are_digested_by_one_python_worker_a_task(spark, tmp_path):
    # Made-up texts.
    spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plan = queries.token_file_documents(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
