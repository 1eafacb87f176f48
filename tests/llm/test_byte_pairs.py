"""Token ids of made-up texts, against the tokenizer that the vocabulary file is for."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import byte_pairs, queries

TEXTS = [None, "", " ", "it's  12 o'clock\n\n", "a" * 5000, "ünïcödé   漢字 🙂", "<|endoftext|> x", "same", "same"]


def test_coding_one_column_at_a_time_and_both_at_once(spark):
    file = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encode, decode, both = byte_pairs.encoder(spark, file), byte_pairs.decoder(spark, file), byte_pairs.round_trip(spark, file)
    found = rows.select("text", encode("text").alias("ids"), both("text").alias("both")).withColumn("decoded", decode("both.token_ids"))
    for r in found.orderBy(F.col("doc_id")).collect():
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == r.both.token_ids == want
        assert r.decoded == r.both.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_caches_go_with_the_task():
    model = Path(queries.tokenizer_file("byte_bpe_50k.json")).read_text()
    with byte_pairs.of_task(model) as codec:
        ids = codec.encode("unbelievably longwinded wordings").tolist()
        assert codec.coded.new and codec.borders
    assert not codec.coded.new and not codec.borders
    with byte_pairs.of_task(model) as again:
        assert again is codec and again.encode("unbelievably longwinded wordings").tolist() == ids
