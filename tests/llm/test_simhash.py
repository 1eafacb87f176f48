"""Near duplicates among small documents made up for the test."""

from __future__ import annotations

from fleetlens.llm import simhash


def test_one_row_of_each_group_stays(spark):
    """Also where rows repeat a doc_id or have none."""
    texts = {"a": "one two three four five six", "b": "red green blue black white grey", "c": "north south east west up down"}
    rows = [(4, "a"), (4, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b"), (9, "c"), (2, "c")]
    docs = spark.createDataFrame([(i, texts[t], t) for i, t in rows], "doc_id long, text string, row string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.row, r.doc_id) for r in kept.collect())) == [("a", 4), ("b", None), ("c", 2)]
