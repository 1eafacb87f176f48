"""Repeated passages in small documents made up for the test."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm import passages


def made_up_words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(count)]


def found(spark, rows: list[tuple]) -> list:
    return passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, passage string")).collect()


def test_passage_inside_other_paragraphs(spark):
    """50 shared words are found wherever they lie, with line breaks at other places, and nothing else is."""
    shared = made_up_words(50, 0)
    inside = lambda seed, words: " ".join([*made_up_words(70 + seed, seed), *words, *made_up_words(90, -seed)])
    rows = [(3, inside(3, shared), "x"), (5, inside(5, [*shared[:20], "\n", *(w.upper() for w in shared[20:])]), None), (7, inside(7, made_up_words(50, 99)), "x")]
    rows += [(9, None, "x"), (11, "", "x"), (None, inside(7, shared), "x")]
    got = found(spark, rows)
    assert {r.doc_id for r in got} == {3, 5}
    for r in got:
        assert r.first_doc_id == 3 and r.removed == (r.doc_id == 5)
        text = {3: rows[0][1], 5: rows[1][1]}[r.doc_id].lower().split()
        assert set(text[r.passage : r.passage + r.words]) <= set(shared)


@pytest.mark.parametrize("count", [50, 130])
def test_whole_shared_run(spark, count):
    """Every shared word is covered, also those that a document shares with a later one than the first."""
    shared = made_up_words(count, 0)
    around = lambda seed, words: " ".join([*made_up_words(70, seed), *words, *made_up_words(90, -seed)])
    longer = [*made_up_words(12, 50), *shared, *made_up_words(15, 51)]
    got = found(spark, [(1, around(1, shared), ""), (2, around(2, longer), ""), (3, around(3, longer), "")])
    covered = {(r.doc_id, r.removed): set() for r in got}
    for r in got:
        covered[r.doc_id, r.removed] |= set(range(r.passage, r.passage + r.words))
    run, long_run = set(range(70, 70 + count)), set(range(70, 97 + count))
    assert covered[1, False] == run and covered[2, True] == {i + 12 for i in run} and covered[3, True] == long_run
    assert covered[2, False] | covered[2, True] == long_run
    assert (2, 82, count, 1, 70, True) in {tuple(r) for r in got}


@pytest.mark.parametrize("changed,linked", [(1, True), (12, False)])
def test_changed_paragraph(spark, changed, linked):
    """A paragraph of 45 words is found again after one change, not after one in every four words."""
    words = made_up_words(45, 1)
    other = [f"new{i}" if i % 4 == 1 and i < 4 * changed else w for i, w in enumerate(words)]
    got = found(spark, [(1, "short\n" + " ".join(words), ""), (2, " ".join(other), ""), (2, " ".join(other), "")])
    want = {(1, 1, 45, 1, 1, False), (2, 0, 45, 1, 1, True)} if linked else set()
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("count,changed", [(28, 0), (45, 1)])
def test_short_lines(spark, count, changed):
    """Lines too short to count alone make a paragraph, which ends at a blank line and is found again exactly or nearly."""
    words = made_up_words(count, 3)
    wrapped = lambda words: "\n".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9))
    got = found(spark, [(1, wrapped(words), ""), (2, "a title\n\n" + wrapped([*["new"] * changed, *words[changed:]]) + "\n \nthe end", "")])
    assert {tuple(r) for r in got} == {(1, 0, count, 1, 0, False), (2, 2, count, 1, 0, True)}


def test_rows_of_one_document_and_empty_tables(spark):
    text = " ".join(made_up_words(80, 2))
    assert found(spark, [(1, text, ""), (1, text, "")]) == []
    assert found(spark, []) == []


def test_every_shared_run_of_a_table_is_covered(spark, data_dir):
    """Each run of 50 words that an earlier document holds lies within removed passages."""
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    words = {r.doc_id: (r.text or "").encode().lower().split() for r in docs.select("doc_id", "text").collect()}
    removed: dict[int, set[int]] = {i: set() for i in words}
    for r in passages.repeated_passages(docs).where("removed").collect():
        removed[r.doc_id] |= set(range(r.passage, r.passage + r.words))
    first: dict[tuple, int] = {}
    shared = 0
    for doc_id in sorted(words):
        for at in range(len(words[doc_id]) - 49):
            if first.setdefault(tuple(words[doc_id][at : at + 50]), doc_id) != doc_id:
                shared += 1
                assert removed[doc_id] >= set(range(at, at + 50))
    assert shared > 100
