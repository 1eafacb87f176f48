"""CSV export: headerless, values untouched, refuses to overwrite."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.errors import AnalysisException

from fleetlens.plans import summary

from tests.fixtures import SUMMARY_ROWS, write_tables


def test_export_writes_rows_as_given(spark, tmp_path):
    rows = SUMMARY_ROWS + [
        (" 101", "2018-01-02", "1", "5", " 12 ", "1:00", "1,5"),
        ("marsrutas", "sustojimo data", "M", "BendrasAtstumas", "BendrasSvoris", "BendrasLaikas", "BendraKaina"),
        ("q", 'say "hi"', None, None, None, None, None),
        ("e", "", "", "", "", "", "two\nlines"),
    ]
    base = write_tables(spark, str(tmp_path / "in"), summary=rows)
    out = str(tmp_path / "out")
    got = summary.export_routes(spark, base, out)
    assert got.count() == len(rows)
    written = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as fh:
            written.extend(csv.reader(fh))
    want = [
        [w if w is not None else "", p if p is not None else "", f"{r}_{d}" if r is not None and d is not None else ""]
        for r, d, _, _, w, _, p in rows
    ]
    assert sorted(written) == sorted(want)
    got_rows = {tuple(r) for r in got.collect()}
    assert (" 12 ", "1,5", " 101_2018-01-02") in got_rows
    assert (None, None, 'q_say "hi"') in got_rows
    assert ("", "two\nlines", "e_") in got_rows


def test_export_refuses_an_existing_folder(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "in"))
    out = tmp_path / "out"
    out.mkdir()
    (out / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException):
        summary.export_routes(spark, base, str(out))
    assert (out / "keep.txt").read_text() == "mine"
