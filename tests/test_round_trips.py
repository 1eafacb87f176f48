"""Round trips: table to CSV to table, and stop rows to log text to stop rows."""

from __future__ import annotations

import random

from fleetlens.operators import records as rec
from fleetlens.sources.io import read_csv, write_csv

from tests.helpers import same_rows


def test_route_summary_csv_round_trip(spark, data_dir, tmp_path):
    for folder in ("sf0.01", "odd"):
        table = spark.read.parquet(f"{data_dir}/{folder}/route_summary.parquet")
        out = str(tmp_path / folder)
        write_csv(table, out)
        back = read_csv(spark, out, table.schema)
        ok, why = same_rows(back.collect(), table.collect())
        assert ok, (folder, why)


def _render(records):
    """Log lines holding the given records, several per line, in the log's brace format."""
    return "".join(
        "{{" + "}{".join(f"{k}={v}" for k, v in fields) + "}}" for fields in records
    )


def test_stop_rows_survive_rendering_and_parsing(spark):
    # Made-up stops with awkward but legal texts: spaces, braces, empty values.
    rng = random.Random(11)
    routes = ["7", " 101", "x{y", "", "204"]
    dates = ["2018-01-02", "02.01.2018", "", "d}"]
    types = ["van", "Van", "e-van", " truck", ""]
    lines, want = [], []
    for line_id in range(300):
        records = []
        for pos in range(rng.randint(1, 4)):
            stop = (rng.choice(routes), rng.choice(dates), rng.choice(types), round(rng.uniform(-5, 900), 2))
            fields = [("marsrutas", stop[0]), ("sustojimo data", stop[1]), ("Masinos tipas", stop[2]),
                      ("svoris", repr(stop[3])), ("pastaba", "note { with } braces")]
            rng.shuffle(fields)
            records.append(fields)
            want.append((line_id, pos) + stop)
        lines.append((line_id, _render(records)))
    df = spark.createDataFrame(lines, "line_id bigint, value string")
    got = rec.route_stops(df, "weight").collect()
    ok, why = same_rows(got, want)
    assert ok, why
