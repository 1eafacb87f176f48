"""Edge cases of the two log readings and of the cell conversions."""

from __future__ import annotations

import pytest

from fleetlens.functions import duration_minutes, route_day_id, to_integer, to_number, tokens
from fleetlens.operators import records as rec

BASE = "marsrutas=1}{sustojimo data=d}{Masinos tipas=van}{svorio grupe=<50"

# line -> (weight reading result, route reading result); "reject" marks a
# rejected record, None a record that is dropped without a reason.
CASES = [
    ("{{" + BASE + "}{svoris=1}{svoris=2}}", 2.0, 2.0),
    ("{{" + BASE + "}{svoris=1}{svoris=x}}", 1.0, "reject"),
    ("{{" + BASE + "}}", 0.0, None),
    ("{{" + BASE + "}{svoris=}}", 0.0, "reject"),
    ("{{" + BASE + "}{svoris=1,5}}", 0.0, "reject"),
    ("{{" + BASE + "}{svoris=1}{junk}}", "reject", 1.0),
    ("{{" + BASE + "}{junk}{svoris=1}}", "reject", None),
    ("{{" + BASE + "}{svoris=1}{note=a=b}}", "reject", "reject"),
    ("{{" + BASE + "}{svoris=1}} ", 1.0, "reject"),
    ("{{svoris=1}}", None, None),
    ("{{}}a=1}{svorio grupe=<50}{svoris=12.5", 12.0, None),
    ("", "reject", None),
]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, value string")


def _outcome(row, measure):
    if row is None:
        return None
    return "reject" if row["reason"] is not None else row[measure]


@pytest.mark.parametrize("line,weight_reading,route_reading", CASES)
def test_log_readings(spark, line, weight_reading, route_reading):
    lines = _lines(spark, [line])
    w = rec.parse_weight_records(lines).collect()
    r = rec.parse_route_records(lines, "weight").collect()
    assert len(w) <= 1 and len(r) <= 1
    assert _outcome(w[0] if w else None, "weight") == weight_reading
    assert _outcome(r[0] if r else None, "weight") == route_reading


def test_reject_reasons(spark):
    lines = _lines(spark, ["{{" + BASE + "}{svoris=1}{note=a=b}}", "{{" + BASE + "}{svoris=x}}", "", "{{a}}"])
    route = {r["line_id"]: r["reason"] for r in rec.rejected(rec.parse_route_records(lines, "weight")).collect()}
    assert route == {0: "several_equals", 1: "bad_weight"}
    weight = {r["line_id"]: r["reason"] for r in rec.rejected(rec.parse_weight_records(lines)).collect()}
    assert weight == {0: "several_equals", 2: "no_equals", 3: "no_equals"}


def test_explode_records_keeps_empty_pieces(spark):
    lines = _lines(spark, ["", "ab", "{{a=1}}{{}}{{b=2}}"])
    got = sorted((r["line_id"], r["pos"], r["record"]) for r in rec.explode_records(lines).collect())
    assert got == [(0, 0, ""), (1, 0, ""), (2, 0, "a=1"), (2, 1, ""), (2, 2, "b=2")]


def test_last_value_wins_and_empty_counts(spark):
    lines = _lines(spark, ["{{marsrutas=1}{marsrutas=2}{sustojimo data=}{Masinos tipas=van}{svoris= 4.5 }}"])
    row = rec.route_stops(lines, "weight").first()
    assert (row["route"], row["stop_date"], row["weight"]) == ("2", "", 4.5)


def test_parcel_counts_must_be_integers(spark):
    base = "{{marsrutas=1}{sustojimo data=d}{Masinos tipas=van}{siuntu skaicius="
    lines = _lines(spark, [base + "3}}", base + "3.0}}", base + " -2 }}"])
    parsed = {r["line_id"]: (r["parcel_count"], r["reason"]) for r in rec.parse_route_records(lines, "parcel_count").collect()}
    assert parsed == {0: (3, None), 1: (None, "bad_parcel_count"), 2: (-2, None)}


@pytest.mark.parametrize(
    "text,minutes",
    [("2:10", 130), ("0:05", 5), ("25:75", 1575), ("-1:30", -30), (" 2 : 5 ", 125),
     ("1:02:03", None), ("90", None), ("a:b", None), ("1:", None), (None, None), ("1_0:5", None)],
)
def test_duration_minutes(spark, text, minutes):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(duration_minutes("t")).first()[0] == minutes


@pytest.mark.parametrize(
    "text,value",
    [("40.5", 40.5), (" 40.5 ", 40.5), ("1e3", 1000.0), ("-.5", -0.5), ("1.", 1.0), ("+3", 3.0),
     ("1 234", None), ("12,50", None), ("40.5d", None), ("n/a", None), ("", None), ("Infinity", None),
     ("NaN", None), ("2f", None), (" 7　", 7.0)],
)
def test_to_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(to_number("t")).first()[0] == value


def test_to_number_float_rounds_to_single_precision(spark):
    df = spark.createDataFrame([("0.1",)], "t string")
    got = df.select(to_number("t", "float").cast("double")).first()[0]
    assert got != 0.1 and abs(got - 0.1) < 1e-8


@pytest.mark.parametrize(
    "text,value",
    [("17", 17), (" 42", 42), ("-3", -3), ("7.0", None), ("x5", None), ("9223372036854775807", 9223372036854775807),
     ("9223372036854775808", None)],
)
def test_to_integer(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(to_integer("t")).first()[0] == value


def test_route_day_id_is_null_with_a_null_part(spark):
    df = spark.createDataFrame([("1", "d"), (None, "d"), (" 1", "d")], "r string, d string")
    assert [r[0] for r in df.select(route_day_id("r", "d")).collect()] == ["1_d", None, " 1_d"]


# Made-up note text mixing every kind of separator, zero-width space and
# decomposed letters.
WHITESPACE_TEXTS = [
    "",
    "   ",
    "a b",
    " lead and trail ",
    "tab\tsep nbsp em　ideo",
    "zero​width stays",
    "sep\x1cfs\x1dgs\x1ers\x1fus",
    "line para next\u0085nel",
    "ė decomposed ė composed",
    "x᠎y mongolian vowel separator",
    " narrow math ogham",
]


@pytest.mark.parametrize("text", WHITESPACE_TEXTS)
def test_tokens_match_python_split(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tokens("t")).first()[0] == text.split()


def test_tokens_property(spark):
    import random

    rng = random.Random(7)
    alphabet = ["a", "b", "ė", "​", " ", "\t", " ", "　", "\x1c", "\n", ",", " "]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["w"] for r in df.select("i", tokens("t").alias("w")).collect()}
    assert all(got[i] == t.split() for i, t in enumerate(texts))


def test_explode_records_in_the_weight_reading(spark):
    lines = _lines(spark, ["  {{a=1}}{{b=2}}\t", ""])
    got = sorted((r["line_id"], r["pos"], r["record"]) for r in rec.explode_records(lines, dialect="weight").collect())
    assert got == [(0, 0, "a=1"), (0, 1, "b=2}}"), (1, 0, "")]


def test_on_error_fail_raises_at_a_rejected_record(spark):
    import pytest as _pytest

    good = _lines(spark, ["{{" + BASE + "}{svoris=1}}"])
    assert rec.route_stops(good, "weight", on_error="fail").count() == 1
    bad = _lines(spark, ["{{" + BASE + "}{svoris=1}}", "{{" + BASE + "}{svoris=x}}"])
    with _pytest.raises(Exception, match="rejected log record"):
        rec.route_stops(bad, "weight", on_error="fail").collect()
    with _pytest.raises(Exception, match="rejected log record"):
        rec.weight_records(_lines(spark, ["{{a}}"]), on_error="fail").collect()
