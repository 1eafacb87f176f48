"""Both log readings against plain-Python statements of their rules, on generated lines."""

from __future__ import annotations

import random
import re

from fleetlens.operators import records as rec

from tests.helpers import same_rows

KEYS = ["marsrutas", "sustojimo data", "Masinos tipas", "svoris", "siuntu skaicius", "svorio grupe"]


def route_reading(line: str):
    """Per record: (pos, several_equals, {key: last value}) in the route reading."""
    out = []
    for pos, record in enumerate(line[2:-2].split("}}{{")):
        values, several = {}, False
        for field in record.split("}{"):
            n = field.count("=")
            if n != 1:
                several = n >= 2
                break
            key, value = field.split("=")
            values[key] = value
        out.append((pos, several, values))
    return out


def decimal(text: str):
    t = text.strip()
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def weight_reading(line: str):
    """Per record: (pos, reason, group, weight) in the weight reading."""
    out = []
    for pos, record in enumerate(line.strip().split("}}{{")):
        if record.startswith("{{"):
            record = record[2:]
        if record.startswith("}}"):
            record = record[:-2]
        group, weight, reason = None, 0.0, None
        for field in record.split("}{"):
            n = field.count("=")
            if n != 1:
                reason = "no_equals" if n == 0 else "several_equals"
                break
            key, value = field.split("=")
            clean = value.replace("}}", "").replace("{{", "")
            if key == "svorio grupe":
                group = clean
            elif key == "svoris" and decimal(clean) is not None:
                weight = decimal(clean)
        out.append((pos, reason, group, weight))
    return out


def random_line(rng: random.Random) -> str:
    # Made-up log text: known and unknown keys, stray braces, '=' and white space.
    values = ["1", "7", " 2.5 ", "x", "", "n/a", "3,5", "<50", "<300 ", "van", "e-van", "1e2", "=", "{", "}", "a}b"]
    records = []
    for _ in range(rng.randint(1, 3)):
        fields = []
        for _ in range(rng.randint(0, 6)):
            roll = rng.random()
            if roll < 0.75:
                fields.append(rng.choice(KEYS) + "=" + rng.choice(values))
            elif roll < 0.85:
                fields.append("junk")
            else:
                fields.append("note=" + rng.choice(values) + rng.choice(["", "=b"]))
        records.append("}{".join(fields))
    line = "{{" + "}}{{".join(records) + "}}"
    return rng.choice(["", " ", "\t"]) + line + rng.choice(["", " ", "  "]) if rng.random() < 0.2 else line


def test_route_reading_matches_brute_force(spark):
    rng = random.Random(21)
    lines = [random_line(rng) for _ in range(400)] + ["", "ab", "{{}}", "{{a=1}}}}{{b=2}}"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    names = ["route", "stop_date", "vehicle_type", "weight_text", "parcel_text", "weight_group"]
    got = rec.extract_fields(df).select("line_id", "pos", *names).collect()
    want = []
    for i, line in enumerate(lines):
        for pos, several, values in route_reading(line):
            if not several:
                want.append((i, pos) + tuple(values.get(k) for k in KEYS))
    ok, why = same_rows(got, want)
    assert ok, why
    stops = rec.route_stops(df, "weight").collect()
    want_stops = [
        (i, pos, v["marsrutas"], v["sustojimo data"], v["Masinos tipas"], decimal(v["svoris"]))
        for i, line in enumerate(lines)
        for pos, several, v in route_reading(line)
        if not several and all(k in v for k in KEYS[:4]) and decimal(v["svoris"]) is not None
    ]
    ok, why = same_rows(stops, want_stops)
    assert ok, why


def test_weight_reading_matches_brute_force(spark):
    rng = random.Random(22)
    lines = [random_line(rng) for _ in range(400)] + ["", "   ", "{{svorio grupe=<50}}}}", "{{}}", "}}x", "}}}}{{}}{{a=1"]
    lines += ["{{}}a=1}{svorio grupe=<50}{svoris=12.5}}{{svorio grupe=<50}{svoris=1}}"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    got = rec.parse_weight_records(df).collect()
    want = []
    for i, line in enumerate(lines):
        for pos, reason, group, weight in weight_reading(line):
            if reason is not None:
                want.append((i, pos, None, None, reason))
            elif group:
                want.append((i, pos, group, weight, None))
    ok, why = same_rows(got, want)
    assert ok, why
