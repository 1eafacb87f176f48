"""Stop log ingestion: from text lines to one typed row per stop record.

A log line holds records ``{{key=value}{key=value}}{{...}}``: records are
separated by ``}}{{`` and fields by ``}{``, with no quoting. Two readings exist
because two families of jobs read the log differently:

* the *route* reading (route-day rollups and fits) cuts two characters from
  each end of a line, stops reading a record at a field with no ``=`` and
  rejects a record at a field with several ``=``;
* the *weight* reading (weight-group statistics) strips white space, rejects a
  record at any field without exactly one ``=``, and defaults missing or
  unreadable weights to 0.0.

All parsing runs as array expressions inside the JVM. Nothing is collected and
no Python runs per row, so ingestion is a narrow map over the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import sql

RECORD_SEP = r"\}\}\{\{"
FIELD_SEP = r"\}\{"

# Log keys and the column each one fills.
LOG_KEYS = {
    "route": "marsrutas",
    "stop_date": "sustojimo data",
    "vehicle_type": "Masinos tipas",
    "weight_text": "svoris",
    "parcel_text": "siuntu skaicius",
    "weight_group": "svorio grupe",
}

SEVERAL_EQUALS = "several_equals"
NO_EQUALS = "no_equals"
BAD_WEIGHT = "bad_weight"
BAD_PARCEL_COUNT = "bad_parcel_count"

STOP_COLUMNS = ("route", "stop_date", "vehicle_type", "weight", "parcel_count")


# Record and field separators as raw regex literals; a plain literal sequence
# lets the regex engine use its fast substring search.
_RECORD_SPLIT = sql.raw(RECORD_SEP)
_FIELD_SPLIT = sql.raw(FIELD_SEP)


def _last_value_sql(fields: str, key: str) -> str:
    """Text after ``key=`` in the last field with that exact key, else NULL.

    Callers only pass fields holding exactly one ``=``, so a prefix match on
    ``key=`` is an exact key match.
    """
    prefix = key + "="
    hits = "filter(%s, t -> startswith(t, %s))" % (fields, sql.text(prefix))
    return "substr(try_element_at(%s, -1), %d)" % (hits, len(prefix) + 1)


def _staged_sql(field_lists: str) -> str:
    """Per record: its fields ``f`` and ``bad``, the 1-based index of the first
    field without exactly one ``=`` (0 when there is none)."""
    return (
        "transform(%s, f -> named_struct('f', f, 'bad', "
        "array_position(transform(f, t -> %s != 1), true)))" % (field_lists, sql.equals_count("t"))
    )


# ---------------------------------------------------------------- route reading


def _route_body(value: Column) -> Column:
    n = F.length(value)
    return F.when(n >= 4, F.substring(value, 3, n - 4)).otherwise(F.lit(""))


def _trim_record_sql(r: str) -> str:
    """Weight reading: a record without a leading ``{{`` and, if ``}}`` is what it starts with then, without its last two characters."""
    return (
        "CASE WHEN startswith(%s, '{{}}') THEN substr(%s, 3, length(%s) - 4) WHEN startswith(%s, '{{') THEN substr(%s, 3) "
        "WHEN startswith(%s, '}}') THEN substr(%s, 1, length(%s) - 2) ELSE %s END" % ((r,) * 9)
    )


def explode_records(
    lines: DataFrame, id_col: str = "line_id", value_col: str = "value", dialect: str = "route"
) -> DataFrame:
    """One row per record of each line: ``(line_id, pos, record)``.

    Route reading: the line loses its first two and last two characters,
    whatever they are, and the rest is split on ``}}{{``. Weight reading
    (``dialect="weight"``): the line loses outer white space, is split on
    ``}}{{``, a record starting with ``{{`` loses those two characters and one
    that then starts with ``}}`` its last two.
    Empty pieces are kept, so an empty line gives one empty record.
    """
    if dialect == "route":
        body = _route_body(F.col(value_col))
        return lines.select(
            F.col(id_col).alias("line_id"),
            F.posexplode(F.split(body, RECORD_SEP, -1)).alias("pos", "record"),
        )
    if dialect == "weight":
        pieces = lines.select(
            F.col(id_col).alias("line_id"),
            F.posexplode(F.split(F.expr(sql.strip_ws(sql.name(value_col))), RECORD_SEP, -1)).alias("pos", "record"),
        )
        return pieces.select("line_id", "pos", F.expr(_trim_record_sql("record")).alias("record"))
    raise ValueError(f"unknown dialect {dialect!r}")


def route_fields_sql(value: str, keys: dict[str, str]) -> str:
    """SQL for the route reading of one line: an array of record structs.

    Each struct holds ``several_equals`` and one field per key with the raw
    text of the key's last value (NULL when not read).
    """
    body = "CASE WHEN length(%s) >= 4 THEN substring(%s, 3, length(%s) - 4) ELSE '' END" % (value, value, value)
    field_lists = "transform(split(%s, %s, -1), r -> split(r, %s, -1))" % (body, _RECORD_SPLIT, _FIELD_SPLIT)
    read = (
        "transform(%s, s -> named_struct("
        "'kept', CASE WHEN s.bad > 0 THEN slice(s.f, 1, CAST(s.bad - 1 AS INT)) ELSE s.f END, "
        "'several_equals', coalesce(s.bad > 0 AND %s >= 2, false)))"
        % (_staged_sql(field_lists), sql.equals_count("try_element_at(s.f, CAST(s.bad AS INT))"))
    )
    values = ", ".join("%s, %s" % (sql.text(col), _last_value_sql("s.kept", key)) for col, key in keys.items())
    return "transform(%s, s -> named_struct('several_equals', s.several_equals, %s))" % (read, values)


def route_fields(
    lines: DataFrame,
    keys: dict[str, str],
    id_col: str = "line_id",
    value_col: str = "value",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Route reading of every record: ``line_id, pos, several_equals`` and one column per key.

    Fields are read left to right; a field without ``=`` ends the record
    (earlier fields count) and ``several_equals`` is true when reading reached
    a field with two or more ``=``. Each key column holds the raw text of the
    key's last value, NULL when the key was not read. Columns named in
    ``carry`` are passed through from the line to each of its records.

    The whole line is parsed into an array of record structs before the
    explode, so each line's text is split and scanned once and later filters
    on the parsed fields cannot be pushed back into the parsing.
    """
    parsed = F.expr(route_fields_sql(sql.name(value_col), keys))
    exploded = lines.select(F.col(id_col).alias("line_id"), *carry, F.posexplode(parsed).alias("pos", "_r"))
    return exploded.select(
        "line_id", "pos", *carry, F.col("_r.several_equals").alias("several_equals"),
        *[F.col(f"_r.{name}").alias(name) for name in keys],
    )


def extract_fields(lines: DataFrame, keys: dict[str, str] | None = None) -> DataFrame:
    """Raw value text of each known key per record, last value winning (route reading).

    Records rejected for a field with several ``=`` give no row. A key that was
    not read is NULL; an empty value is empty text.
    """
    keys = keys or LOG_KEYS
    read = route_fields(lines, keys)
    return read.where(~F.col("several_equals")).select("line_id", "pos", *keys)


def parse_route_records(lines: DataFrame, measure: str = "weight") -> DataFrame:
    """Route reading of the log with every decision kept.

    Returns ``line_id, pos, route, stop_date, vehicle_type, <measure>, reason``
    for each record that has all needed keys or is rejected; ``reason`` is NULL
    for accepted records, ``several_equals`` or ``bad_weight`` /
    ``bad_parcel_count`` otherwise. Records lacking a needed key are dropped.
    ``measure`` is ``"weight"`` (decimal, double) or ``"parcel_count"``
    (integer, bigint).
    """
    if measure == "weight":
        text_key, value, bad = LOG_KEYS["weight_text"], sql.to_number, BAD_WEIGHT
    elif measure == "parcel_count":
        text_key, value, bad = LOG_KEYS["parcel_text"], sql.to_integer, BAD_PARCEL_COUNT
    else:
        raise ValueError(f"unknown measure {measure!r}")
    keys = {k: LOG_KEYS[k] for k in ("route", "stop_date", "vehicle_type")}
    keys["_text"] = text_key
    cols = route_fields(lines, keys)
    complete = (
        F.col("route").isNotNull()
        & F.col("stop_date").isNotNull()
        & F.col("vehicle_type").isNotNull()
        & F.col("_text").isNotNull()
    )
    typed = cols.where(F.col("several_equals") | complete).withColumn(measure, F.expr(value("_text")))
    reason = (
        F.when(F.col("several_equals"), F.lit(SEVERAL_EQUALS))
        .when(F.col(measure).isNull(), F.lit(bad))
    )
    return typed.select(
        "line_id", "pos", "route", "stop_date", "vehicle_type",
        F.when(~F.col("several_equals"), F.col(measure)).alias(measure),
        reason.alias("reason"),
    )


def parse_stops(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Route reading with both measures: every record that is a stop or is rejected.

    Returns ``line_id, pos, route, stop_date, vehicle_type, weight,
    parcel_count``, the ``carry`` columns and ``problems``. A record with a
    route, a date and a vehicle type is a stop, also if a measure is missing or
    unreadable, which leaves that measure NULL. ``problems`` names what could
    not be read: ``bad_weight``, ``bad_parcel_count``, or ``several_equals``
    for a record that is rejected as a whole.
    """
    keys = {k: LOG_KEYS[k] for k in ("route", "stop_date", "vehicle_type", "weight_text", "parcel_text")}
    read = route_fields(lines, keys, carry=carry)
    complete = F.col("route").isNotNull() & F.col("stop_date").isNotNull() & F.col("vehicle_type").isNotNull()
    typed = read.where(F.col("several_equals") | complete).select(
        "*", F.expr(sql.to_number("weight_text")).alias("weight"), F.expr(sql.to_integer("parcel_text")).alias("parcel_count")
    )
    unreadable = F.array_compact(F.array(
        F.when(F.col("weight_text").isNotNull() & F.col("weight").isNull(), F.lit(BAD_WEIGHT)),
        F.when(F.col("parcel_text").isNotNull() & F.col("parcel_count").isNull(), F.lit(BAD_PARCEL_COUNT)),
    ))
    problems = F.when(F.col("several_equals"), F.array(F.lit(SEVERAL_EQUALS))).otherwise(unreadable)
    return typed.select("line_id", "pos", *STOP_COLUMNS, *carry, problems.alias("problems"))


def is_stop() -> Column:
    """Whether a row of :func:`parse_stops` is a stop, not a rejected record."""
    return ~F.array_contains("problems", SEVERAL_EQUALS)


def accepted(parsed: DataFrame, on_error: str = "reject") -> DataFrame:
    """Accepted records of a parse, without the ``reason`` column.

    ``on_error="reject"`` leaves rejected records out (they stay available
    through :func:`rejected`); ``on_error="fail"`` makes the job fail at the
    first rejected record, naming its line, position and reason.
    """
    if on_error == "fail":
        failure = F.raise_error(
            F.concat(
                F.lit("rejected log record: line "), F.col("line_id").cast("string"),
                F.lit(", record "), F.col("pos").cast("string"), F.lit(", "), F.col("reason"),
            )
        )
        checked = F.when(F.col("reason").isNotNull(), failure.cast("string")).alias("_failed")
        return parsed.select("*", checked).where(F.col("_failed").isNull()).drop("reason", "_failed")
    if on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected records of a parse: ``line_id, pos, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "pos", "reason")


def route_stops(lines: DataFrame, measure: str = "weight", on_error: str = "reject") -> DataFrame:
    """Typed stop records in the route reading, rejects left out (or failing, see :func:`accepted`)."""
    return accepted(parse_route_records(lines, measure), on_error)


def route_date_keys(lines: DataFrame) -> DataFrame:
    """Per record with a route and a date: composite ID, date and its length."""
    fields = extract_fields(lines, {"route": LOG_KEYS["route"], "stop_date": LOG_KEYS["stop_date"]})
    return fields.where(F.col("route").isNotNull() & F.col("stop_date").isNotNull()).select(
        "line_id",
        "pos",
        F.concat("route", F.lit("_"), "stop_date").alias("id"),
        "stop_date",
        F.length("stop_date").alias("date_length"),
    )


def reject_report(rejects: DataFrame) -> DataFrame:
    """Rejected records and distinct lines per reason."""
    return rejects.groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("line_id").alias("lines")
    )


# --------------------------------------------------------------- weight reading


def _clean_braces_sql(x: str) -> str:
    return "replace(replace(%s, '}}', ''), '{{', '')" % x


def weight_records_sql(value: str) -> str:
    """SQL for the weight reading of one line: an array of record structs.

    Each struct holds ``reason`` (NULL, ``no_equals`` or ``several_equals``),
    ``weight_group`` (last group value, braces deleted) and ``weight`` (last
    value that reads as a decimal number, else 0.0).
    """
    group_prefix = LOG_KEYS["weight_group"] + "="
    weight_prefix = LOG_KEYS["weight_text"] + "="
    records = "split(%s, %s, -1)" % (sql.strip_ws(value), _RECORD_SPLIT)
    field_lists = "transform(%s, r -> split(%s, %s, -1))" % (records, _trim_record_sql("r"), _FIELD_SPLIT)
    bad_eq = sql.equals_count("try_element_at(s.f, CAST(s.bad AS INT))")
    groups = "transform(filter(s.f, t -> startswith(t, %s)), t -> %s)" % (
        sql.text(group_prefix), _clean_braces_sql("substr(t, %d)" % (len(group_prefix) + 1)),
    )
    weights = "array_compact(transform(filter(s.f, t -> startswith(t, %s)), t -> %s))" % (
        sql.text(weight_prefix), sql.to_number(_clean_braces_sql("substr(t, %d)" % (len(weight_prefix) + 1))),
    )
    return (
        "transform(%s, s -> named_struct("
        "'reason', CASE WHEN s.bad > 0 THEN CASE WHEN %s = 0 THEN %s ELSE %s END END, "
        "'weight_group', try_element_at(%s, -1), "
        "'weight', coalesce(try_element_at(%s, -1), 0.0D)))"
        % (_staged_sql(field_lists), bad_eq, sql.text(NO_EQUALS), sql.text(SEVERAL_EQUALS), groups, weights)
    )


def parse_weight_records(
    lines: DataFrame, id_col: str = "line_id", value_col: str = "value"
) -> DataFrame:
    """Weight reading of the log with every decision kept.

    Returns ``line_id, pos, weight_group, weight, reason``. The line is stripped
    of white space and split on ``}}{{``; a record starting with ``{{`` loses
    those two characters, and one that then starts with ``}}`` its last two. Any field without exactly one ``=`` rejects the
    record (``no_equals`` or ``several_equals``, after the first such field).
    The group is the last ``svorio grupe`` value with ``{{``/``}}`` deleted;
    the weight is the last such ``svoris`` value that is a decimal number,
    else 0.0. Accepted records with an empty or missing group are dropped.
    """
    parsed = F.expr(weight_records_sql(sql.name(value_col)))
    exploded = lines.select(F.col(id_col).alias("line_id"), F.posexplode(parsed).alias("pos", "_r"))
    flat = exploded.select("line_id", "pos", "_r.reason", "_r.weight_group", "_r.weight")
    rejected_row = F.col("reason").isNotNull()
    keep = rejected_row | (F.col("weight_group").isNotNull() & (F.col("weight_group") != ""))
    return flat.where(keep).select(
        "line_id",
        "pos",
        F.when(~rejected_row, F.col("weight_group")).alias("weight_group"),
        F.when(~rejected_row, F.col("weight")).alias("weight"),
        "reason",
    )


def weight_records(lines: DataFrame, on_error: str = "reject") -> DataFrame:
    """Accepted records of the weight reading: ``line_id, pos, weight_group, weight``."""
    return accepted(parse_weight_records(lines), on_error)


def first_rows(lines: DataFrame, n: int = 20, order_cols: Sequence[str] = ("line_id",)) -> DataFrame:
    """The first ``n`` rows in the given order (a per-partition top-n, then a merge)."""
    return lines.orderBy(*order_cols).limit(n)
