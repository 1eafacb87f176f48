"""Lines that many documents share: kept in the first document, dropped in the others.

Lines travel as hashes. They are sorted within ranges of the hash by document
and position, so the first document that holds a line comes first and every
later one is dropped as the rows stream by. What comes back is not text but,
for each document with dropped lines, a small bitmap of the lines to keep.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\f\r"
# Groups that the documents holding one line are dealt to, so that no task gets a very common line whole.
PARTS = 64
WORD_BITS = 64


def line_key(line: Column) -> Column:
    """What makes two lines the same: A-Z in lower case, no white space around."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``(doc_id, version, n_dropped, keep)`` for the documents that lose lines.

    A line with a key of at least ``min_chars`` characters stays only in the
    smallest ``doc_id`` that holds it. ``keep`` is an array of 64-bit words,
    bit i of word w standing for line 64 w + i, and ends with the last word
    that drops a line. ``version`` is the hash of the text, as
    rows that repeat a ``doc_id`` may differ.
    """
    # Hashed before the lines are exploded, as Spark would hash the text for each line otherwise.
    split = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), text_lines(F.col("text")).alias("lines"))
    line = split.select("doc_id", "version", F.posexplode("lines").alias("pos", "line"))
    keyed = line.select("doc_id", "version", "pos", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")
    # 96 bits: two lines of a very large corpus do not meet by chance.
    hashed = stored(keyed.select("doc_id", "version", "pos", F.xxhash64("key").alias("hash"), F.hash("key").alias("more"), part), "line-hashes")
    within = Window.partitionBy("hash", "more", "part").orderBy("doc_id", "pos")
    local = hashed.repartitionByRange("hash", "part").withColumn("first", F.first("doc_id").over(within))
    overall = Window.partitionBy("hash", "more").orderBy("doc_id", "pos")
    leading = local.where("doc_id = first").withColumn("first", F.first("doc_id").over(overall))
    dropped = local.where("doc_id > first").union(leading.where("doc_id > first"))
    bits = F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD_BITS})"))
    words = dropped.groupBy("doc_id", "version", F.expr(f"pos div {WORD_BITS}").cast("int").alias("word")).agg(bits.alias("bits"))
    held = words.groupBy("doc_id", "version").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"), F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("keep")))).alias("held")
    )
    before = F.concat(F.array(F.lit(-1)), F.col("held.word"))
    filled = F.zip_with("held", F.slice(before, F.lit(1), F.size("held")), lambda w, last: F.concat(F.array_repeat(F.lit(-1).cast("long"), w["word"] - last - 1), F.array(w["keep"])))
    return held.select("doc_id", "version", "n_dropped", F.flatten(filled).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, counts: bool = False) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, joined by line feeds.

    With ``counts``, ``n_lines`` (before dropping) and ``n_dropped`` are
    appended, in place of columns of these names. A null text is left null
    and counts as one empty line; a document that loses all its lines is left
    with an empty text. Documents without ``doc_id`` stay as they are and are
    no reason to drop a line elsewhere. Rows that repeat a ``doc_id`` are one
    document.
    """
    found = keep_bitmaps(docs, min_chars)
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("row_version"))
    both = rows.join(found, (F.col("doc.doc_id") == F.col("doc_id")) & (F.col("row_version") == F.col("version")), "left")
    is_kept = lambda _, i: F.coalesce(F.getbit(F.get("keep", (i / WORD_BITS).cast("int")), i % WORD_BITS) == 1, F.lit(True))
    text = F.col("doc.text")
    kept = F.when(F.col("keep").isNull(), text).otherwise(F.array_join(F.filter(text_lines(text), is_kept), "\n"))
    columns = {c: F.col("doc").getField(c) for c in docs.columns} | {"text": kept}
    if counts:
        columns |= {"n_lines": F.size(text_lines(text)).cast("long"), "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long")}
    return both.select(*(value.alias(name) for name, value in columns.items()))
