"""Chat logs to training texts: messages rebuilt from events, then rendered with a loss mask.

A chat log is a stream of events. ``delta`` adds text to a message, ``edit``
replaces what the message said, and ``regenerate`` starts it anew. The last
edit or regeneration of a message and the deltas after it are its final text.

A rendered conversation is a line of marks and texts::

    <user>text</turn><assistant>text</turn>

``&``, ``<`` and ``>`` inside texts and roles are written ``&amp;``, ``&lt;``
and ``&gt;``, so a text can hold anything, the marks included, and comes back
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>"
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape(text: Column) -> Column:
    for sign, written in ESCAPES.items():
        text = F.replace(text, F.lit(sign), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for sign, written in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(sign))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)`` from ``events(conv_id, seq, message, role, event, text)``.

    Events count in the order of ``seq``, ties in that of event and text. The
    role is that of the message's first event. Null texts are empty; a null
    ``message`` is one message, before all others. Every message is folded on
    its own, so a conversation with most of the log's events is no single
    group.
    """
    restart = F.col("event").isin("edit", "regenerate")
    ordered = F.sort_array(F.collect_list(F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(
        F.min(F.struct("seq", F.coalesce("role", F.lit("")).alias("role")))["role"].alias("role"),
        F.max(F.when(restart, F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text")))).alias("start"),
        ordered.alias("events"),
    )
    counted = F.filter("events", lambda e: (F.col("start").isNull() | (e >= F.col("start"))) & (e["event"] != "regenerate"))
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(counted, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_mask)``: one row per conversation of ``messages(conv_id, message, role, text)``.

    ``loss_mask`` lists the spans (``start`` from 0 and ``length``, in
    characters) of the texts of ``trained_role``, marks excluded.
    """
    opening = F.concat(F.lit("<"), escape(F.col("role")), F.lit(">"))
    turn = messages.select("conv_id", "message", "role", opening.alias("opening"), escape(F.col("text")).alias("body"))
    size = F.char_length("opening") + F.char_length("body") + len(END)
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    placed = turn.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("opening"))
    span = F.struct(F.col("start").cast("long").alias("start"), F.char_length("body").cast("long").alias("length"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", F.concat("opening", "body", F.lit(END)).alias("turn")))), lambda t: t["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias("loss_mask"),
    )


def turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of structs of role and text."""
    written = F.split(formatted, END)
    found = F.slice(written, F.lit(1), F.size(written) - 1)
    role = lambda t: unescape(F.substr(F.substring_index(t, ">", 1), F.lit(2)))
    return F.transform(found, lambda t: F.struct(role(t).alias("role"), unescape(F.substr(t, F.position(F.lit(">"), t) + 1)).alias("text")))


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, as it was before rendering."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
