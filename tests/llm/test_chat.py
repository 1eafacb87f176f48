"""Made-up chat logs with edits, regenerations and events out of order, against plain Python."""

from __future__ import annotations

import random

from fleetlens.llm import chat

SIGNS = ["a", "</turn>", "<assistant>", "&lt;", "&", "\\### ", "\n", "ė🙂", ""]


def test_messages_rebuilt_rendered_and_read_back(spark):
    draw, events = random.Random(5), []
    for conv_id in range(30):
        for seq in range(draw.randint(1, 25)):
            message = draw.randint(1, 4)
            text = None if draw.random() < 0.1 else "".join(draw.choices(SIGNS, k=3))
            events.append((conv_id, seq, message, "user" if message % 2 else "assistant", draw.choice(["delta", "delta", "delta", "edit", "regenerate"]), text))
    want: dict[int, dict[int, str]] = {}
    for conv_id, _, message, _, event, text in events:
        said = want.setdefault(conv_id, {})
        said[message] = {"delta": said.get(message, "") + (text or ""), "edit": text or "", "regenerate": ""}[event]
    draw.shuffle(events)
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, role string, event string, text string")
    done = chat.render(chat.final_messages(log))
    read = done.select("conv_id", chat.turns(done.formatted).alias("turns"), chat.masked_text(done.formatted, done.loss_mask).alias("loss")).collect()
    assert len(read) == len(want)
    for r in read:
        said = sorted(want[r.conv_id].items())
        assert [tuple(t) for t in r.turns] == [("user" if m % 2 else "assistant", text) for m, text in said]
        assert r.loss == "".join(text for m, text in said if m % 2 == 0)
    assert chat.render(chat.final_messages(log.limit(0))).collect() == []
