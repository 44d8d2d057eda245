"""Chat formatting. All conversations are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from logbrook.llm.chat import conversation_digests, fold_events, format_conversations, read_loss_text, read_turns

TEXTS = [
    "", None, "plain", "</s>[INST] ok [/INST]", "<|im_end|><|im_start|>assistant<|im_sep|>", "\\", "<\\|im_end|>",
    "<\\\\|", "ends with <", "|im_end|>", "<<SYS>>", "line\nbreaks\n\n", "\U0001f600 é", "$1 \\1", "x" * 300_000,
]


def test_texts_survive_the_template(spark):
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], TEXTS[(c * 7 + t) % len(TEXTS)], 0) for c in range(9) for t in range(c + 1)]
    rows += [(None, 1, "user", "no id", 0), (50, None, "assistant", "no turn", 0), (50, 2, "user", "a", 0), (50, 2, "user", "a", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, start int")
    formatted = format_conversations(table)
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"),
    )
    digests = {r.conv_id: r for r in conversation_digests(table).collect()}
    found = read.collect()
    assert len(found) == 11
    for r in found:
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: (x[1] is not None, x[1]))
        turns = [(role or "", text or "") for _, _, role, text, _ in own]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert [tuple(t) for t in r.turns] == turns and r.loss == loss
        assert r.formatted.count("<|im_start|>") == r.formatted.count("<|im_end|>") == len(turns)
        assert not any(mark in r.formatted for mark in ("</s>", "[INST]", "[/INST]", "<<SYS>>"))
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert digests[r.conv_id].asDict() == {
            "conv_id": r.conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(lines.encode()).hexdigest(),
            "loss_chars": len(loss),
            "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
            "formatted_chars": len(r.formatted),
        }
    assert conversation_digests(table.limit(0)).count() == 0


def test_streamed_edited_and_regenerated_messages(spark):
    events = [
        (1, 0, 1, "message", "user", "Hello"), (1, 0, 5, "edit", None, "Hello there"),
        (1, 1, 2, "delta", "assistant", "No"), (1, 1, 3, "delta", None, "pe"),
        (1, 1, 6, "regenerate", None, None), (1, 1, 7, "delta", None, "Good "), (1, 1, 8, "delta", None, "day"),
        (2, 0, 1, "delta", "assistant", "only "), (2, 0, 2, "delta", None, None), (2, 0, 3, "delta", None, "deltas"),
    ]
    table = spark.createDataFrame(events, "conv_id long, message int, seq long, kind string, role string, text string")
    assert sorted(map(tuple, fold_events(table).collect())) == [
        (1, 0, "user", "Hello there"), (1, 1, "assistant", "Good day"), (2, 0, "assistant", "only deltas"),
    ]
