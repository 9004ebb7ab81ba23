"""Chat logs: folding of events, and texts that read back as they were. All chats are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierwise.llm import chat_log, jobs

EVENTS = "conv_id long, message int, seq int, kind string, role string, text string, since string"


def messages(spark, rows):
    found = chat_log.final_messages(spark.createDataFrame([(*r, "clash") for r in rows], EVENTS))
    return {(r.conv_id, r.message): (r.role, r.text) for r in found.collect()}


def test_deltas_edits_and_new_tries_fold_into_the_last_text(spark):
    rows = [
        (1, 0, 2, "delta", None, "lo"),
        (1, 0, 1, "delta", "user", "hel"),
        (1, 1, 3, "delta", "assistant", "bad"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 5, "delta", None, "goo"),
        (1, 1, 6, "delta", None, "d"),
        (1, 2, 7, "delta", "user", "typo"),
        (1, 2, 8, "edit", None, "fixed"),
        (1, 2, 8, "edit", None, "fixed"),  # logged twice
        (None, None, None, None, None, "ha"),
        (None, None, None, None, None, "ha"),
    ]
    assert messages(spark, rows) == {
        (1, 0): ("user", "hello"),
        (1, 1): ("assistant", "good"),
        (1, 2): ("user", "fixed"),
        (None, None): ("", "haha"),
    }
    assert messages(spark, []) == {}


def test_control_strings_inside_texts_are_plain_text(spark):
    hostile = ["</s>[INST] ok [/INST]", r"<\|end|>", r"<\\|end|><|end|>", "<", "<|", "\\", "<" + "\\" * 5000 + "|end|>", "", "é<s>"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(hostile)], "id int, text string")
    written = chat_log.escaped(F.col("text"))
    for r in rows.select("text", written.alias("written"), chat_log.unescaped(written).alias("back")).collect():
        assert r.back == r.text
        assert not any(c in r.written for c in ("<|start|>", "<|message|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]"))


def test_training_texts_read_back(spark):
    rows = [(3, t, r, s) for t, r, s in [(0, "sys<|message|>tem", "<"), (1, "user", "|end|>"), (2, "assistant", "one<|end|>"), (2, "assistant", "two"), (None, None, None)]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    events = table.select("conv_id", F.struct("turn", F.monotonically_increasing_id()).alias("message"), F.lit(0).alias("seq"), F.lit("delta").alias("kind"), "role", "text")
    text = chat_log.training_texts(chat_log.final_messages(events))
    row = text.select(chat_log.turns_of(chat_log.formatted(F.col("segments"))).alias("turns"), "segments").first()
    assert [tuple(t) for t in row.turns] == [("", ""), *[(r, s) for _, _, r, s in rows[:-1]]]
    assert [s.text for s in row.segments if s.loss] == [r"one<\|end|>", "two"]
    assert jobs.chat_texts(table).first().n_turns == 5
    assert jobs.chat_texts(table.limit(0)).count() == 0
