"""Rebuild chats from their event log and write each as one training text with a loss mask.

A log holds what happened to each message: streamed pieces of text, edits and new tries.
Events are dealt out by conversation and message, those that a later edit or new try undid
are dropped, and the rest folds into the final message. All work is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What an event does: append its text, replace the text so far by its own, or begin anew with its own.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Control strings of this template, and of others that a tokenizer may know; their first character,
#: and what follows it. A backslash between the two makes plain text of them.
_HEAD = r"([<\[])"
_TAIL = r"(\|start\|>|\|message\|>|\|end\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """`text` without control strings. One that was escaped before gets a further backslash."""
    return F.regexp_replace(text, _HEAD + r"(\\*+)" + _TAIL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What `escaped` was given."""
    return F.regexp_replace(text, _HEAD + r"\\(\\*+)" + _TAIL, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): what each message says after all its events.

    `events` has conv_id, message (any type that sorts; messages follow each other in its order),
    seq, kind, role and text. Null texts are empty; a null kind appends. The role is that of the
    last event which names one, else empty. Events with the same seq apply by kind, then text.
    Other columns are ignored.
    """
    key = ["conv_id", "message"]
    rows = events.select(*key, "seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    undone = rows.where(F.col("kind").isin(EDIT, REGENERATE)).groupBy(*[F.col(c).alias(f"_{c}") for c in key])
    undone = undone.agg(F.max(F.struct("seq", "kind", "text")).alias("since"))
    current = rows.join(undone, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left")
    counts = F.col("since").isNull() | (F.struct("seq", "kind", "text") >= F.col("since"))
    folded = current.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.when(counts, F.struct("seq", "kind", "text")))).alias("pieces"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "kind", "text", "role")))["role"].alias("role"),
    )
    # an edit that was logged twice comes first, twice; deltas that are alike are different pieces
    edits = F.size(F.filter("pieces", lambda p: p["kind"] != DELTA))
    pieces = F.slice("pieces", F.greatest(edits, F.lit(1)), F.size("pieces"))
    text = F.array_join(F.transform(pieces, lambda p: p["text"]), "")
    return folded.select(*key, F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def training_texts(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """(conv_id, segments: array of text and loss): one training text for each conversation.

    The segments laid end to end are the text; those with `loss` are what messages of the role
    `learned` say. A conversation is one value, as it is one example to a trainer. Messages that
    are equal in all columns all count.
    """
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))
    segments = F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(F.concat(F.lit(START), escaped(t["role"]), F.lit(MESSAGE)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escaped(t["text"]).alias("text"), (t["role"] == learned).alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return messages.groupBy("conv_id").agg(segments.alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns_of(text: Column) -> Column:
    """The (role, text) of each turn, read from a training text."""

    def turn(written: Column) -> Column:
        sides = F.split(F.substring(written, len(START) + 1, 2**31 - 1), r"<\|message\|>", 2)
        return F.struct(unescaped(sides[0]).alias("role"), unescaped(sides[1]).alias("text"))

    written = F.split(text, r"<\|end\|>", -1)
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn)
