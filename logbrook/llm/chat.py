"""Chat logs to training text with a loss mask.

A chat log is a table of events. Streamed answers arrive as deltas, users edit
messages, and answers are generated anew; the text to train on is what the
conversation finally said. Events are partitioned by conversation, ordered by
sequence number and folded into final messages, and these are rendered in a
template whose control strings cannot occur inside a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Openings of control strings in common templates: <|...|>, <s>, </s>, <<SYS>>, [INST], [/INST].
CONTROL = r"<(?=[|/s<])|\[(?=/?INST)"


def escape(text: Column) -> Column:
    r"""Break up every control string in a text, reversibly.

    A backslash is doubled, and a single one is put after the first character
    of each control string.
    """
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from an event log.

    ``events`` has conv_id, message (its place in the conversation), seq, kind,
    role and text. ``message`` and ``edit`` events set the whole text, a
    ``regenerate`` event discards what the message said and starts again with
    its own text, and a ``delta`` appends. Deltas before the last such start are
    dropped. Null texts add nothing; the role is the last one given. Returns
    conv_id, message, role and text.
    """
    whole = Window.partitionBy("conv_id", "message")
    begin = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(whole)
    role = F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).over(whole)["role"]
    live = events.select("conv_id", "message", "seq", "text", role.alias("role"), begin.alias("begin"))
    live = live.where("begin IS NULL OR seq >= begin")
    parts = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return live.groupBy("conv_id", "message").agg(
        F.first("role").alias("role"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation: (conv_id, formatted, loss_mask).

    ``loss_mask`` lists (start, length) of the assistant's texts in
    ``formatted``, in code points from 1. A null role is written as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), escape(role), F.lit(SEPARATOR))
    pieces = messages.select("conv_id", "message", role.alias("role"), head.alias("head"), escape(text).alias("body"))
    size = F.length("head") + F.length("body") + F.lit(len(END))
    upto = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn(
        "start", F.coalesce(F.sum(size).over(upto), F.lit(0)) + F.length("head") + F.lit(1)
    )
    spans = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("long").alias("length")))
    whole = F.array_sort(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(END)).alias("piece"))))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(whole, lambda m: m["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(spans)).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs that a rendered conversation holds."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|im_sep\|>|<\|im_end\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(pieces, turn)


def read_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(
        F.transform(loss_mask, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), ""
    )


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format a table of finished turns: conv_id, turn, role and text.

    Each row is one event that sets one message. Turns follow their number,
    null first; rows with the same number follow role and text, and repeated
    rows stay repeated.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = rows.select("conv_id", F.row_number().over(order).alias("message"), "role", "text").select(
        "*", F.col("message").alias("seq"), F.lit("message").alias("kind")
    )
    return render(fold_events(events))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the training text.

    Returns conv_id, n_turns, turns_sha256 (role and text, each followed by a
    line feed), loss_chars and loss_sha256 (the assistant's texts on end) and
    formatted_chars.
    """
    turns = read_turns(F.col("formatted"))
    read = format_conversations(rows).select(
        "conv_id",
        turns.alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
