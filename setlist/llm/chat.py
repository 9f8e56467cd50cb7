"""Training texts from chat event logs: fold the events into final messages, then render them with a loss mask.

Everything is built-in column functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED = "assistant"  # role whose texts carry loss
RESETS = ("start", "edit", "regenerate")  # events that discard what a message held before


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``, and one more where ``<\|`` is written, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    r"""As :func:`escape`, and without line ends: a backslash becomes ``\s``, a line end ``\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role`` and ``text`` of each message as its log leaves it.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation),
    ``message`` (its number), ``kind``, ``role`` and ``text``.  A ``delta``
    appends to its message; ``start``, ``edit`` and ``regenerate`` begin it
    anew with their own text.  The last role named counts.  An event delivered
    twice counts once, null texts and roles are empty, and a null ``conv_id``
    is a conversation of its own.  Messages are folded one by one, so a very
    long conversation is spread over many tasks until it is rendered.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_set(event)).alias("log"),
        F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq"))).alias("since"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
    )
    live = F.filter("log", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since")))
    return folded.select(
        "conv_id",
        "message",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render_chats(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` of each conversation, its messages in order.

    ``segments`` cuts ``formatted`` into pieces, each with ``loss`` set or not:
    only the texts of the assistant carry loss, without their markers.
    """
    ordered = F.array_sort(F.collect_list(F.struct("message", "role", "text")))

    def pieces(m: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(START), _escape_role(m["role"]), F.lit("\n"))
        return F.array(
            piece(head, F.lit(False)), piece(escape(m["text"]), m["role"] == LEARNED), piece(F.lit(END + "\n"), F.lit(False))
        )

    chats = messages.groupBy("conv_id").agg(ordered.alias("messages"))
    cut = chats.select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"))
    return cut.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parse_chat(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn, read back from a rendered conversation."""

    def turn(part: Column) -> Column:
        head = F.instr(part, "\n")
        text = F.substr(part, head + 1, F.length(part) - head - F.lit(len(END) + 1))
        return F.struct(_unescape_role(F.substr(part, F.lit(1), head - 1)).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), turn)


def chat_digests(events: DataFrame) -> DataFrame:
    """Fold and render the logs, then read every conversation back and sum it up in lengths and digests.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line end, text
    and line end of each turn; ``loss_chars`` and ``loss_sha256`` over all text
    that carries loss; ``formatted_chars``.
    """
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = render_chats(final_messages(events)).select(
        "conv_id", parse_chat(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"), F.length("formatted").alias("size")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"),
    )
