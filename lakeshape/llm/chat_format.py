"""Chat formatting from an event log.

A chat service logs events, not finished messages: pieces of a streamed answer,
edits of a message and regenerated answers. ``fold_events`` replays each
conversation's log in sequence order into its final messages, and ``render``
writes them with turn markers and a loss mask for training.

Events have the columns

* ``conv_id``: the conversation; null is a conversation of its own;
* ``seq``: the event's place in the conversation's log; nulls come last, ties
  are ordered by message, role and text;
* ``message``: the number of the message that the event belongs to;
* ``kind``: ``delta`` (or null) appends its text to the message, ``edit``
  replaces the message's text, ``regenerate`` replaces it and withdraws every
  message with a higher number that was logged before;
* ``role`` and ``text``; null text is empty, a null role is that of the message's
  events before, or an empty role if they have none.

Other columns are ignored. An empty log gives no conversation, and a message
whose text is empty still is a turn.

Rendered turns read ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Inside a text every ``<|`` gets a backslash after ``<`` (as does
``<\\|`` and so on), which ``unescape_text`` takes out again, so no text can
forge a marker.

Only one conversation's final text has to fit in a task, since it is one value
of the result; the replay itself uses windows, which spill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>\n"
START_PATTERN = r"<\|im_start\|>"


def escape_text(text: Column) -> Column:
    """Break up every ``<|`` so that the result holds no marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    """The inverse of ``escape_text``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Percent-encode what would end the role's line or start a marker."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    """The inverse of ``escape_role``."""
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def fold_events(events: DataFrame) -> DataFrame:
    """Replay the log: one row per surviving message, ``conv_id, message, role, text``."""
    log = events.select(
        "conv_id", "seq", "message", F.coalesce("kind", F.lit("delta")).alias("kind"), "role", "text"
    )
    newest_first = [F.col("seq").desc_nulls_first(), *(F.desc(c) for c in ("message", "role", "text"))]
    later = Window.orderBy(*newest_first).rowsBetween(Window.unboundedPreceding, -1)
    withdrawn_from = F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(later.partitionBy("conv_id"))
    edited = F.max(F.col("kind") == "edit").over(later.partitionBy("conv_id", "message"))
    so_far = Window.partitionBy("conv_id", "message").orderBy(F.col("seq").asc_nulls_last(), "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    alive = (
        log.withColumn("withdrawn_from", withdrawn_from)
        .withColumn("edited", edited)
        .withColumn("role", F.last("role", True).over(so_far))
        .where("(withdrawn_from IS NULL OR withdrawn_from > message) AND NOT coalesce(edited, false)")
    )
    pieces = F.array_sort(F.collect_list(F.struct(
        F.col("seq").isNull().alias("last"), "seq", "role", F.coalesce("text", F.lit("")).alias("text"))))
    return (
        alive.groupBy("conv_id", "message")
        .agg(pieces.alias("pieces"))
        .select(
            "conv_id",
            "message",
            F.get(F.filter("pieces", lambda p: p["role"].isNotNull()), F.lit(0))["role"].alias("role"),
            F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
        )
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, its ``formatted`` text, and that text as ``segments``.

    ``segments`` is the formatted text cut where the loss mask changes; training
    counts the loss on the segments marked ``loss``, the trained role's texts.
    """
    turns = messages.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        ))).alias("turns")
    )

    def segments(turn: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), escape_role(turn["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape_text(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    cut = turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return cut.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parse_turns(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of ``role, text``."""
    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        start = F.char_length(role) + 2
        text = F.substring(turn, start, F.char_length(turn) - start - len(END) + 1)
        return F.struct(unescape_role(role).alias("role"), unescape_text(text).alias("text"))

    return F.transform(F.slice(F.split(formatted, START_PATTERN), 2, 2**31 - 2), parse)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of finished turns and describe each conversation as read back from the output.

    Rows (``conv_id, turn, role, text``) count as one message each, in order of
    ``turn`` (nulls last, ties by role and text), so repeated rows are repeated
    turns. ``turns_sha256`` covers role, line break, text, line break of every
    turn; ``loss_chars`` and ``loss_sha256`` the text under the loss mask.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    events = conversations.select("conv_id", "turn", "role", "text").withColumn("message", F.row_number().over(order))
    events = events.withColumn("seq", F.col("message")).withColumn("kind", F.lit("delta"))
    read = render(fold_events(events)).select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape_text(s["text"])), ""
        ).alias("loss_text"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
