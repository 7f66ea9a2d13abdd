"""Chat logs to training text.

A chat client logs events, not messages: a message opens, its text streams in as
deltas, it may be edited, and an answer may be regenerated, which also discards
everything said after it.  `fold_events` rebuilds the final messages from such a
log, `render` writes them as one marked-up text with the spans to train on, and
`read_back` recovers messages and trained text from the rendered form.

Everything is DataFrame functions, and all steps share one shuffle by
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Every control string begins with < or [.  The rest of each, as a pattern:
# the three above, <|endoftext|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST]
_FIRST = r"([<\[])"
_REST = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string, one more if there are some already."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo `escape` exactly."""
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """conv_id, turn, role, text of the messages that are left at the end of the log.

    Events have conv_id, seq (their order), turn, role, kind and text:

    * `open` starts a message, `delta` appends to it
    * `edit` replaces its text so far
    * `regenerate` discards its text so far and all later turns

    Null texts count as empty and null roles as an empty role; events of another
    kind are ignored.  An event that was delivered twice (equal in conv_id and
    seq) counts once.  A turn that was discarded and not opened again is gone.
    """
    known = events.where(F.col("kind").isin("open", "delta", "edit", "regenerate"))
    log = Window.partitionBy("conv_id")
    later = log.orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    of_turn = Window.partitionBy("conv_id", "turn")
    kind = F.col("kind")
    first_delivery = log.orderBy("seq").rowsBetween(-1, -1)
    alive = (
        known.select("conv_id", "seq", "turn", "role", "kind", "text", F.max("seq").over(first_delivery).alias("before"))
        .where(~F.col("before").eqNullSafe(F.col("seq")))
        .withColumn("restarted", F.min(F.when(kind == "regenerate", F.col("turn"))).over(later))
        .where(F.col("restarted").isNull() | (F.col("restarted") > F.col("turn")) | ((F.col("restarted") == F.col("turn")) & (kind == "open")))
        .withColumn("edited", F.max(F.when(kind == "edit", F.col("seq"))).over(of_turn))
    )
    counts = F.col("edited").isNull() | (F.col("seq") >= F.col("edited"))
    # a regenerated message keeps its opening, but not the text that came with it
    counts &= ~F.col("restarted").eqNullSafe(F.col("turn"))
    pieces = F.array_sort(F.collect_list(F.when(counts, F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))))
    return alive.groupBy("conv_id", "turn").agg(
        F.coalesce(F.max_by("role", F.when(kind == "open", F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """conv_id, formatted, loss_spans of each conversation, from conv_id, turn, role, text.

    Turns are written in order between control strings, and control strings
    inside roles and texts are escaped.  `loss_spans` lists (start, length) in
    characters of the texts of role `learn_from`.  Nulls count as empty.
    """
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(ROLE_END))
    body = escape(F.coalesce("text", F.lit("")))
    order = Window.partitionBy("conv_id").orderBy("turn", "head", "body")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    turns = messages.select("conv_id", "turn", "role", head.alias("head"), body.alias("body")).select(
        "conv_id",
        F.row_number().over(order).alias("at"),
        F.concat("head", "body", F.lit(END)).alias("written"),
        F.when(
            F.col("role") == learn_from,
            F.struct(
                (F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")).alias("start"),
                F.length("body").alias("length"),
            ),
        ).alias("span"),
    )
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "written"))), lambda t: t["written"]), "").alias("formatted"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """conv_id, turns (role, text) and loss_text (all text under the loss spans), from the output of `render`."""
    written = F.split("formatted", r"<\|im_end\|>")
    turn = lambda t: F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|im_sep\|>", 2)
    return rendered.select(
        "conv_id",
        F.transform(
            F.transform(F.slice(written, 1, F.size(written) - 1), turn),
            lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")),
        ).alias("turns"),
        F.array_join(
            F.transform("loss_spans", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"]))), ""
        ).alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_digests(events: DataFrame) -> DataFrame:
    """What the rendered conversations of an event log hold, read back from the text itself."""
    back = read_back(render(fold_events(events)))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
