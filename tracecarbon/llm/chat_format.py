"""Chat transcripts as training windows of bounded length.

Prefix sums of turn tokens place every turn on a token axis.  Cells of fixed
width on that axis cut a conversation into spans of whole turns; each span
becomes one window, which repeats the system turn and a limited stretch of
history before its own turns.  Only assistant turns that a window holds for
the first time are loss targets.

Turns are numbered and summed in parts, so no task needs a whole conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecarbon.sources.files import written_table

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and other common templates, after their first character.
_CONTROL_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
#: Tokens that the marks of a turn stand for.
TURN_OVERHEAD = 4


def escape(text: Column) -> Column:
    """Break up control strings inside a text; ``unescape`` restores it exactly."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_REST, r"$1$2")


def count_tokens(text: Column) -> Column:
    """Words and single other signs."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def _placed_turns(conversations: DataFrame, id_col: str, part_turns: int) -> DataFrame:
    """Turns with their rank and token range within the conversation."""
    turns = conversations.select(
        F.struct(F.col(id_col).alias("id")).alias("conv"),  # as a struct, a NULL id equals itself
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"part": F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(2**62))),
                   "tokens": count_tokens(F.col("text")).cast("long") + TURN_OVERHEAD})
    inside = Window.partitionBy("conv", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv", "part").agg(F.sum("tokens").alias("t"), F.count(F.lit(1)).alias("n")).select(
        "conv", "part", F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"))
    return (
        turns.withColumns({"stop": F.sum("tokens").over(inside), "rank": F.count(F.lit(1)).over(inside)})
        .join(parts, ["conv", "part"])
        .select("conv", "role", "text", (F.col("rank") + F.col("n")).alias("rank"),
                (F.col("stop") + F.col("t") - F.col("tokens")).alias("start"), (F.col("stop") + F.col("t")).alias("stop"))
    )


def format_windows(conversations: DataFrame, id_col: str = "conv_id", budget: int = 2048, history: int = 512,
                   part_turns: int = 64) -> DataFrame:
    """Format conversations (``id_col, turn, role, text``) as training windows.

    Output, one row per window: ``id_col``; ``window``, which orders the
    windows of a conversation; ``text``; ``n_repeated``, how many turns at its
    beginning repeat earlier ones; ``loss_spans``, the character ranges of the
    assistant texts to learn from.

    A window's new and repeated turns hold at most ``budget`` tokens, of which
    at most ``history`` are repeated; a first turn by ``system`` comes on top
    in every window.  Turns are never cut: one longer than the budget gets a
    window of its own.  Rows are ordered by turn (NULL first), then role and
    text; repeated turn numbers and rows all stay.  A NULL text or role is
    empty; rows with a NULL id form one conversation.  Other columns are
    ignored; an empty table gives no windows.
    """
    room = budget - history
    if not 0 <= history <= room:
        raise ValueError("history must be at most half of the budget")
    turns = written_table(_placed_turns(conversations, id_col, part_turns), "chat-turns")
    cell = F.floor(F.col("start") / room)
    # Turns that cross a border of the token axis get a window of their own.
    fresh = turns.withColumn("window", 2 * cell + (F.floor((F.col("stop") - 1) / room) > cell).cast("int"))
    windows = fresh.groupBy("conv", "window").agg(F.min("start").alias("opens")).withColumn(
        "cell", F.floor(F.col("window") / 2))
    ends = turns.groupBy("conv").agg(F.max("start").alias("last"))
    system = turns.filter((F.col("rank") == 1) & (F.col("role") == "system")).join(ends, "conv")
    recent = turns.filter((F.col("rank") > 1) | (F.col("role") != "system")).withColumn("last", F.col("start") + history)
    repeated = (
        system.unionByName(recent).filter("last >= stop")
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("stop") / room), F.floor(F.col("last") / room))))
        .join(windows, ["conv", "cell"])
        .filter("opens BETWEEN stop AND last").select(*turns.columns, "window")
    )
    turn_text = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), F.col("escaped"), F.lit(END))
    so_far = Window.partitionBy("conv", "window").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    pieces = (
        fresh.withColumn("new", F.lit(True)).unionByName(repeated.withColumn("new", F.lit(False)))
        .withColumn("escaped", escape(F.col("text"))).withColumn("piece", turn_text)
        .withColumn("stop", F.sum(F.char_length("piece")).over(so_far) - len(END))
    )
    target = F.when(F.col("new") & (F.col("role") == "assistant"),
                    F.struct((F.col("stop") - F.char_length("escaped")).alias("start"), F.col("stop").alias("end")))
    return pieces.groupBy("conv", "window").agg(
        F.array_sort(F.collect_list(F.struct("rank", "piece"))).alias("pieces"),
        F.count(F.when(~F.col("new"), 1)).alias("n_repeated"),
        F.array_sort(F.collect_list(target)).alias("loss_spans"),
    ).select(F.col("conv.id").alias(id_col), "window", F.array_join("pieces.piece", "").alias("text"), "n_repeated", "loss_spans")


def read_turns(text: Column) -> Column:
    """Turns of a formatted window as an array of ``role, text``."""
    part = lambda turn, k: unescape(F.get(F.split(turn, r"<\|text\|>"), F.lit(k)))
    turns = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        part(F.substring(t, F.lit(len(TURN) + 1), F.char_length(t)), 0).alias("role"), part(t, 1).alias("text")))


def read_targets(text: Column, spans: Column) -> Column:
    """Texts under the loss mask of a formatted window, in order."""
    return F.transform(spans, lambda s: unescape(F.substring(text, s["start"] + 1, s["end"] - s["start"])))


def conversation_digest(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the windows of each conversation say, read back from their text.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed per
    turn) cover every turn once; ``loss_chars`` and ``loss_sha256`` the texts
    under the loss mask; ``formatted_chars`` all formatted text.
    """
    every = read_turns(F.col("text"))
    turns = F.slice(every, F.col("n_repeated").cast("int") + 1, F.size(every))
    spoken = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = windows.select(id_col, "window", F.size(turns).alias("n"), F.char_length("text").alias("chars"),
                          spoken.alias("spoken"), F.array_join(read_targets(F.col("text"), F.col("loss_spans")), "").alias("learnt"))
    whole = read.groupBy(id_col).agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "spoken", "learnt"))).alias("w"))
    learnt = F.array_join("w.learnt", "")
    return whole.select(id_col, "n_turns", F.sha2(F.array_join("w.spoken", ""), 256).alias("turns_sha256"),
                        F.char_length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                        "formatted_chars")
