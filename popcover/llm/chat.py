"""Chats formatted into training windows of a token budget.

Running sums of the turns' tokens cut each conversation into spans of whole
turns.  A window holds the system turn, a few turns of history repeated from
the window before, and its own span; together they stay within the budget.
Only an assistant turn's text in its own span is under the loss mask, so a
repeated turn is never a target twice.

A turn reads ``<|im_start|>role``, a line break, the text and ``<|im_end|>``
with a line break.  Inside roles and texts every ``<|`` becomes ``<||``, so
that no text can imitate a control string, and reading undoes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
MAX_TOKENS, HISTORY_TURNS = 512, 2
#: Characters per token in the default estimate of a turn's length.
TOKEN_CHARS = 4


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    """A role in one line: its line breaks become ``<|n``, which no escaped text holds."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n"), F.lit("\n")))


def _window_starts(max_tokens: int, history: int) -> Column:
    """``(first turn, history turns)`` of each window, from ``_turns``.

    Folds over the turns; ``sent`` is the running sum of tokens before the
    first turn, repeated or not, of the window that is being filled.
    """
    room = F.lit(max_tokens) - F.coalesce(F.col("_system.tokens"), F.lit(0))
    start = "struct<starts:array<struct<first:int,history:int>>,sent:bigint,at:int>"

    def before(turn: Column, back: int) -> Column:
        """Tokens before the turn ``back`` places earlier."""
        return F.get("_turns", turn["place"] - back)["sum"] - F.get("_turns", turn["place"] - back)["tokens"]

    def add(state: Column, turn: Column) -> Column:
        repeated = F.lit(0)
        for back in range(1, history + 1):
            repeated = F.when((turn["place"] >= back) & (turn["sum"] - before(turn, back) <= room), F.lit(back)).otherwise(repeated)
        full = (state["at"] == 0) | (turn["sum"] - state["sent"] > room)
        opened = F.struct(F.concat(state["starts"], F.array(F.struct(turn["place"].alias("first"), repeated.alias("history")))).alias("starts"),
                          (F.get("_turns", turn["place"] - repeated)["sum"] - F.get("_turns", turn["place"] - repeated)["tokens"]).alias("sent"),
                          (state["at"] + 1).alias("at"))
        return F.when(full, opened).otherwise(F.struct(state["starts"].alias("starts"), state["sent"].alias("sent"), (state["at"] + 1).alias("at"))).cast(start)

    empty = F.struct(F.array().cast("array<struct<first:int,history:int>>").alias("starts"), F.lit(0).cast("long").alias("sent"),
                     F.lit(0).alias("at")).cast(start)
    return F.aggregate("_turns", empty, add, lambda s: s["starts"])


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", max_tokens: int = MAX_TOKENS, history: int = HISTORY_TURNS) -> DataFrame:
    """``(conv_col, windows)``: each conversation's training windows, in order.

    A window is ``(text, repeated, loss)``: the formatted text, how many of
    its leading turns were in an earlier window, and the ``(start, end)``
    places (in code points) of the text under the loss mask.  Turns go by
    ``turn_col``, nulls first, ties by role and text; repeated rows stay.  A
    null role or text counts as an empty one, a null conversation id as one
    conversation.  The system turn is the first turn, if its role is
    ``system``.  A turn is never cut: one that exceeds the budget alone has a
    window without history.  Other columns are not read.
    """
    rows = turns.select(F.col(conv_col).alias("_conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    order = Window.partitionBy("_conv").orderBy("turn", "role", "text")
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    rows = (rows.withColumn("number", F.row_number().over(order))
            .withColumn("head", F.length(head)).withColumn("body", F.length(escape(F.col("text"))))
            .withColumn("line", F.concat(head, escape(F.col("text")), F.lit(END)))
            .withColumn("length", F.length("line").cast("long"))
            .withColumn("tokens", F.ceil(F.col("length") / TOKEN_CHARS))
            .withColumn("system", (F.col("number") == 1) & (F.col("role") == "system"))
            .withColumn("target", F.col("role") == "assistant"))
    sums = order.rowsBetween(Window.unboundedPreceding, 0)
    own = F.when(~F.col("system"), F.lit(1)).otherwise(0)
    rows = (rows.withColumn("place", (F.sum(own).over(sums) - 1).cast("int"))
            .withColumn("sum", F.sum(own * F.col("tokens")).over(sums))
            .withColumn("end", F.sum(own * F.col("length")).over(sums)))
    turn = F.struct("place", "line", "length", "head", "body", "tokens", "sum", "end", "target")
    convs = (rows.groupBy("_conv").agg(F.max(F.when(F.col("system"), turn)).alias("_system"),
                                       F.array_sort(F.collect_list(F.when(~F.col("system"), turn))).alias("_turns"))
             .withColumn("_starts", F.when(F.size("_turns") > 0, _window_starts(max_tokens, history))
                         .otherwise(F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("history"))))))
    system, system_length = F.coalesce("_system.line", F.lit("")), F.coalesce("_system.length", F.lit(0))

    def window(start: Column, i: Column) -> Column:
        first = start["first"] - start["history"]
        stop = F.coalesce(F.get("_starts", i + 1)["first"], F.size("_turns"))
        shown = F.slice("_turns", first + 1, stop - first)
        begin = F.get(shown, F.lit(0))["end"] - F.get(shown, F.lit(0))["length"] - system_length
        new = F.slice("_turns", start["first"] + 1, stop - start["first"])
        loss = F.transform(F.filter(new, lambda t: t["target"]), lambda t: F.struct(
            (t["end"] - t["length"] + t["head"] - begin).alias("start"), (t["end"] - t["length"] + t["head"] + t["body"] - begin).alias("end")))
        again = start["history"] + F.when((i > 0) & F.col("_system").isNotNull(), 1).otherwise(0)
        return F.struct(F.concat(system, F.array_join(F.transform(shown, lambda t: t["line"]), "")).alias("text"),
                        again.alias("repeated"), loss.alias("loss"))

    return convs.select(F.col("_conv").alias(conv_col), F.transform("_starts", window).alias("windows"))


def read_turns(window: Column) -> Column:
    """The turns of a window that no earlier one holds, as ``(role, text)``.

    The system turn leads every window, before the history, so the repeated
    turns are always the leading ones.
    """
    lines = F.split(window["text"], r"<\|im_end\|>\n")
    lines = F.slice(lines, window["repeated"] + 1, F.greatest(F.size(lines) - 1 - window["repeated"], F.lit(0)))
    return F.transform(lines, lambda line: F.struct(
        _unescape_role(F.substring_index(F.substr(line, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(line, F.instr(line, "\n") + 1)).alias("text")))


def read_loss(window: Column) -> Column:
    """The texts under a window's loss mask, unescaped."""
    return F.transform(window["loss"], lambda s: unescape(F.substr(window["text"], (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
