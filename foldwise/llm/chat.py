"""Conversations written as training windows of limited length, with a loss mask.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each window holds the system turn, some of the turns before its span as
context, and the span itself; only assistant texts of the span are learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: What a text could be mistaken for a marker by: those above, and the ones that common chat templates use.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"
CHARS_OF_TOKEN = 4
MARKER_TOKENS = 4


def escape(text: Column) -> Column:
    """Put a backslash into every control string, so that none is left; those with backslashes get one more."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def training_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as windows of about `budget` tokens at most.

    Returns conv_id, window (counted by its first turn), formatted, repeated
    (how many turns at the beginning are there for context only) and loss, the
    (start, length) of each learned text in code points.  Every turn is in the
    span of exactly one window.  A token is taken as CHARS_OF_TOKEN characters.

    Turns are ordered by turn, then role and text; repeated rows are turns of
    their own.  Null roles and texts are empty.  A first turn with role system
    is repeated in every window of its conversation.  A turn longer than half
    the budget that history leaves has a window of its own, which may exceed
    the budget, as may a system turn; no text is ever cut.
    """
    clean = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = clean.withColumn("body", escape(F.col("text"))).withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
    written = written.withColumn("tokens", (F.ceil(F.length("text") / CHARS_OF_TOKEN) + MARKER_TOKENS).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    span = (budget - history) // 2
    long = F.when(F.col("tokens") > span, 1).otherwise(0)
    placed = (
        written.withColumn("place", F.row_number().over(order))
        .withColumn("end", F.sum("tokens").over(so_far))
        .withColumn("longs", 2 * F.sum(long).over(so_far) - long)
        .withColumn("start", F.col("end") - F.col("tokens"))
        .withColumn("whole", F.concat("head", "body", F.lit(END)))
        .withColumn("system", F.first(F.when(F.col("role") == "system", F.col("whole"))).over(so_far))
    )
    before = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    context = F.collect_list(F.when(~is_system, F.col("whole"))).over(before)
    of_span = ["conv_id", "longs", F.floor(F.col("end") / span).alias("part")]
    turn = F.struct("place", "role", "head", "body", "whole")
    spans = (
        placed.withColumn("context", context)
        .groupBy(*of_span)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.min(F.struct("place", "context", "system")).alias("first"))
    )
    lead = F.when((F.col("first.place") > 1) & F.col("first.system").isNotNull(), F.concat(F.array("first.system"), F.col("first.context"))).otherwise(F.col("first.context"))
    laid = spans.withColumn("lead", lead).withColumn("lead_text", F.array_join("lead", ""))
    start = F.struct(F.length("lead_text").alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    walked = F.aggregate("turns", start, _next_turn)
    return laid.select(
        "conv_id",
        F.col("first.place").alias("window"),
        F.concat("lead_text", F.array_join(F.col("turns.whole"), "")).alias("formatted"),
        F.size("lead").alias("repeated"),
        walked["loss"].alias("loss"),
    )


def _next_turn(state: Column, turn: Column) -> Column:
    """Step over a turn, noting where its text stands if it is to be learned."""
    text = F.struct((state["at"] + F.length(turn["head"])).alias("start"), F.length(turn["body"]).alias("length"))
    return F.struct(
        (state["at"] + F.length(turn["whole"])).alias("at"),
        F.when(turn["role"] == "assistant", F.concat(state["loss"], F.array(text))).otherwise(state["loss"]).alias("loss"),
    )


def read_turns(formatted: Column, repeated: Column) -> Column:
    """The (role, text) of a window's own turns, read back from its formatted text."""
    pieces = F.split(formatted, r"<\|end\|>\n")
    own = F.slice(pieces, repeated + 1, F.size(pieces) - 1 - repeated)

    def parsed(piece: Column) -> Column:
        halves = F.split(piece, r"<\|text\|>", 2)
        return F.struct(unescape(F.substring(halves[0], F.lit(len(TURN) + 1), F.length(halves[0]))).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(own, parsed)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under a window's loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
