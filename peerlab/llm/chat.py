"""Chat formatting: conversations as training windows of bounded length.

A conversation is cut at turns into windows. Running sums of turn tokens choose the
cuts. Every later window starts with the system turn and with the last turns of the
window before it, up to a limit. Only assistant texts that a window has first are
under its loss mask, so each is learnt once.

A turn is written ``<|role|>text<|end|>``. Inside roles and texts the characters
``\\``, ``<``, ``[`` and ``|`` are written as two-character codes, so no control string
of this or of bracketed templates can appear there, and reading back is exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that control strings need, and their codes. The backslash comes first.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("[", "\\s"), ("|", "\\p"))
END = "<|end|>"
#: Width, in turn numbers, of the blocks in which a conversation is summed.
BLOCK = 4096


def escape(text: Column) -> Column:
    return reduce(lambda c, e: F.replace(c, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda c, e: F.replace(c, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), text)


def written(role: Column, text: Column) -> Column:
    """A turn as windows have it, with its marks."""
    return F.concat(F.lit("<|"), escape(role), F.lit("|>"), escape(text), F.lit(END))


def _running(turns: DataFrame) -> DataFrame:
    """Add ``before`` and ``longs``: tokens, and turns too long to share a window, earlier in the conversation.

    ``system`` has the tokens of the system turn that opens the conversation, or 0.
    """
    blocked = turns.withColumn("_block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))))
    inner = (Window.partitionBy("conv", "_block").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1))
    outer = Window.partitionBy("conv").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.first("first").over(outer.rowsBetween(Window.unboundedPreceding, 0))
    offsets = (blocked.groupBy("conv", "_block")
               .agg(F.sum("tokens").alias("t"), F.sum("long").alias("l"),
                    F.min(F.struct("turn", "role", (-F.col("tokens")).alias("less"))).alias("first"))
               .select(F.col("conv").alias("_conv"), F.col("_block").alias("_own"),
                       F.when(opening["role"] == "system", -opening["less"]).otherwise(0).alias("system"),
                       *(F.coalesce(F.sum(c).over(outer), F.lit(0)).alias(f"_{c}") for c in "tl")))
    return (blocked.join(offsets, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("_block") == F.col("_own")))
            .withColumn("before", F.col("_t") + F.coalesce(F.sum("tokens").over(inner), F.lit(0)))
            .withColumn("longs", F.col("_l") + F.coalesce(F.sum("long").over(inner), F.lit(0)))
            .drop("_block", "_own", "_conv", "_t", "_l"))


ORDER = ("turn", "role", "text")


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 tokens_col: str | None = None) -> DataFrame:
    """Format conversations as windows: ``(<conv_col>, window, formatted, repeated, loss)``.

    ``repeated`` counts the turns at the start that an earlier window has too, and
    ``loss`` lists ``(start, length)`` in characters of ``formatted``. All turns of a window
    fit ``budget``, and the repeated ones without the system turn fit ``history``. A turn that
    exceeds the budget, alone or with the system turn, has a window of its own, without history.
    Turns are never cut.

    ``tokens_col`` has the tokens of each turn as ``written``, for instance counted by
    ``byte_pairs.encode``. Without it, or where it is null, a turn counts as many tokens as it
    has bytes: no byte-level vocabulary needs more, but windows then hold less than they could.

    Turns are ordered by number, role and text, null numbers first; repeated rows are
    turns of their own. Null roles and texts are empty. A system turn is kept in every
    window if it opens the conversation. Other columns of the input are not read.
    """
    half = max(1, (budget - history) // 2)
    given = F.col(tokens_col).cast("long") if tokens_col else F.lit(None).cast("long")
    rows = (turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
                         given.alias("tokens"))
            .withColumn("tokens", F.greatest(F.lit(1), F.coalesce("tokens", F.octet_length(written(F.col("role"), F.col("text"))))))
            .withColumn("long", (F.col("tokens") > half).cast("int")))
    # Turns that begin in the same cell share a window; none but the last reaches beyond it, by ``half`` at most.
    cell = F.greatest(F.lit(1), F.lit(budget - history - half) - F.col("system"))
    placed = (_running(rows).withColumn("span", F.struct(F.floor(F.col("before") / cell).alias("cell"),
                                                         (2 * F.col("longs") + F.col("long")).alias("run")))
              .withColumn("opens", (F.col("before") == 0) & (F.col("role") == "system")))
    numbered = Window.partitionBy("conv").orderBy("span")
    spans = (placed.groupBy("conv", "span").agg(F.max(F.col("before") + F.col("tokens")).alias("end"), F.max("system").alias("system"))
             .withColumn("window", F.row_number().over(numbered) - 1)
             .withColumn("room", F.lit(budget) - F.col("system") - (F.lead("end").over(numbered) - F.col("end")))
             .select(F.col("conv").alias("_conv"), F.col("span").alias("_span"), "end", "window", "room"))
    same = F.col("conv").eqNullSafe(F.col("_conv"))
    own = placed.join(spans, same & (F.col("span") == F.col("_span"))).drop("_conv", "_span")
    again = ~F.col("opens") & (F.col("end") - F.col("before") <= F.when(F.col("room") < history, F.col("room")).otherwise(history))
    again = again & F.col("room").isNotNull()  # the last window has no next one
    shown = own.withColumn("shown", F.explode(F.when(again, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    system = own.where("opens").select("conv", "turn", "role", "text", "before", "opens")
    repeated_system = (system.join(spans.where("window > 0").select("_conv", "window"), same).drop("_conv")
                       .withColumn("shown", F.lit(1)))
    fields = ["conv", "window", "shown", "before", *ORDER]
    everything = (shown.withColumn("window", F.col("window") + F.col("shown")).select(*fields)
                  .unionByName(repeated_system.select(*fields)))
    mark = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>"))
    parts = (everything.withColumn("head", F.length(mark)).withColumn("body", escape(F.col("text")))
             .withColumn("part", F.struct((-F.col("shown")).alias("order"), "before", *ORDER[:2], "head",
                                          F.length("body").alias("size"), F.concat(mark, "body", F.lit(END)).alias("text"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def masked(state: Column, part: Column) -> Column:
        learnt = (part["order"] == 0) & (part["role"] == "assistant") & (part["size"] > 0)
        span = F.struct((state["at"] + part["head"]).alias("start"), part["size"].alias("length"))
        return F.struct((state["at"] + F.length(part["text"])).alias("at"),
                        F.when(learnt, F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    return (parts.groupBy("conv", "window").agg(F.array_sort(F.collect_list("part")).alias("parts"))
            .select(F.col("conv").alias(conv_col), "window",
                    F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"),
                    F.size(F.filter("parts", lambda p: p["order"] < 0)).alias("repeated"),
                    F.aggregate("parts", start, masked, lambda s: s["loss"]).alias("loss")))


def new_turns(formatted: Column, repeated: Column) -> Column:
    """Read the turns that a window has first back from its text: an array of ``(role, text)``."""
    turns = F.split(formatted, r"<\|end\|>", -1)
    own = F.slice(turns, repeated + 1, F.size(turns) - repeated - 1)
    return F.transform(own, lambda t: F.struct(
        unescape(F.substring(F.substring_index(t, "|>", 1), F.lit(3), F.length(t))).alias("role"),
        unescape(F.substring(t, F.instr(t, "|>") + 2, F.length(t))).alias("text")))


def loss_texts(formatted: Column, loss: Column) -> Column:
    """Texts under the loss mask of a window, unescaped."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its windows hold, read back from their text.

    ``(<conv_col>, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``: the
    digest of role, line break, text, line break of every turn, and the characters and
    digest of all text under the loss mask.
    """
    turns = new_turns(F.col("formatted"), F.col("repeated"))
    read = windows.select(
        conv_col, "window", F.length("formatted").alias("chars"), F.size(turns).alias("n"),
        F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(loss_texts(F.col("formatted"), F.col("loss")), "").alias("loss"))
    whole = read.groupBy(conv_col).agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("w"))
    turns, loss = (F.array_join(F.transform("w", lambda w: w[c]), "") for c in ("turns", "loss"))
    return whole.select(conv_col, "n_turns", F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"),
                        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
