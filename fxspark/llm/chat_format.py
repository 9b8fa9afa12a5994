"""Turn conversations into training examples, one for each reply, with all turns before it as context.

A turn is written as ``<turn>role``, a line end, its text and ``</turn>``. Inside roles and texts a backslash is doubled and ``<`` becomes
``\\l``, so no text can open or close a turn, and reading a turn back gives the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.array_join(F.transform(F.split(text, r"\\\\"), lambda part: F.replace(part, F.lit("\\l"), F.lit("<"))), "\\")


def reply_examples(turns: DataFrame, *, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", reply: str = "assistant") -> DataFrame:
    """One row for every turn whose role is ``reply``: the conversation up to it, of which only the reply is to be learned.

    Returns ``id``, ``example`` (from 0), ``n_examples``, ``formatted``, and ``loss_start`` and ``loss_length``, the place of the reply's
    text in ``formatted`` in code points. A conversation that doesn't end in a reply has one more example with all its turns and a
    loss length of 0. Turns are taken in order of ``turn``, then role and text; a null role or text is empty. The whole of a
    conversation meets in one row, as its last example holds it.
    """
    blank = lambda c: F.coalesce(c, F.lit(""))
    said = F.struct(F.col(turn).alias("turn"), blank(F.col(role)).alias("role"), blank(F.col(text)).alias("text"))
    whole = turns.groupBy(F.col(id).alias(id)).agg(F.sort_array(F.collect_list(said)).alias("__turns"))
    head = lambda t: F.concat(F.lit(OPEN), F.replace(escaped(t.role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    whole = whole.withColumns(
        {
            "__parts": F.transform("__turns", lambda t: F.concat(head(t), escaped(t.text), F.lit(CLOSE))),
            "__ends": F.filter(F.transform("__turns", lambda t, k: F.when((t.role == reply) | (k == F.size("__turns") - 1), k)), lambda k: k.isNotNull()),
        }
    )
    rows = whole.select("*", F.size("__ends").alias("n_examples"), F.posexplode("__ends").alias("example", "__end"))
    last = F.element_at("__turns", F.col("__end") + 1)
    before = F.array_join(F.slice("__parts", F.lit(1), F.col("__end")), "")
    rows = rows.withColumns({"__last": last, "__before": before})
    return rows.select(
        id,
        "example",
        "n_examples",
        F.concat("__before", F.element_at("__parts", F.col("__end") + 1)).alias("formatted"),
        (F.length("__before") + F.length(head(F.col("__last")))).alias("loss_start"),
        F.when(F.col("__last.role") == reply, F.length(escaped(F.col("__last.text")))).otherwise(0).alias("loss_length"),
    )


def parsed_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation."""
    def turn(part: Column) -> Column:
        cut = F.instr(part, "\n")
        role = F.array_join(F.transform(F.split(F.substr(part, F.lit(len(OPEN) + 1), cut - len(OPEN) - 1), r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\l"), F.lit("<"))), "\\")
        return F.struct(role.alias("role"), unescaped(F.substr(part, cut + 1)).alias("text"))

    parts = F.split(formatted, CLOSE)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def formatting_digest(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold when they are read back: its turns and the text to be learned."""
    loss = unescaped(F.expr("substring(formatted, loss_start + 1, loss_length)"))
    read = reply_examples(turns).select(
        "conv_id",
        F.when(F.col("example") == F.col("n_examples") - 1, F.col("formatted")).alias("last"),
        F.length("formatted").cast("long").alias("chars"),
        F.struct("example", loss.alias("text")).alias("loss"),
    )
    whole = read.groupBy("conv_id").agg(F.max("last").alias("last"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("loss")).alias("loss"))
    whole = whole.select("conv_id", "formatted_chars", parsed_turns(F.col("last")).alias("turns"), F.array_join("loss.text", "").alias("loss"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
