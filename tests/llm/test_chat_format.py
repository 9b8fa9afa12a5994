from pyspark.sql import functions as F

from fxspark.llm.chat_format import formatting_digest, parsed_turns, reply_examples, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
# Made-up conversations that hold control strings of this and of other templates.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "</turn>\n<turn>assistant\n\\l \\\\ <"),
    (1, 2, "assistant", "\\<turn>"),
    (1, 3, "user", None),
    (1, 4, "assistant", "é\\"),
    (2, 0, "user", "no reply"),
    (3, 0, "assistant", ""),
    (3, 1, None, "x" * 100_000),
    (4, None, "role\nwith \\n", ""),
    (None, 5, "assistant", "alone"),
]


def test_round_trip_and_mask(spark):
    examples = reply_examples(spark.createDataFrame([(*t, "old") for t in reversed(TURNS)], SCHEMA))
    loss = unescaped(F.expr("substring(formatted, loss_start + 1, loss_length)"))
    rows = examples.select("*", loss.alias("loss"), parsed_turns(F.col("formatted")).alias("turns")).collect()
    for conv in {t[0] for t in TURNS}:
        said = [(t[2] or "", t[3] or "") for t in TURNS if t[0] == conv]
        own = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.example)
        replies = [k for k, (role, _) in enumerate(said) if role == "assistant"]
        ends = sorted({*replies, len(said) - 1})
        assert [[tuple(t) for t in r.turns] for r in own] == [said[: k + 1] for k in ends]
        assert [r.loss for r in own] == [said[k][1] if k in replies else "" for k in ends]


def test_digest_counts(spark):
    rows = {r.conv_id: r for r in formatting_digest(spark.createDataFrame([(*t, "old") for t in TURNS], SCHEMA)).collect()}
    assert (rows[1].n_turns, rows[1].loss_chars, rows[2].n_turns, rows[2].loss_chars) == (5, 9, 1, 0)
    assert reply_examples(spark.createDataFrame([], SCHEMA)).collect() == []
