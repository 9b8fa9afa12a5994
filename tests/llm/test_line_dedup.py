import random
from collections import defaultdict

from pyspark.sql import functions as F

from fxspark.llm.line_dedup import dedup_lines
from tests.llm.helpers import SCHEMA, documents

BLANK = " \t\n\x0b\x0c\r"


def expected(rows):
    key = lambda line: line.strip(BLANK).encode().lower().decode()
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_a_direct_count(spark):
    draw = random.Random(3)
    shared = [f"This line number {k} is held by several documents" for k in range(12)] + ["short", "", "É" * 19, "É" * 20]
    texts = ["\n".join(f"{draw.choice(['', '  '])}{draw.choice([str.upper, str])(draw.choice(shared))}\t" if draw.random() < 0.7 else f"own line {draw.random()} of a document" for _ in range(draw.randrange(9))) for _ in range(60)]
    texts += [None, "", "\n\n", texts[0], "x" * 300_000 + "\n" + shared[0]]
    texts = [t and t.replace("É".upper() * 19 + "\t", "é") for t in texts]
    found = dedup_lines(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in found} == expected(list(enumerate(texts)))


def test_a_saturated_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr("fxspark.llm.line_dedup.PART_BITS", 64)
    monkeypatch.setattr("fxspark.llm.line_dedup.MAX_BITS", 128)
    texts = [f"a line that all documents have in common\nonly document {k} has this long line" for k in range(50)]
    found = dedup_lines(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == expected(list(enumerate(texts)))


def test_missing_ids_repeated_ids_and_clashing_columns(spark):
    line = "a line of more than twenty characters"
    docs = documents(spark, [line] * 5, [None, None, 1, 1, 2]).withColumn("n_lines", F.lit("old"))
    rows = dedup_lines(docs).collect()
    assert [r.text for r in rows] == [line] * 5  # two documents only
    docs = documents(spark, [line] * 5, [None, 3, 1, 1, 2])
    assert {(r.doc_id, r.text) for r in dedup_lines(docs).collect()} == {(None, line), (3, line), (1, ""), (2, "")}


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).collect() == []
