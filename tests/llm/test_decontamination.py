import re

from pyspark.sql import functions as F

from fxspark.llm.decontamination import find_benchmark, is_contaminated, remove_spans
from tests.llm.helpers import SCHEMA, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(text, items):
    words, hit, ids = low(text), set(), set()
    for item, item_text in items:
        own = low(item_text)
        n = min(13, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                ids.add(str(item))
    return len(words), len(hit), sorted(ids)


def test_matches_a_direct_search(spark):
    passages = [prose(k, n) for k, n in enumerate((40, 13, 12, 1, 60, 13))]
    items = [(k, " ".join(p)) for k, p in enumerate(passages)] + [(7, None), (8, "?!"), (9, " ".join(passages[0])), (10, "Éa ß9")]
    texts = [
        " ".join(prose(90, 50) + passages[0][5:30] + prose(91, 50) + passages[0][:20]).upper(),
        "-".join(passages[1]) + "." + " ".join(passages[4][30:55]),
        " ".join(passages[2][:11]),
        " ".join(passages[2]),
        "the end: Éa  ß9!",
        "éa ß9",
        None,
        "",
        "...",
        " ".join(prose(5, 90_000) + passages[4]),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts).withColumn("spans", F.lit(1))
    want = {k: expected(t, items) for k, t in enumerate(texts)}
    for part_bytes in (1 << 20, 200):  # in one pass and in several
        found = find_benchmark(docs, benchmark, part_bytes=part_bytes)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == want


def test_spans_are_cut_and_little_overlap_is_no_contamination(spark):
    passage = prose(1, 13)
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    found = find_benchmark(documents(spark, [f"é before, {' '.join(passage)}! after", " ".join(prose(2, 300) + passage)]), benchmark)
    rows = remove_spans(found.withColumn("bad", is_contaminated())).orderBy("doc_id").collect()
    assert rows[0].text == "é before, ! after"
    assert [r.bad for r in rows] == [True, False]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_benchmark(documents(spark, ["a b"]), nothing).collect()] == [(2, 0)]
    assert find_benchmark(spark.createDataFrame([], SCHEMA), nothing).collect() == []
