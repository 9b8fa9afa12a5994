import re
import time

import numpy as np
from pyspark.sql import functions as F

from fxspark.llm import jaccard_join
from fxspark.llm.jaccard_join import TokenGroupMatrix, similar_groups
from tests.llm.helpers import SCHEMA, documents, edited, prose


def shingled(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets, least = {i: shingled(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, own in sets.items():
            for b, other in sets.items():
                if own and other and 100 * len(own & other) >= 80 * len(own | other) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i]) for i in sets}


def test_matches_all_pairs(spark):
    passage = prose(50, 60)
    texts = []
    for k in range(12):
        base = prose(k, 30 + 25 * k)
        texts += [" ".join(edited(base, every, k * 9 + every)) for every in (10**9, 400, 60, 45, 30, 25)]
        texts.append(" ".join(passage + base))  # a passage that unlike documents share
    texts += [None, "", " \t", "one", "ONE", "one two", "One two", "one two three four five", texts[0].upper(), " ".join(prose(99, 60_000)), " ".join(prose(99, 60_000) + ["more"])]
    ids = [(k * 37) % 1000 for k in range(len(texts))]
    found = similar_groups(documents(spark, texts, ids).withColumn("component_id", F.lit("old")))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected(list(zip(ids, texts, strict=True)))


def test_chain_is_one_component(spark):
    words = prose(7, 200)
    texts = [" ".join(words[k * 12 : k * 12 + 120]) for k in range(7)]  # only neighbours are similar
    found = similar_groups(documents(spark, texts, [9, 4, 8, 2, 7, 5, 6]))
    assert {r.component_id for r in found.collect()} == {2}


def test_many_near_copies_are_compared_in_blocks(spark, monkeypatch):
    class Bounded(TokenGroupMatrix):
        def add(self, own):
            assert len(self.parent) < 140
            super().add(own)

    monkeypatch.setattr(jaccard_join, "TokenGroupMatrix", Bounded)
    monkeypatch.setattr(jaccard_join, "COMPARED", 40, raising=False)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 4, raising=False)
    base = prose(3, 120)
    texts = [" ".join(base), *(" ".join(edited(base, (25, 40, 60, 90)[k % 4], k)) for k in range(240))]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts)).collect()}
    assert found == expected(list(enumerate(texts)))


def test_many_near_copies_that_mostly_stay_apart_take_little_time():
    draw, matrix = np.random.default_rng(5), TokenGroupMatrix(80)
    base = np.arange(400, dtype=np.uint64)
    sets = [np.unique(np.where(draw.random(400) < draw.choice([0.02, 0.09, 0.15, 0.2]), draw.integers(400, 10**6, 400), base).astype(np.uint64)) for _ in range(1500)]
    start = time.process_time()
    for own in sets:
        matrix.add(own)
    groups = matrix.groups()
    assert time.process_time() - start < 20
    some = [set(s.tolist()) for s in sets[:150]]
    for a, own in enumerate(some):
        for b, other in enumerate(some[:a]):
            assert 100 * len(own & other) < 80 * len(own | other) or groups[a] == groups[b]
    assert 100 < len(set(groups)) < len(sets)


def test_rows_without_and_with_shared_ids(spark):
    text = " ".join(prose(1, 20))
    rows = similar_groups(documents(spark, [text, text, text, "other words"], [None, 5, 6, 6])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id) == [(5, 5), (6, 5), (6, 5)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []
