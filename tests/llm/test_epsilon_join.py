import math
import random

from pyspark.sql import functions as F

from fxspark.llm import epsilon_join
from fxspark.llm.epsilon_join import link_vectors

SCHEMA = "vec_id long, embedding array<double>"


def expected(rows, cosine=0.95):
    """Every pair compared."""
    usable = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    size = {i: math.hypot(*v) for i, v in usable.items()}
    links = {i: [j for j, w in usable.items() if i != j and sum(x * y for x, y in zip(v, w)) / size[i] / size[j] >= cosine] for i, v in usable.items()}
    least = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            for j in near:
                if least[j] < least[i]:
                    least[i], changed = least[j], True
    return {i: (len(links.get(i, [])), least[i]) for i, _ in rows}


def measured(found):
    return {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(epsilon_join, "BLOCK", 40)
    monkeypatch.setattr(epsilon_join, "LEAF", 7)
    draw = random.Random(3)
    middles = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(25)]
    vectors = [[x + draw.gauss(0, noise) for x in m] for m in middles for noise in (0.0, 0.0, 0.05, 0.1, 0.2, 0.2, 0.2, 0.3, 0.3, 0.4, 0.4, 0.6)]
    vectors += [[3 * x for x in vectors[0]], [-x for x in vectors[0]], vectors[5][:9]]
    vectors += [None, [], [0.0] * 12, [float("nan")] * 12, [1.0, None] * 6, [float("inf")] + [1.0] * 11]
    ids = draw.sample(range(1000), len(vectors))
    rows = list(zip(ids, vectors, strict=True))
    found = link_vectors(spark.createDataFrame(rows, SCHEMA).withColumn("component_id", F.lit("old")).withColumn("copies", F.lit(1)))
    want = expected(rows)
    assert measured(found) == want
    assert found.columns == ["vec_id", "embedding", "copies", "n_links", "component_id"]
    assert len(set(want.values())) > 20


def test_many_equal_vectors_and_extreme_lengths(spark):
    rows = [(k, [1e200, 1e200] if k % 3 else [1e-200, -0.0]) for k in range(300)]
    assert measured(link_vectors(spark.createDataFrame(rows, SCHEMA))) == {k: (199, 1) if k % 3 else (99, 0) for k in range(300)}


def test_chain_is_one_component(spark):
    rows = [(k, [math.cos(k / 5), math.sin(k / 5)]) for k in range(12)]
    assert measured(link_vectors(spark.createDataFrame(rows, SCHEMA))) == {k: ((k > 0) + (k < 11), 0) for k in range(12)}


def test_nothing_to_link(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert measured(link_vectors(spark.createDataFrame([(4, None), (5, [0.0])], SCHEMA))) == {4: (0, 4), 5: (0, 5)}
