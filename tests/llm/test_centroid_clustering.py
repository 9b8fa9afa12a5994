import random
from hashlib import sha256

import numpy as np

from fxspark.llm import centroid_clustering
from fxspark.llm.centroid_clustering import cluster_vectors, embedding_clusters

SCHEMA = "id long, weights array<double>"


def expected(rows, clusters=8, rounds=10):
    """Every vector compared with every centroid, in Python's whole numbers."""
    rows = [(i, [int(x) for x in v]) for i, v in rows]
    centres = [v for _, v in sorted(rows, key=lambda r: sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]]
    for last in [False] * rounds + [True]:
        near = [min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), k) for k, c in enumerate(centres)) for _, v in rows]
        if last:
            return {i: (k, d) for (i, _), (d, k) in zip(rows, near, strict=True)}, centres
        for k in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(rows, near, strict=True) if c == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]


def compare(spark, rows, **options):
    found, centres = cluster_vectors(spark.createDataFrame(rows, SCHEMA), **options)
    want, want_centres = expected(rows, **options)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == want
    assert centres.tolist() == want_centres


def test_matches_all_distances(spark, monkeypatch):
    monkeypatch.setattr(centroid_clustering, "BLOCK", 50)
    draw = random.Random(5)
    middles = [[draw.randrange(-900, 900) for _ in range(20)] for _ in range(5)]
    rows = [(k * 7, [float(x + draw.randrange(-300, 300)) for x in draw.choice(middles)]) for k in range(400)]
    compare(spark, rows)


def test_ties_copies_and_large_numbers(spark):
    draw = random.Random(6)
    rows = [(k, [float(draw.randrange(-1, 2)) for _ in range(3)]) for k in range(120)]  # many equal vectors and distances
    compare(spark, rows)
    compare(spark, [(k, [x * 2.0**27 for x in v]) for k, v in rows], rounds=3)
    compare(spark, [(k, [4.0, -4.0]) for k in range(20)])


def test_few_vectors(spark):
    compare(spark, [(5, [1.0, 2.0]), (6, [3.0, -5.0])])
    found, centres = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == len(centres) == 0


def test_only_whole_vectors_take_part(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(k, rng.normal(size=64).tolist()) for k in range(30)]
    odd = [(100, None), (101, []), (102, [1.0] * 63), (103, [float("nan")] * 64), (104, [None] * 64), (105, [float("inf")] + [0.0] * 63)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    want, centres = expected([(i, [np.floor(1024 * x) for x in v]) for i, v in rows])
    found = embedding_clusters(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == want
    assert {r.inertia for r in found} == {sum(d for _, d in want.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for k, d in want.values() if k == r.cluster)
        assert r.centroid_sha256 == sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
