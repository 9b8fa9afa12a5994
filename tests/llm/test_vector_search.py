import numpy as np

from fxspark.llm.vector_search import integer_weights, top_inner_products


def search(spark, rows, queries, k=5):
    vectors = integer_weights(spark.createDataFrame(rows, "v long, e array<float>, extra string"), 256, id="v", vector="e")
    return [tuple(r) for r in top_inner_products(vectors.where(f"id % {queries} = 0"), vectors, k).orderBy("query_id", "rank").collect()]


def expected(rows, queries, k=5):
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in whole if i % queries == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    return out


def test_matches_all_products(spark, monkeypatch):
    draw = np.random.default_rng(2)
    rows = [(k, (draw.normal(size=12) * draw.random(12) ** 4).tolist(), "x") for k in range(700)]
    rows += [(700 + k, rows[3][1], "copy") for k in range(9)] + [(800, None, ""), (801, [None] * 12, ""), (802, [float("nan")] * 12, ""), (803, [float("inf")] * 12, ""), (820, [0.0] * 12, "")]
    want = expected(rows, 20)
    assert search(spark, rows, 20) == want
    monkeypatch.setattr("fxspark.llm.vector_search.QUERY_BYTES", 1000)  # several passes
    assert search(spark, rows, 20) == want


def test_few_vectors_and_none(spark):
    assert search(spark, [(0, [1.0, -0.001], ""), (1, [0.5, 1.0], "")], 1) == [(0, 1, 1, 128 * 256 - 256), (1, 1, 0, 128 * 256 - 256)]
    assert search(spark, [(0, [1.0], "")], 1) == []
    assert search(spark, [], 1) == []


def test_scores_of_zero_and_less_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("fxspark.llm.vector_search.BLOCK", 50)
    draw = np.random.default_rng(4)
    rows = [(k, (-draw.random(12)).tolist(), "") for k in range(1, 600)]
    rows += [(0, [0.0] * 12, "zero"), (600, [1.0] * 12, "no product above zero"), (700, [1.0] + [-0.5] * 11, "")]
    assert search(spark, rows, 100) == expected(rows, 100)
