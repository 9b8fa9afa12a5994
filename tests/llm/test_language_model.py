import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxspark.llm.gru import FactoredModel
from fxspark.llm.language_model import score_documents
from tests.llm.helpers import SCHEMA, documents


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})), "\n"]


def two_languages(k):
    draw = random.Random(k)
    return " ".join(draw.choice("ab" if k % 2 else "cd") + draw.choice("xyz") + draw.choice("uvw") for _ in range(draw.randrange(5, 120)))


@pytest.mark.parametrize("broadcast", [8_000_000, 5])
def test_counts_and_better_than_words_alone(spark, monkeypatch, broadcast):
    monkeypatch.setattr("fxspark.llm.language_model.BROADCAST_WORDS", broadcast)
    monkeypatch.setattr("fxspark.llm.language_model.COUNTED_BYTES", 1000)
    texts = [two_languages(k) for k in range(300)] + [None, "", "New Words", "Ü ü", two_languages(1).upper(), " ".join(two_languages(k) for k in range(400))]
    counts = Counter(t for k, x in enumerate(texts) if k % 3 for t in tokens(x))
    total, distinct = sum(counts.values()), len(counts)
    docs = documents(spark, texts).withColumns({"score": F.lit("old"), "known_log": F.lit("kept")})
    better = []
    for r in score_documents(docs, F.col("doc_id") % 3 != 0).collect():
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
        better.append(r.score > r.base_score)
    assert sum(better) > 0.9 * len(better)


def test_gradient_and_state_carried_across_windows():
    draw = np.random.default_rng(1)
    model = FactoredModel(np.array([[3.0, 2.0], [5.0, 1.0]]))
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    before, wanted = draw.integers(0, 5, (6, 3)), draw.integers(0, 4, (6, 3))
    used = draw.random((6, 3)) < 0.8

    def loss():
        states = np.concatenate([s[-1] for s in model._forward(before, np.zeros((3, 16)))])
        return -model._log_probabilities(states, wanted.ravel())[used.ravel()].mean()

    slopes = model._slopes(wanted, before, used, model._forward(before, np.zeros((3, 16))))
    for name, w in model.weights.items():
        at = tuple(draw.integers(0, n) for n in w.shape)
        if name == "input":
            at = (int(before[2, 1]), at[1])
        value, step = w[at], 1e-5
        w[at] = value + step
        high = loss()
        w[at] = value - step
        low = loss()
        w[at] = value
        assert slopes[name][at] == pytest.approx((high - low) / (2 * step), abs=1e-4)
    long, short = draw.integers(0, 4, 100), draw.integers(0, 4, 7)
    alone = [model.score(x, np.array([len(x)]))[0] for x in (long, short)]
    assert model.score(np.r_[long, short], np.array([100, 107])) == pytest.approx(alone, abs=1e-3)


def test_order_of_words_with_the_same_first_letters(spark):
    texts = [" ".join(["they", "thank", "those", "three"][(k + j) % 4] for j in range(400)) for k in range(400)]
    swapped = " ".join(["they", "those", "thank", "three"][j % 4] for j in range(400))
    scores = {r.text: r.score for r in score_documents(documents(spark, [*texts, swapped]), F.col("doc_id") < 400).collect()}
    assert scores[texts[0]] > scores[swapped] + 5


def test_empty_tables(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    row = score_documents(documents(spark, ["a b"]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
