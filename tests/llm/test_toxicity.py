import random

import pytest
from pyspark.sql import functions as F

from fxspark.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from tests.llm.helpers import SCHEMA, documents

INSULTS = ["vrakkel", "dromblud", "snirfeg"]  # made up for the test


def made_up(seed, toxic, n=None):
    draw = random.Random(seed)
    words = ["".join(draw.choice(["ta", "lo", "mi", "ren", "so", "ku"]) for _ in range(draw.randrange(1, 4))) for _ in range(n or draw.randrange(20, 200))]
    for _ in range(2 * toxic):
        words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    return fit_toxicity([made_up(k, True) for k in range(150)], [made_up(k, False) for k in range(1000, 1400)], 0.2)


def test_held_out_accuracy(spark, model):
    texts = [made_up(k, k % 2 == 0) for k in range(5000, 5200)]
    rows = score_toxicity(documents(spark, texts).withColumn("toxicity", F.lit("old")), model).collect()
    right = sum((r.toxicity >= 0.5) == (r.doc_id % 2 == 0) for r in rows)
    assert right >= 0.95 * len(rows)


def test_odd_texts_have_scores(spark, model):
    rows = score_toxicity(documents(spark, [None, "", " ", made_up(1, False, 100_000)]), model).collect()
    assert all(0 <= r.toxicity <= 1 for r in rows) and len({r.toxicity for r in rows[:3]}) == 1
    assert score_toxicity(spark.createDataFrame([], SCHEMA), model).collect() == []


def test_sample_is_bounded_and_skips_odd_labels(spark):
    docs = documents(spark, [f"text {k}" for k in range(30)])
    labels = spark.createDataFrame([(k, k % 3) for k in range(30)] + [(None, 1), (1, 1), (77, 0), (3, None)], "doc_id long, toxic int")
    toxic, ordinary, share = labelled_sample(docs, labels, per_class=4)
    assert len(toxic) == 4 and len(ordinary) <= 4 and 0.4 < share < 0.6


def test_without_one_class_every_text_scores_the_share():
    assert fit_toxicity([], ["some text"], 0.1).scores(["a", None]).round(6).tolist() == [0.1, 0.1]
