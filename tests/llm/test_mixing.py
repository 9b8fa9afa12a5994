import math

from pyspark.sql import functions as F

from fxspark.llm.mixing import mix_sources, tempered_weights
from tests.llm.helpers import SCHEMA, documents


def test_shares_follow_the_weights(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 7 + 5).cast("int")).alias("text"), F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, F.lit(None)).otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 2.0), ("large", 1.0), (None, 1.0), ("absent", 9.0)], "source string, weight double")
    mixed = mix_sources(docs, weights).groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()
    total = sum(r.n for r in mixed)
    assert {r.source: round(r.n / total, 1) for r in mixed} == {"small": 0.5, "large": 0.2, None: 0.2} or all(abs(r.n / total - {"small": 0.5}.get(r.source, 0.25)) < 0.02 for r in mixed)
    assert abs(total / docs.agg(F.sum(F.length("text"))).first()[0] - 1) < 0.03


def test_counts_are_poisson_and_repeatable(spark):
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"), F.lit("a").alias("source"), F.lit("old").alias("copy"))
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    for rate in (0.3, 2.5, 900.0):
        sample = docs if rate < 100 else docs.limit(200)
        n = sample.count()
        counts = mix_sources(sample, weights, size=rate).groupBy("doc_id").count().select("count")
        mean = counts.agg(F.sum("count")).first()[0] / n
        assert abs(mean - rate) < 5 * math.sqrt(rate / n)
        if rate < 1:
            twice = counts.where("count = 2").count() / n
            assert abs(twice - math.exp(-rate) * rate**2 / 2) < 0.005
    first, again = (sorted((r.doc_id, r.copy) for r in mix_sources(docs.limit(500), weights, seed=4).collect()) for _ in range(2))
    assert first == again


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark, [None, "", "a", "a", "b" * 100_000], [None, 1, 2, 2, 3])
    rows = mix_sources(docs, tempered_weights(docs), size=3).collect()
    assert {r.doc_id for r in rows} <= {None, 1, 2, 3}
    nothing = spark.createDataFrame([], SCHEMA)
    assert mix_sources(nothing, tempered_weights(nothing)).collect() == []
    assert mix_sources(docs, spark.createDataFrame([], "source string, weight double")).collect() == []


def test_counts_invert_the_distribution_at_any_rate(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"), F.lit("a").alias("source"))
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    draws = {r[0]: (r[1] % 2**52) / 2**52 for r in docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text")).collect()}
    for rate in (0.2, 1.0, 30.0, 5000.0, 1e6):
        sample = docs if rate < 1e6 else docs.where("doc_id < 3")
        found = {r[0]: r[1] for r in mix_sources(sample, weights, size=rate).groupBy("doc_id").count().collect()}
        for k in range(sample.count()):
            total, times = 0.0, max(0, int(rate - 15 * math.sqrt(rate)) - 50)
            while (total := total + math.exp(times * math.log(rate) - rate - math.lgamma(times + 1))) <= draws[k]:
                times += 1
            assert found.get(k, 0) == times, (rate, k)
