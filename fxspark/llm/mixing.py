"""Mix sources to target weights by replicating documents a Poisson-distributed number of times."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sources that are sent to every task at once; the rates of more are joined by a shuffle.
MAX_BROADCAST_SOURCES = 100_000
_DRAWS = 1 << 52


def tempered_weights(docs: DataFrame, power: float = 0.5, *, source: str = "source", text: str = "text") -> DataFrame:
    """Weight of each source in proportion to a power of its text length; below 1 it lifts small sources."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.sum(F.length(F.coalesce(text, F.lit("")))), F.lit(power)).alias("weight"))


def _log_factorial(k: Column) -> Column:
    x = k.cast("double")
    series = (x + 0.5) * F.log(x) - x + F.lit(0.5 * math.log(2 * math.pi)) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(k <= 20, F.log(F.factorial(F.least(k, F.lit(20))).cast("double"))).otherwise(series)


def _poisson_terms(rate: Column) -> tuple[Column, Column]:
    """The least count that a draw can reach, and the Poisson probabilities from there on as far as any can.

    Only counts near the rate are listed, about 24 times its square root. Terms are built from their logarithms, so none underflows.
    """
    reach = 12 * F.sqrt(rate) + 30
    first = F.greatest(F.floor(rate - reach), F.lit(0))
    terms = F.transform(F.sequence(first, F.ceil(rate + reach)), lambda k: F.exp(k * F.log(rate) - rate - _log_factorial(k)))
    return first, F.when(rate > 0, terms).otherwise(F.array(F.lit(1.0)))


def _inverted(first: Column, terms: Column, draw: Column) -> Column:
    """How often a document occurs: the number of counts whose cumulative probability the draw exceeds."""
    start = F.struct(F.lit(0.0).alias("total"), first.cast("long").alias("times"))

    def step(done: Column, term: Column) -> Column:
        total = done.total + term
        return F.struct(total.alias("total"), (done.times + F.when(total <= draw, 1).otherwise(0)).alias("times"))

    return F.aggregate(terms, start, step, lambda done: done.times)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: float = 1.0,
    seed: int = 0,
    id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Repeat and drop documents so that each source's expected share of the text follows ``weights``.

    ``weights`` has one row (``source``, ``weight``) a source; null names a source of its own, and
    sources that it lacks or gives no positive weight are left out. The result is expected to hold ``size`` times the
    characters of the sources that take part. A document occurs k times with the Poisson probability of k at its source's
    repetition rate; k is found by inverting the distribution at a hash of the seed, the id and the text, so a rerun
    gives the same rows, and rows equal in both have equal counts. Rows come out in random order, also fixed by
    the seed. ``copy`` numbers the repetitions from 0 and replaces a column of that name.
    """
    docs = docs.drop("copy")
    chars = docs.groupBy(F.col(source).alias("__source")).agg(F.sum(F.length(F.coalesce(text, F.lit("")))).alias("chars"))
    weights = weights.where(F.col("weight") > 0).select(F.col("source").alias("__named"), F.col("weight").cast("double").alias("weight"))
    known = chars.join(weights, F.col("__source").eqNullSafe(F.col("__named"))).where(F.col("chars") > 0)
    total = known.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weights"), F.count("*").alias("n")).first()
    rate = F.lit(size) * F.col("weight") / F.lit(total.all_weights) * F.lit(total.all_chars) / F.col("chars")
    first, terms = _poisson_terms(rate)
    rates = known.select("__source", first.alias("__first"), terms.alias("__terms"))
    if total.n <= MAX_BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id), F.col(text)), F.lit(_DRAWS)) / F.lit(float(_DRAWS))
    order = F.xxhash64(F.lit(seed + 1), F.col(id), F.col(text), F.col("copy"))
    return (
        docs.join(rates, F.col(source).eqNullSafe(F.col("__source")))
        .withColumn("__draw", draw)
        .withColumn("__times", _inverted(F.col("__first"), F.col("__terms"), F.col("__draw")))
        .where(F.col("__times") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("__times") - 1)))
        .drop("__source", "__first", "__terms", "__draw", "__times")
        .withColumn("__order", order)
        .repartition("__order")
        .sortWithinPartitions("__order")
        .drop("__order")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that sources count by the square root of their size."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs, tempered_weights(docs))
