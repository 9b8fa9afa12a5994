"""Exact search for the vectors with the largest inner products, by MaxScore over integer term weights.

Every dimension is a term and its column in a block of vectors the term's postings. The largest contribution that a
term can make to a query within the block bounds what unread terms may still add. Terms are read in order of that bound: first the
essential ones, without which no vector reaches the query's k-th best score so far, then the others, only for
vectors that can still reach it. Tasks keep the best of their own vectors; a last step merges these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of query weights that are broadcast at once; more queries take several passes over the vectors.
QUERY_BYTES = 32 << 20
#: Vectors in one block, and non-essential terms that are read before vectors are dropped again.
BLOCK, STEP = 4096, 8


def integer_weights(vectors: DataFrame, scale: float, *, id: str, vector: str) -> DataFrame:
    """``id`` and ``weights``, each component times ``scale`` rounded down; rows with a missing or non-finite component are left out."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    weights = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col(id).isNotNull() & F.col(vector).isNotNull() & whole).select(F.col(id).cast("long").alias("id"), weights.alias("weights"))


def _matrix(weights: pa.Array, width: int) -> np.ndarray:
    """Terms by vectors; missing components are 0, and those beyond ``width`` match no query."""
    sizes = np.diff(weights.offsets.to_numpy())
    values = weights.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return np.ascontiguousarray(values.reshape(-1, width).T)
    out = np.zeros((len(sizes), width))
    row, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[at < width], at[at < width]] = values[at < width]
    return np.ascontiguousarray(out.T)


class Search:
    """The best ``k`` vectors of each query among the blocks seen so far."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, k: int) -> None:
        self.ids, self.weights, self.k = ids, weights, k
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0))] * len(ids)

    def add(self, ids: np.ndarray, postings: np.ndarray) -> None:
        most, least = postings.max(axis=1), postings.min(axis=1)
        for q, weights in enumerate(self.weights):
            known, scores = self.best[q]
            wanted = scores[-1] if len(scores) == self.k else -np.inf
            bounds = np.maximum(weights * most, weights * least)
            order = np.argsort(-bounds, kind="stable")
            rest = np.r_[np.cumsum(bounds[order][::-1])[::-1], 0.0]  # what the terms from each on can add
            # Without the first terms no vector reaches the score; where it is 0 or less, it takes all of them.
            essential = min(len(order), int(np.searchsorted(-rest, -wanted, side="right")))
            first = order[:essential]
            score = weights[first] @ postings[first]
            alive = np.flatnonzero((score + rest[essential] >= wanted) & (ids != self.ids[q]))
            score = score[alive]
            for start in range(essential, len(order), STEP):
                terms = order[start : start + STEP]
                score = score + weights[terms] @ postings[np.ix_(terms, alive)]
                near = score + rest[min(start + STEP, len(order))] >= wanted
                alive, score = alive[near], score[near]
            known, scores = np.r_[known, ids[alive]], np.r_[scores, score]
            top = np.lexsort((known, -scores))[: self.k]
            self.best[q] = known[top], scores[top]

    def result(self) -> pa.RecordBatch:
        sizes = [len(known) for known, _ in self.best]
        columns = [np.repeat(self.ids, sizes), np.concatenate([b[0] for b in self.best]), np.concatenate([b[1] for b in self.best]).astype(np.int64)]
        return pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have the columns of :func:`integer_weights`. Rows with the query's id are never its result; equal
    scores rank by id. Of queries that share an id, the one with the greatest weights counts.
    """
    spark = queries.sparkSession
    queries = queries.groupBy("id").agg(F.max("weights").alias("weights"))
    size = queries.agg(F.sum(8 * F.size("weights"))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    found = []
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id").toArrow().combine_chunks()
        if not len(rows):
            continue
        width = max(1, int(np.diff(rows["weights"].chunk(0).offsets.to_numpy()).max()))
        shared = spark.sparkContext.broadcast((rows["id"].to_numpy(), np.ascontiguousarray(_matrix(rows["weights"].chunk(0), width).T)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared, width=width) -> Iterator[pa.RecordBatch]:
            run = Search(*shared.value, k)
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK):
                    block = batch.slice(start, BLOCK)
                    run.add(block["id"].to_numpy(), _matrix(block["weights"], width))
            yield run.result()

        found.append(vectors.mapInArrow(search, "query_id long, vec_id long, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionAll(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = integer_weights(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 256, id="vec_id", vector="embedding")
    return top_inner_products(vectors.where("id % 50 = 0"), vectors, 5)
