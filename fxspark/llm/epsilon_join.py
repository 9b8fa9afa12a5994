"""Link vectors whose directions are close, by an epsilon grid order join.

Vectors of unit length with a cosine of at least t are at most ``sqrt(2 - 2t)`` apart. They are sorted by the cells that a grid of this width
has on their leading principal coordinates. Intervals of this sequence are joined recursively: where the coordinates of two
intervals are provably further apart, no pair of them is compared; otherwise both are split. Spark splits down to blocks of vectors
and joins those that remain; tasks go on within their two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxspark.functions.ids import consecutive_ids
from fxspark.llm.axes import principal_axes, rows_of
from fxspark.llm.classes import join_classes
from fxspark.llm.components import connected_components
from fxspark.session import new_work_dir

#: Principal coordinates that sort and bound the vectors.
LEADING = 8
#: Vectors of one block, intervals into which a longer one is split, and vectors of an interval that are compared at once.
BLOCK, FANOUT, LEAF = 8192, 8, 512
#: Vectors that one task numbers, and pairs of blocks beyond which tasks take several.
NUMBERED, TASKS = 1 << 18, 1 << 14
#: How far rounding may move a bound.
ROUNDING = 1e-6
BOUNDS = range(LEADING + 1)


def _directions(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # else the squares of very large or small components are lost
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _coordinates(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """LEADING coordinates of each vector (0 beyond its components), and the length of the rest."""
    out = np.zeros((len(units), LEADING + 1))
    out[:, : axes.shape[1]] = units @ axes
    out[:, LEADING] = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", out, out), 0))
    return out


class Block:
    """One interval of the sorted vectors."""

    def __init__(self, ids: bytes, copies: bytes, vectors: bytes, kind: str, axes: np.ndarray) -> None:
        self.ids, self.copies = np.frombuffer(ids, "<i8"), np.frombuffer(copies, "<i8").astype(np.float64)
        self.units = _directions(np.frombuffer(vectors, kind).reshape(len(self.ids), -1).astype(np.float64))
        self.at = _coordinates(self.units, axes)


class BlockJoin:
    """Links between the vectors of two blocks, or within one."""

    def __init__(self, a: Block, b: Block, cosine: float) -> None:
        self.a, self.b, self.cosine = a, b, cosine
        self.links = [np.zeros(len(x.ids)) for x in (a, b)]
        self.offset = 0 if a is b else len(a.ids)
        self.least = np.arange(self.offset + len(b.ids))  # a vector of smaller or equal number that each one reaches
        self._join(0, len(a.ids), 0, len(b.ids))

    def _join(self, a: int, a_end: int, b: int, b_end: int) -> None:
        own, other = self.a.at[a:a_end], self.b.at[b:b_end]
        gap = np.maximum(own.min(axis=0) - other.max(axis=0), other.min(axis=0) - own.max(axis=0)).clip(min=0)
        if gap @ gap > 2 - 2 * self.cosine + ROUNDING:
            return
        same = self.a is self.b and a == b
        if max(a_end - a, b_end - b) <= LEAF:
            self._compare(a, a_end, b, b_end, same)
            return
        halves = [(x, (x + end) // 2, end) if end - x > LEAF else (x, end, end) for x, end in ((a, a_end), (b, b_end))]
        for i in range(2):
            for j in range(i if same else 0, 2):
                ends = halves[0][i : i + 2] + halves[1][j : j + 2]
                if ends[0] < ends[1] and ends[2] < ends[3]:
                    self._join(*ends)

    def _compare(self, a: int, a_end: int, b: int, b_end: int, same: bool) -> None:
        near = self.a.units[a:a_end] @ self.b.units[b:b_end].T >= self.cosine
        if same:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.links[0][a:a_end] += near @ self.b.copies[b:b_end]
        if not same:
            self.links[1][b:b_end] += self.a.copies[a:a_end] @ near
        left, right = np.nonzero(near)
        left, right, least = left + a, right + b + self.offset, self.least
        while len(left):
            x, y = least[left], least[right]
            apart = x != y
            left, right, x, y = left[apart], right[apart], x[apart], y[apart]
            np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
            while (least[least] != least).any():
                least[:] = least[least]

    def found(self) -> list[np.ndarray]:
        """Id, number of links and a vector of the same component, for every vector with links."""
        if self.a is self.b:
            ids, links = self.a.ids, self.links[0] + self.links[1]
        else:
            ids, links = np.r_[self.a.ids, self.b.ids], np.concatenate(self.links)
        held = np.flatnonzero(links)
        return [ids[held], links[held].astype(np.int64), ids[self.least[held]]]


def _blocks(vectors: DataFrame, axes: np.ndarray, cosine: float, kind: str) -> DataFrame:
    """The vectors sorted by grid cells and packed in numbered blocks, with the bounds of their coordinates."""
    width = np.sqrt(2 - 2 * cosine) or ROUNDING
    bounds = [f"{side}{k}" for k in BOUNDS for side in ("low", "high")]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_coordinates(_directions(rows_of(batch["vector"])), axes)[:, :LEADING] / width).astype(np.int32)
            packed = [r.tobytes() for r in rows_of(batch["vector"], np.dtype(kind))]
            yield pa.record_batch([batch["id"], batch["copies"], pa.array(list(cells)), pa.array(packed, pa.binary())], ["id", "copies", "cells", "vector"])

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        columns = [np.ascontiguousarray(table[c].to_numpy().astype("<i8")).tobytes() for c in ("id", "copies")] + [b"".join(table["vector"].to_pylist())]
        at = Block(*columns, kind, axes).at
        ends = np.stack([at.min(axis=0), at.max(axis=0)]).T.ravel()
        return pa.table([pa.array([x]) for x in [table["block"][0].as_py(), *columns, *ends]], names=["block", "ids", "copies", "vectors", *bounds])

    rows = vectors.mapInArrow(placed, "id long, copies long, cells array<int>, vector binary")
    placed_rows = consecutive_ids(rows, [F.col("cells"), F.col("id")], 0, name="place", partitions=1 + vectors.count() // NUMBERED)
    grouped = placed_rows.select("id", "copies", "vector", "place", F.floor(F.col("place") / BLOCK).alias("block")).groupBy("block")
    return grouped.applyInArrow(packed, f"block long, ids binary, copies binary, vectors binary, {' double, '.join(bounds)} double")


def _near_blocks(blocks: DataFrame, cosine: float) -> DataFrame:
    """Pairs ``a`` and ``b`` of blocks that may hold links, found by splitting intervals of blocks."""
    spark, count = blocks.sparkSession, blocks.count()
    level = 0
    while FANOUT**level < count:
        level += 1
    pairs = spark.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in reversed(range(level)):
        within = F.floor(F.col("block") / FANOUT**level)
        bounds = blocks.groupBy(within.alias("at")).agg(*(F.min(f"low{k}").alias(f"low{k}") for k in BOUNDS), *(F.max(f"high{k}").alias(f"high{k}") for k in BOUNDS))
        sides = [bounds.select(F.col("at").alias(s), *(F.col(c).alias(f"{s}_{c}") for c in bounds.columns[1:])) for s in ("a", "b")]
        parts = {s: F.explode(F.sequence(F.col(s) * FANOUT, F.col(s) * FANOUT + FANOUT - 1)).alias(s) for s in ("a", "b")}
        split = pairs.select(parts["a"], "b").select("a", parts["b"])
        gaps = [F.greatest(F.col(f"a_low{k}") - F.col(f"b_high{k}"), F.col(f"b_low{k}") - F.col(f"a_high{k}"), F.lit(0.0)) for k in BOUNDS]
        apart = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])
        pairs = split.where("a <= b").join(sides[0], "a").join(sides[1], "b").where(apart <= 2 - 2 * cosine + ROUNDING).select("a", "b")
    return pairs


def link_vectors(vectors: DataFrame, cosine: float = 0.95, *, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Add ``n_links``, the number of other rows whose vector has at least this ``cosine`` with a row's own, and ``component_id``.

    ``component_id`` is the smallest id that a row reaches through links, itself included. A vector that is missing, empty, all zeros or
    holds a missing or non-finite component links with nothing, and vectors of unlike length are compared as if the shorter one ended in
    zeros. Equal vectors link with each other and are compared once. Ids are integers; the links of rows that share an id may be added up.
    The new columns replace columns of these names.
    """
    spark = vectors.sparkSession
    vectors = vectors.drop("n_links", "component_id")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
    usable = vectors.where(whole & F.col(id).isNotNull())
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    single = vectors.schema[vector].dataType.elementType == T.FloatType()
    zero = F.lit(0).cast("float" if single else "double")
    padded = F.when(whole, F.concat(F.transform(vector, lambda x: x + zero), F.array_repeat(zero, F.lit(longest) - F.size(vector))))
    classes = usable.groupBy(padded.alias("vector")).agg(F.min(F.col(id).cast("long")).alias("id"), F.count("*").alias("copies"))
    path = new_work_dir(spark, "vector-classes")
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    axes = principal_axes(classes, LEADING, id="id", vector="vector")
    kind = "<f4" if single else "<f8"
    if longest:
        _blocks(classes, axes, cosine, kind).write.parquet(f"{path}/blocks")
        blocks = spark.read.parquet(f"{path}/blocks")
        pairs = _near_blocks(blocks, cosine).checkpoint()

        def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    a, b = (Block(*(batch[f"{c}_{side}"][row].as_py() for c in ("ids", "copies", "vectors")), kind, axes) for side in "ab")
                    same = batch["a"][row].as_py() == batch["b"][row].as_py()
                    yield pa.record_batch(BlockJoin(a, a if same else b, cosine).found(), ["id", "n", "reached"])

        sides = [blocks.select(F.col("block").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("ids", "copies", "vectors"))) for s in "ab"]
        dealt = pairs.repartition(min(TASKS, 1 + pairs.count()), "a", "b")
        dealt.join(sides[0], "a").join(sides[1], "b").mapInArrow(joined, "id long, n long, reached long").write.parquet(f"{path}/links")
        links = spark.read.parquet(f"{path}/links")
    else:
        links = spark.createDataFrame([], "id long, n long, reached long")
    reached = connected_components(links.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    sums = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = classes.join(sums, "id", "left").join(reached, "id", "left").select(
        F.col("vector").alias("__vector"), F.col("copies").alias("__copies"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    rows = join_classes(vectors.withColumn("__vector", F.when(F.col(id).isNotNull(), padded)), found, "__vector", id=id, copies="__copies")
    return rows.select(*vectors.columns, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", F.col(id).cast("long")).alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding; the first one of each component is kept."""
    found = link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
