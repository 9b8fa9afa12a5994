"""Link documents whose sets of word shingles are similar, and find the groups that the links form.

Documents are brought together through the rarest shingles of each: two sets that are similar enough must share
several of them, so a document of which too few occur elsewhere is similar to none. All other documents that share such a shingle meet where the smallest id among them leads. There a matrix of
shingles against groups of linked documents bounds how much a document can share with any member of a group, so only
groups that could hold a similar document are opened. Where very many documents meet, they are compared in blocks, and then those
that are still apart across blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.components import connected_components
from fxspark.llm.text import SPACED, byte_slices, mix, shingles, utf8, words
from fxspark.session import checkpoint_root

#: Slots of the table that estimates in how many documents a shingle occurs, and the parts in which it is summed.
COUNTERS, COUNTER_PARTS = 1 << 20, 32
#: Shingles that one group of the exchange holds.
EXCHANGED = 1 << 20
#: Documents of one leader that a task holds at once, or twice as many, and about how many of a larger number meet all others first.
COMPARED, PIVOTS = 10_000, 50
#: Documents that join the groups at once, frequent shingles of one matrix product, and entries of rare ones that are counted at once.
BATCH, MULTIPLIED, LISTED = 256, 1024, 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; all its words make one where there are fewer than ``width``."""
    found = words(*utf8(texts), SPACED)
    hashes, at = shingles(found, width)
    ends = np.searchsorted(at, found.first)
    for k in range(len(texts)):
        n = found.first[k + 1] - found.first[k]
        if 0 < n < width:
            rate = np.uint64(2 * width + 1)
            total = np.uint64(n)
            with np.errstate(over="ignore"):
                for h in found.hash[found.first[k] : found.first[k + 1]]:
                    total = mix(np.array([total * rate + h]))[0]
            yield np.array([total])
        else:
            yield np.unique(hashes[ends[k] : ends[k + 1]])


def _document_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold a shingle of each slot: at least as many as hold any one of them."""
    size = COUNTERS // COUNTER_PARTS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in byte_slices(batches, "text"):
            held = [s & np.uint64(COUNTERS - 1) for s in shingle_sets(batch["text"], width)]
            total += np.bincount(np.concatenate(held).astype(np.int64), minlength=COUNTERS)
        yield pa.record_batch([pa.array(range(COUNTER_PARTS)), pa.array([x.tobytes() for x in total.reshape(COUNTER_PARTS, size)])], ["part", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(size, np.int64))
        for batch in batches:
            for part, counts in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                total[part] += np.frombuffer(counts, np.int64)
        if total:
            yield pa.record_batch([pa.array(list(total)), pa.array([x.tobytes() for x in total.values()])], ["part", "counts"])

    schema = "part long, counts binary"
    rows = docs.select("text").mapInArrow(counted, schema).repartition(COUNTER_PARTS, "part").mapInArrow(summed, schema).collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows)] or [np.zeros(COUNTERS, np.int64)])


def _least_shared(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any set similar enough."""
    return -(-percent * size // 100)


def _least_met(size: int) -> int:
    """Rare shingles that two similar sets share at least, where neither is smaller than this."""
    return 1 + size // 20


def _shared(rows: tuple[np.ndarray, np.ndarray], columns: tuple[np.ndarray, np.ndarray], shape: tuple[int, int], n_tokens: int) -> np.ndarray:
    """How many tokens each row has in common with each column; both are given as tokens and their places.

    Tokens that many columns hold are counted by matrix products, the others by the list of columns that hold each.
    """
    (tokens, row), (held, column) = rows, columns
    total = np.zeros(shape, np.float32)
    holders = np.bincount(held, minlength=n_tokens)
    often = holders > max(64, shape[1] // 32)
    frequent = np.flatnonzero(often)
    for at in range(0, len(frequent), MULTIPLIED):
        part = frequent[at : at + MULTIPLIED]
        place = np.full(n_tokens, -1)
        place[part] = np.arange(len(part))
        sides = []
        for n, found, owner in ((shape[0], tokens, row), (shape[1], held, column)):
            side, to = np.zeros((n, len(part)), np.float32), place[found]
            side[owner[to >= 0], to[to >= 0]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    rare = ~often[held]
    column = column[rare][np.argsort(held[rare], kind="stable")]
    holders[often] = 0
    first = np.cumsum(holders) - holders
    tokens, row = tokens[holders[tokens] > 0], row[holders[tokens] > 0]
    ends = np.cumsum(holders[tokens])
    cuts = np.searchsorted(ends, np.arange(LISTED, ends[-1] if len(ends) else 0, LISTED))
    for token, owner in zip(np.split(tokens, cuts), np.split(row, cuts), strict=True):
        n = holders[token]
        listed = np.repeat(first[token] - np.cumsum(n) + n, n) + np.arange(n.sum())
        total += np.bincount(np.repeat(owner, n) * shape[1] + column[listed], minlength=total.size).reshape(shape)
    return total


class TokenGroupMatrix:
    """Documents in groups of linked ones, with the shingles that each group holds."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.parent: list[int] = []
        self.sets: list[np.ndarray] = []

    def add(self, own: np.ndarray) -> None:
        """Add a document, by its sorted shingles."""
        self.parent.append(len(self.parent))
        self.sets.append(own)

    def groups(self) -> list[int]:
        """The group of each document, in the order in which they were added.

        Documents join in batches. The matrix of shingles against groups bounds what each can share with a member of a group; the
        members of groups that could hold a similar one are then compared with the whole batch at once.
        """
        if len(self.sets) < 2:
            return self.parent
        group, sizes = np.array(self.parent), np.array([len(s) for s in self.sets])
        _, tokens, holders = np.unique(np.concatenate(self.sets), return_inverse=True, return_counts=True)
        shared = holders > 1  # what one document alone holds links nothing
        owner, n_tokens = np.repeat(group, sizes)[shared[tokens]], int(shared.sum())
        tokens = (np.cumsum(shared) - 1)[tokens[shared[tokens]]]
        edges = np.searchsorted(owner, np.arange(len(group) + 1))
        matrix = np.empty(0, np.int64)  # shingle and group of each entry, as one number
        for start in range(0, len(group), BATCH):
            end = min(start + BATCH, len(group))
            own = slice(edges[start], edges[end])
            batch = tokens[own], owner[own] - start
            opened = np.zeros(len(group), bool)
            opened[start:end] = True
            if start:
                held, of = np.divmod(matrix, len(group))
                groups, column = np.unique(of, return_inverse=True)
                bound = _shared(batch, (held, column), (end - start, len(groups)), n_tokens)
                least = _least_shared(sizes[start:end], self.percent)
                opened[:start] = np.isin(group[:start], groups[(bound >= least[:, None]).any(axis=0)])
            members, entries = np.flatnonzero(opened), opened[owner]
            both = _shared(batch, (tokens[entries], (np.cumsum(opened) - 1)[owner[entries]]), (end - start, len(members)), n_tokens)
            similar = both * (100 + self.percent) >= self.percent * (sizes[start:end, None] + sizes[members])
            for k, row in enumerate(similar, start):
                near = group[members[row]]
                if (near != group[k]).any():
                    group[np.isin(group, near) | (group == group[k])] = min(near.min(), group[k])
            held, of = np.divmod(matrix, len(group))
            matrix = np.unique(np.r_[held * len(group) + group[of], tokens[own] * len(group) + group[owner[own]]])
        return group.tolist()


def _stars(matrix: TokenGroupMatrix, ids: list[int]) -> np.ndarray:
    """Each document that isn't the first of its group, and that first one."""
    ids = np.array(ids, np.int64)
    _, first, group = np.unique(np.array(matrix.groups(), np.int64), return_index=True, return_inverse=True)
    least = ids[first[group]]
    return np.stack([ids, least])[:, ids != least]


def _in_blocks(met_by: DataFrame) -> DataFrame:
    """Deal the documents of each leader into its ``blocks``, one if null; a few pivots go to all, so that near copies link through them."""
    pivot = F.pmod(F.xxhash64("id", "leader"), F.col("blocks") * (COMPARED // PIVOTS)) == 0
    own = F.array(F.coalesce(F.pmod(F.xxhash64("id"), "blocks"), F.lit(0).cast("long")))
    return met_by.select("leader", "id", F.explode(F.when(pivot, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(own)).alias("block"))


def _still_apart(met_by: DataFrame, reached: DataFrame) -> DataFrame:
    """Deal the documents of large leaders into blocks where all meet that are not yet in one component.

    Of two such documents at least one lies outside the leader's largest component. These others are dealt into blocks too, and each
    of their blocks meets each block of all documents.
    """
    found = met_by.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = found.groupBy("leader", "component").agg(F.count("*").alias("n"))
    others = F.ceil((F.sum("n") - F.max("n")) / COMPARED).alias("others")
    largest = sizes.groupBy("leader").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), others).where("others > 0")
    block, other = F.pmod(F.xxhash64("id"), "blocks"), F.pmod(F.xxhash64("id", F.lit(1)), "others")
    as_any = F.sequence(block, block + (F.col("others") - 1) * F.col("blocks"), F.col("blocks"))
    as_other = F.sequence(other * F.col("blocks"), (other + 1) * F.col("blocks") - 1)
    places = F.when(F.col("component") == F.col("largest"), as_any).otherwise(F.array_union(as_any, as_other))
    return found.join(F.broadcast(largest), "leader").select("leader", "id", F.explode(places).alias("block"))


def similar_groups(docs: DataFrame, *, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id that a document reaches through links.

    Two documents link when their sets of ``width``-word shingles share at least ``percent`` per cent of their union.
    Words are runs without white space, with A-Z lower-cased; a text with fewer words is one shingle, and one
    without words links with nothing. Ids are integers. Rows that share an id count as linked; a row without an id has no
    component. The added columns replace columns of these names.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.drop("n_shingles", "component_id")
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    counts = spark.sparkContext.broadcast(_document_counts(texts, width))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            sizes, digests, rare = [], [], []
            for own in shingle_sets(batch["text"], width):
                sizes.append(len(own))
                digests.append(blake2b(own.tobytes(), digest_size=16).digest())
                order = np.lexsort((own, counts.value[own & np.uint64(COUNTERS - 1)]))
                rare.append(own[order[: len(own) - _least_shared(len(own), percent) + _least_met(len(own))]].tobytes())
            yield pa.record_batch([batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(rare, pa.binary())], ["id", "n", "digest", "rare"])

    sets = texts.mapInArrow(described, "id long, n long, digest binary, rare binary").checkpoint()
    equal = sets.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("rare").alias("rare"))
    star_type = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    slots = 1 + (sets.agg(F.sum(F.octet_length("rare"))).first()[0] or 0) // (8 * EXCHANGED)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = batch["rare"].to_pylist()
            tokens = np.frombuffer(b"".join(rare), np.uint64)
            ids = np.repeat(batch["first"].to_numpy(), [len(r) // 8 for r in rare])
            slot = (mix(tokens) % np.uint64(slots)).astype(np.int64)
            order = np.argsort(slot, kind="stable")
            here, at = np.unique(slot[order], return_index=True)
            short = (tokens >> np.uint64(32)).astype(np.uint32)  # with the slot enough to tell most apart
            parts = [[x.tobytes() for x in np.split(column[order], at[1:])] for column in (short, ids)]
            yield pa.record_batch([pa.array(here), *(pa.array(p[: len(here)], pa.binary()) for p in parts)], ["slot", "tokens", "ids"])

    def met(table: pa.Table) -> pa.Table:
        tokens, ids = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("tokens", np.uint32), ("ids", np.int64)))
        order = np.lexsort((ids, tokens))
        tokens, ids = tokens[order], ids[order]
        start = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
        size = np.diff(np.r_[start, len(tokens)])
        pairs = np.stack([np.repeat(ids[start], size), ids])[:, np.repeat(size > 1, size)]
        order = np.lexsort(pairs)
        pairs = pairs[:, order]
        new = np.flatnonzero(np.r_[True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)][: pairs.shape[1]])
        found = np.stack([pairs[1, new], pairs[0, new], np.diff(np.r_[new, pairs.shape[1]])], axis=1)
        to = (mix(found[:, 0].astype(np.uint64)) % np.uint64(slots)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        there, at = np.unique(to[order], return_index=True)
        packed = [x.tobytes() for x in np.split(found[order], at[1:])][: len(there)]
        return pa.table({"documents": there, "met": pa.array(packed, pa.binary())})

    def gathered(table: pa.Table) -> pa.Table:
        """Add up what the slots found for each document."""
        found = np.frombuffer(b"".join(table["met"].to_pylist()), np.int64).reshape(-1, 3)
        ids, leaders, shared = found[np.lexsort((found[:, 1], found[:, 0]))].T
        first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        new = np.r_[True, (ids[1:] != ids[:-1]) | (leaders[1:] != leaders[:-1])]
        offsets = np.r_[0, np.cumsum(np.add.reduceat(new.astype(np.int64), first))].astype(np.int32)
        return pa.table({"id": ids[first], "shared": np.add.reduceat(shared, first), "leaders": pa.ListArray.from_arrays(offsets, leaders[new])})

    dealt_rare = equal.select("first", "rare").mapInArrow(dealt, "slot long, tokens binary, ids binary")
    # One packed row for each slot and group of documents, not one for each pair that a slot finds.
    met_at = dealt_rare.groupBy("slot").applyInArrow(met, "documents long, met binary").groupBy("documents").applyInArrow(gathered, "id long, shared long, leaders array<long>")
    least = F.floor(1 + F.floor(F.col("n") * percent / 100) / 20)  # for the smallest set that could be similar
    meetings = met_at.join(equal.select(F.col("first").alias("id"), "n"), "id").where(F.col("shared") >= least).select("id", F.explode("leaders").alias("leader")).distinct().checkpoint()

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, matrix, ids = None, TokenGroupMatrix(percent), []
        for batch in byte_slices(batches, "text"):
            stars = []
            places = zip(batch["leader"].to_pylist(), batch["block"].to_pylist(), strict=True)
            for own_place, own_id, own in zip(places, batch["id"].to_pylist(), shingle_sets(batch["text"], width), strict=True):
                if own_place != place:
                    stars.append(_stars(matrix, ids))
                    place, matrix, ids = own_place, TokenGroupMatrix(percent), []
                if len(own):
                    matrix.add(own)
                    ids.append(own_id)
            if stars:
                yield pa.record_batch(np.concatenate(stars, axis=1).tolist(), schema=star_type)
        yield pa.record_batch(_stars(matrix, ids).tolist(), schema=star_type)

    def compared(dealt: DataFrame) -> DataFrame:
        together = texts.join(dealt, "id").select("leader", "block", "id", "text").repartition("leader", "block").sortWithinPartitions("leader", "block", "id")
        return together.mapInArrow(linked, "a long, b long")

    large = meetings.groupBy("leader").agg(F.ceil(F.count("*") / COMPARED).alias("blocks")).where("blocks > 1").checkpoint()
    met_by = meetings.join(F.broadcast(large), "leader", "left")
    reached = connected_components(compared(_in_blocks(met_by)))
    if not large.isEmpty():
        apart = _still_apart(met_by.where("blocks > 1"), reached)
        reached = connected_components(compared(apart).unionAll(reached.select("id", "component")))
    reached = reached.select(F.col("id").alias("first"), "component")
    classes = equal.select("digest", "first").join(reached, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    found = sets.select("id", "n", "digest").join(classes, "digest", "left").groupBy("id").agg(F.max("n").alias("n_shingles"), F.min(F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))).alias("component_id"))
    found = found.withColumnRenamed("id", "__id")
    return docs.join(found, F.col(id).cast("long").eqNullSafe(F.col("__id")), "left").drop("__id")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles and component of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return similar_groups(docs).select("doc_id", "n_shingles", "component_id")
