"""Score whole documents with a language model trained on the corpus.

A gated recurrent network reads the words of a text and predicts each next one in two steps: its class, then its slot within the class.
Classes are the commonest pairs of first letters, so they are known for new words too. The commonest words of a class have slots of their
own; the others share a few by hash, and there a word takes its share by how often it occurs in training. All training documents
count: tasks train copies of the network on their own documents, and the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.llm.gru import FactoredModel
from fxspark.llm.text import SPACED, Words, byte_slices, utf8, words
from fxspark.session import checkpoint_root

#: Classes of words, slots of each class, and how many of these belong to one word alone.
CLASSES, SLOTS, OWN = 64, 16, 12
#: Words whose counts are broadcast at once; a larger vocabulary takes several passes over the documents.
BROADCAST_WORDS = 8_000_000
#: Parts in which words are counted for each of these many bytes of text.
COUNTED_BYTES = 64 << 20
#: Documents of the first training, which gives all tasks the same start.
FIRST_DOCUMENTS = 500
_LOWER = np.array([b | 32 if 65 <= b <= 90 else b for b in range(256)], np.int64)


def _first_letters(data: np.ndarray, found: Words) -> np.ndarray:
    second = np.where(found.end - found.start > 1, data[np.minimum(found.start + 1, max(0, len(data) - 1))], 0)
    return _LOWER[data[found.start]] * 256 + _LOWER[second]


@dataclass
class Tokens:
    """The number by which the network knows each word: ``class * SLOTS + slot``; 0 is the end of a text."""

    classes: np.ndarray  # by first letters
    common: np.ndarray  # sorted hashes of the words that have a slot of their own
    numbers: np.ndarray  # and their numbers

    def of(self, hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        shared = self.classes[letters] * SLOTS + OWN + (hashes % np.uint64(SLOTS - OWN)).astype(np.int64)
        if not len(self.common):
            return shared
        at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
        return np.where(self.common[at] == hashes, self.numbers[at], shared)

    def stream(self, batch: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of a batch and where each text ends."""
        streams, sizes = [], []
        for part in byte_slices([batch], text):
            data, offsets = utf8(part[text])
            found = words(data, offsets, SPACED)
            streams.append(np.insert(self.of(found.hash, _first_letters(data, found)), found.first[1:], 0))
            sizes.append(np.diff(found.first) + 1)
        return (np.concatenate(streams), np.cumsum(np.concatenate(sizes))) if streams else (np.empty(0, np.int64), np.empty(0, np.int64))


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """Counts of all words, in parts: ``part``, and binary columns with the sorted hashes, their counts and first letters."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = 1 + size // COUNTED_BYTES
    kinds = {"hashes": np.uint64, "counts": np.int64, "letters": np.uint16}

    def summed(columns: list[np.ndarray]) -> list[np.ndarray]:
        hashes, first, at = np.unique(columns[0], return_index=True, return_inverse=True)
        return [hashes, np.bincount(at, columns[1], len(hashes)).astype(np.int64), columns[2][first]]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in byte_slices([batch], text):
                data, offsets = utf8(part[text])
                own = words(data, offsets, SPACED)
                found.append(summed([own.hash, np.ones(len(own.hash)), _first_letters(data, own).astype(np.uint16)]))
            if found:
                columns = summed([np.concatenate(c) for c in zip(*found, strict=True)])
                at = columns[0] % np.uint64(parts)
                order = np.argsort(at, kind="stable")
                here, cuts = np.unique(at[order], return_index=True)
                blobs = [[x.tobytes() for x in np.split(c[order], cuts[1:])][: len(here)] for c in columns]
                yield pa.record_batch([pa.array(here.astype(np.int64)), *(pa.array(b, pa.binary()) for b in blobs)], ["part", *kinds])

    def merged(table: pa.Table) -> pa.Table:
        columns = summed([np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()])
        return pa.table({"part": table["part"][:1], **{name: pa.array([c.tobytes()], pa.binary()) for name, c in zip(kinds, columns, strict=True)}})

    schema = "part long, hashes binary, counts binary, letters binary"
    return docs.select(text).mapInArrow(counted, schema).groupBy("part").applyInArrow(merged, schema)


def _summed(counts: DataFrame, number, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences and distinct words for each ``number(hashes, letters)`` below ``size``."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, size), np.int64)
        for batch in batches:
            for hashes, own, letters in zip(*(batch[c].to_pylist() for c in ("hashes", "counts", "letters")), strict=True):
                at = number(np.frombuffer(hashes, np.uint64), np.frombuffer(letters, np.uint16))
                found += np.stack([np.bincount(at, np.frombuffer(own, np.int64), size).astype(np.int64), np.bincount(at, minlength=size)])
        at = np.flatnonzero(found[1])
        yield pa.record_batch([pa.array(at), *(pa.array(c) for c in found[:, at])], ["at", "n", "distinct"])

    out = np.zeros((2, size), np.int64)
    for row in counts.mapInArrow(total, "at long, n long, distinct long").groupBy("at").agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct")).collect():
        out[:, row["at"]] = row["n"], row["distinct"]
    return out[0], out[1]


def _tokens(counts: DataFrame, letters: np.ndarray) -> Tokens:
    """Choose classes by how often each pair of first letters occurs, and in each the commonest words."""
    classes = np.full(1 << 16, CLASSES - 1)
    classes[np.argsort(-letters, kind="stable")[: CLASSES - 2]] = np.arange(1, CLASSES - 1)

    def commonest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, own, letters in zip(*(batch[c].to_pylist() for c in ("hashes", "counts", "letters")), strict=True):
                hashes, own = np.frombuffer(hashes, np.int64), np.frombuffer(own, np.int64)
                kind = classes[np.frombuffer(letters, np.uint16)]
                order = np.lexsort((hashes, -own, kind))
                rank = np.arange(len(order)) - np.searchsorted(kind[order], kind[order])
                top = order[rank < OWN]
                yield pa.record_batch([pa.array(c[top]) for c in (kind, hashes, own)], ["class", "hash", "n"])

    rank = F.row_number().over(Window.partitionBy("class").orderBy(F.desc("n"), "hash"))
    top = counts.mapInArrow(commonest, "class long, hash long, n long").withColumn("rank", rank).where(F.col("rank") <= OWN).collect()
    common, numbers = np.array([r["hash"] for r in top], np.int64).view(np.uint64), np.array([r["class"] * SLOTS + r["rank"] - 1 for r in top], np.int64)
    order = np.argsort(common)
    return Tokens(classes, common[order], numbers[order])


def _trained(docs: DataFrame, text: str, model: FactoredModel, tokens: Tokens) -> np.ndarray:
    """The average of the weights to which all tasks come, by how many tokens each has."""
    shared = docs.sparkSession.sparkContext.broadcast((model, tokens))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = shared.value
        start, n = own.vector(), 0
        for batch in batches:
            stream, ends = tokens.stream(batch, text)
            if len(stream):
                own.train(stream, ends, rate=0.003)
                n += len(stream)
        weights = own.vector()
        own.load(start)  # a later task in this process starts alike
        yield pa.record_batch([pa.array(range(len(weights))), pa.array(weights.astype(float) * n), pa.array([float(n)] * len(weights))], ["k", "weight", "n"])

    rows = docs.select(text).mapInArrow(train, "k long, weight double, n double").groupBy("k").agg((F.sum("weight") / F.greatest(F.sum("n"), F.lit(1.0))).alias("w")).collect()
    return np.array([r.w for r in sorted(rows)]) if rows else model.vector()


def score_documents(docs: DataFrame, training: Column, *, text: str = "text") -> DataFrame:
    """Add the log10 probability of each whole text, learned from the rows for which ``training`` is true.

    Tokens are runs without white space, with A-Z lower-cased, and one end for each text; a null text has only the end. Adds ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (words by their counts alone, plus one) and
    ``score``; these replace columns of the same names.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*added)
    learned = docs.where(training).select(F.col(text).alias(text))
    n_texts = learned.count()
    counts = count_words(learned, text).checkpoint()

    letters, distinct = _summed(counts, lambda _, letters: letters, 1 << 16)
    n_words = int(distinct.sum())
    tokens = _tokens(counts, letters)
    frequency, kinds = _summed(counts, tokens.of, CLASSES * SLOTS)
    frequency[0], kinds[0] = n_texts, min(1, n_texts)
    total, vocabulary = int(frequency.sum()), int(kinds.sum())

    model = FactoredModel(frequency.reshape(CLASSES, SLOTS))
    first = learned.orderBy(F.xxhash64(text)).limit(FIRST_DOCUMENTS).toArrow().combine_chunks().to_batches()
    for batch in first:
        for _ in range(4):
            model.train(*tokens.stream(batch, text))
    if n_texts:
        model.load(_trained(learned, text, model, tokens))

    columns = {"n_tokens": F.lit(0).cast("long"), "n_known": F.lit(0).cast("long"), "__known_log": F.lit(0.0)}
    found = docs.withColumns(columns)
    parts = 1 + n_words // BROADCAST_WORDS
    for part in range(parts):
        rows = counts.where(F.pmod("part", F.lit(parts)) == part).select("hashes", "counts").toLocalIterator()
        blobs = [(np.frombuffer(r.hashes, np.uint64), np.log10(np.frombuffer(r.counts, np.int64) + 1).astype(np.float64)) for r in rows]
        hashes = np.concatenate([h for h, _ in blobs] or [np.empty(0, np.uint64)])
        order = np.argsort(hashes)
        known = spark.sparkContext.broadcast((hashes[order], np.concatenate([c for _, c in blobs] or [np.empty(0)])[order]))

        def look_up(batches: Iterator[pa.RecordBatch], known=known, part=part) -> Iterator[pa.RecordBatch]:
            hashes, logs = known.value
            for batch in byte_slices(batches, text):
                data, offsets = utf8(batch[text])
                own = words(data, offsets, SPACED)
                distinct, at = np.unique(own.hash, return_inverse=True)
                place = np.minimum(np.searchsorted(hashes, distinct), max(0, len(hashes) - 1))
                hit = hashes[place] == distinct if len(hashes) else np.zeros(len(distinct), bool)
                log = np.where(hit, logs[place] if len(logs) else 0.0, 0.0)[at]
                sums = [np.diff(np.r_[0, np.cumsum(v)][own.first]) for v in (hit[at].astype(np.int64), log)]
                before = [batch[name].to_numpy() for name in ("n_known", "__known_log")]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(np.diff(own.first) + 1), *(pa.array(a + b) for a, b in zip(before, sums, strict=True))], names=batch.schema.names)

        found = found.mapInArrow(look_up, found.schema)
        if part + 1 < parts:
            found = found.checkpoint()

    shared = spark.sparkContext.broadcast((model, tokens, np.log10(frequency + kinds + 1)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tokens, weight = shared.value
        for batch in batches:
            stream, ends = tokens.stream(batch, text)
            share = np.r_[0, np.cumsum(weight[stream])]
            share = share[ends] - share[np.r_[0, ends[:-1]]] if len(ends) else share[:0]
            yield batch.append_column("__network_log", pa.array(model.score(stream, ends) / np.log(10) - share if len(ends) else np.empty(0)))

    scored = found.mapInArrow(read, found.withColumn("__network_log", F.lit(0.0)).schema)
    end = float(np.log10(n_texts + 1))
    return scored.select(
        *docs.columns,
        "n_tokens",
        (F.col("n_known") + min(1, n_texts)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("__known_log") + end - F.col("n_tokens") * float(np.log10(total + vocabulary + 1))).alias("base_score"),
        (F.col("__network_log") + F.col("__known_log") + end).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a model of those that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
