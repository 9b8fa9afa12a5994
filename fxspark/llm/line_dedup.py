"""Remove lines that many documents share, keeping each in one document.

Two Bloom filters over all lines, one for keys seen once and one for keys seen
again, let a second pass send only suspected repeats to an exact count. The
filters grow with the corpus up to ``MAX_BITS``; beyond it more lines are
suspected and counted, and the result stays exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.text import byte_slices, mix

#: Most bits in one filter (128 MB), and bits in each part of it that one task merges.
MAX_BITS, PART_BITS = 1 << 30, 1 << 23
#: Text that is split into lines at once.
SPLIT_BYTES = 4 << 20
BLANK = " \t\n\x0b\x0c\r"


def line_keys(text: str | None, min_chars: int) -> Iterator[tuple[str, bytes | None]]:
    """Each line with its key, the stripped line with A-Z lower-cased, or None where that is too short."""
    for line in (text or "").split("\n"):
        key = line.strip(BLANK)
        yield line, key.encode().lower() if len(key) >= min_chars else None


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two positions in the filter for every hash."""
    return np.concatenate([hashes, mix(hashes)]) & np.uint64(bits - 1)


def _filter_bits(docs: DataFrame, text: str) -> int:
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return min(MAX_BITS, max(PART_BITS, 1 << math.ceil(math.log2(size / 8 + 1))))


def _seen_again(docs: DataFrame, text: str, min_chars: int, bits: int) -> np.ndarray:
    """The filter of keys that at least two documents hold, one bit a position."""

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, text, SPLIT_BYTES):
            own = [{xxhash.xxh3_64_intdigest(k) for _, k in line_keys(t, min_chars) if k} for t in batch[0].to_pylist()]
            hashes = np.fromiter((h for keys in own for h in keys), np.uint64)
            hashes, counts = np.unique(hashes, return_counts=True)
            once, twice = np.unique(_probes(hashes, bits)), np.unique(_probes(hashes[counts > 1], bits))
            parts = np.unique(once // np.uint64(PART_BITS))
            ranges = [np.searchsorted(x, [parts * np.uint64(PART_BITS), (parts + np.uint64(1)) * np.uint64(PART_BITS)]) for x in (once, twice)]
            local = [(x % np.uint64(PART_BITS)).astype(np.uint32) for x in (once, twice)]
            yield pa.record_batch(
                [pa.array(parts.astype(np.int64)), *(pa.array([x[a:b].tobytes() for a, b in r.T], pa.binary()) for x, r in zip(local, ranges, strict=True))],
                ["part", "once", "twice"],
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, *found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = filters.setdefault(part, (np.zeros(PART_BITS, bool), np.zeros(PART_BITS, bool)))
                here, again = (np.frombuffer(x, np.uint32) for x in found)
                twice[here[once[here]]] = True
                twice[again] = True
                once[here] = True
        for part, (_, twice) in filters.items():
            yield pa.record_batch([pa.array([part]), pa.array([np.packbits(twice).tobytes()])], ["part", "bits"])

    parts = (
        docs.select(text)
        .mapInArrow(positions, "part long, once binary, twice binary")
        .repartition(bits // PART_BITS, "part")
        .mapInArrow(merged, "part long, bits binary")
    )
    out = np.zeros(bits // 8, np.uint8)
    for part, found in parts.toLocalIterator():
        out[part * PART_BITS // 8 : (part + 1) * PART_BITS // 8] = np.frombuffer(found, np.uint8)
    return out


def dedup_lines(docs: DataFrame, *, min_chars: int = 20, min_docs: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop lines whose key at least ``min_docs`` documents hold, except in the document with the largest id.

    Returns the input with ``text`` cut, plus ``n_lines`` (before) and ``n_dropped``, which replace columns
    of these names. Lines end at ``\\n``; a null or empty text is one empty line. Keys shorter than
    ``min_chars`` code points always stay. Rows that share an id count as one document; rows without an id
    are returned whole and count for nothing.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    known = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text"))
    bits = _filter_bits(docs, text)
    again = spark.sparkContext.broadcast(_seen_again(known, "text", min_chars, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SPLIT_BYTES):
            rows, keys = [], []
            for i, t in enumerate(batch["text"].to_pylist()):
                own = {k for _, k in line_keys(t, min_chars) if k}
                rows += [i] * len(own)
                keys += own
            at = _probes(np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)), bits)
            hit = (again.value[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1
            hit = np.flatnonzero(hit[: len(keys)] & hit[len(keys) :])
            yield pa.record_batch([batch["id"].take(pa.array(np.array(rows, np.int64)[hit])), pa.array([_digest(keys[i]) for i in hit], pa.binary())], ["id", "key"])

    id_type = dict(docs.dtypes)[id]
    held = known.mapInArrow(suspects, f"id {id_type}, key binary").distinct()
    repeated = held.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs)
    drops = held.join(repeated, "key").where(F.col("id") < F.col("keeper")).groupBy("id").agg(F.collect_list("key").alias("__drop"))
    joined = docs.join(drops.withColumnRenamed("id", "__id"), F.col(id) == F.col("__id"), "left").drop("__id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, text, SPLIT_BYTES):
            texts, lines, dropped = [], [], []
            for t, drop in zip(batch[text].to_pylist(), batch["__drop"].to_pylist(), strict=True):
                n = (t or "").count("\n") + 1
                if drop:
                    drop = set(drop)
                    kept = [line for line, key in line_keys(t, min_chars) if not key or _digest(key) not in drop]
                    t = "\n".join(kept)
                    dropped.append(n - len(kept))
                else:
                    dropped.append(0)
                texts.append(t)
                lines.append(n)
            batch = batch.set_column(batch.schema.get_field_index(text), text, pa.array(texts, pa.string()))
            yield batch.drop_columns(["__drop"]).append_column("n_lines", pa.array(lines, pa.int64())).append_column("n_dropped", pa.array(dropped, pa.int64()))

    schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(cut, schema)


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
