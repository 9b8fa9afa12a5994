"""Find benchmark passages in documents and remove them, or the documents that hold them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.text import ALPHANUMERIC, byte_slices, shingles, utf8, words
from fxspark.session import checkpoint_root

#: Benchmark text whose windows are broadcast at once; a larger benchmark is scanned for in several passes.
PART_BYTES = 4 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
_SPAN = np.dtype([("word", "<i8"), ("word_end", "<i8"), ("byte", "<i8"), ("byte_end", "<i8")])


class Windows:
    """The benchmark's word windows by hash, each with its words and the items that hold it."""

    def __init__(self, items: list[Row], width: int) -> None:
        self.by_hash: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        self.hashes: dict[int, np.ndarray] = {}
        found = defaultdict(list)
        for item, text in items:
            data, offsets = utf8(pa.array([text], pa.string()))
            own = words(data, offsets, ALPHANUMERIC)
            spelled = [w.encode() for w in WORD.findall((text or "").translate(UPPER))]
            n = min(width, len(spelled))
            if n:
                hashes, _ = shingles(own, n)
                found[n].append(hashes)
                for i, h in enumerate(hashes.tolist()):
                    self.by_hash[h][tuple(spelled[i : i + n])].add(str(item))
        for n, hashes in found.items():
            self.hashes[n] = np.unique(np.concatenate(hashes))
        self.by_hash = {h: {w: sorted(ids) for w, ids in at.items()} for h, at in self.by_hash.items()}


def _occurrences(batch: pa.RecordBatch, text: str, windows: Windows) -> tuple[np.ndarray, dict[int, list], dict[int, set[str]]]:
    """Number of words of each row, and the spans and items of rows that hold windows."""
    data, offsets = utf8(batch[text])
    found = words(data, offsets, ALPHANUMERIC)
    spans, items = defaultdict(list), defaultdict(set)
    for n, wanted in windows.hashes.items():
        hashes, first = shingles(found, n)
        slots = np.zeros(1 << 20, bool)
        slots[wanted & np.uint64((1 << 20) - 1)] = True
        near = np.flatnonzero(slots[hashes & np.uint64((1 << 20) - 1)])
        near = near[np.isin(hashes[near], wanted)]
        rows = np.searchsorted(found.first, first[near], side="right") - 1
        for h, i, row in zip(hashes[near].tolist(), first[near].tolist(), rows.tolist(), strict=True):
            spelled = tuple(data[a:b].tobytes().lower() for a, b in zip(found.start[i : i + n], found.end[i : i + n], strict=True))
            if ids := windows.by_hash[h].get(spelled):
                items[row].update(ids)
                spans[row].append((i - found.first[row], i + n - found.first[row], found.start[i] - offsets[row], found.end[i + n - 1] - offsets[row]))
    return np.diff(found.first), spans, items


def _merged(spans: np.ndarray) -> np.ndarray:
    """Maximal runs of hit words."""
    spans = np.sort(spans, order=["word", "word_end"])
    top = np.maximum.accumulate(spans["word_end"])
    new = np.r_[True, spans["word"][1:] > top[:-1]]
    out = spans[new].copy()
    last = np.r_[np.flatnonzero(new)[1:], len(spans)] - 1
    out["word_end"], out["byte_end"] = top[last], np.maximum.accumulate(spans["byte_end"])[last]
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, *, width: int = 13, item: str = "item_id", text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Mark the words of each document that lie in a window of ``width`` consecutive benchmark words.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased. An item with fewer
    words is one window. Adds ``n_words``, ``n_hit``, ``items`` (ids of the items found, as sorted strings)
    and ``spans`` (byte ranges of the runs of hit words), which replace columns of these names. Null and
    empty texts have no words. Benchmark rows without an id take part under the id ``None``.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_hit", "items", "spans")
    items = benchmark.select(item, F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    found = docs.withColumns({"n_words": F.lit(None).cast("long"), "items": F.lit(None).cast("array<string>"), "spans": F.lit(None).cast("binary")})
    for k in range(parts):
        part = spark.sparkContext.broadcast(Windows(items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect(), width))

        def scan(batches: Iterator[pa.RecordBatch], part=part) -> Iterator[pa.RecordBatch]:
            for batch in byte_slices(batches, text):
                n_words, spans, ids = _occurrences(batch, text, part.value)
                known = zip(batch["items"].to_pylist(), batch["spans"].to_pylist(), strict=True)
                both = [(sorted({*(a or []), *ids.get(i, [])}), (b or b"") + np.array(spans.get(i, []), _SPAN).tobytes()) for i, (a, b) in enumerate(known)]
                columns = [pa.array(n_words, pa.int64()), pa.array([a for a, _ in both], pa.list_(pa.string())), pa.array([b for _, b in both], pa.binary())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *columns], names=batch.schema.names)

        found = found.mapInArrow(scan, found.schema)
        if k + 1 < parts:
            checkpoint_root(spark)
            found = found.checkpoint()

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [_merged(np.frombuffer(s, _SPAN)) if s else np.empty(0, _SPAN) for s in batch["spans"].to_pylist()]
            hits = pa.array([int((r["word_end"] - r["word"]).sum()) for r in runs], pa.int64())
            spans = pa.array([[{"start": a, "end": b} for a, b in zip(r["byte"].tolist(), r["byte_end"].tolist(), strict=True)] for r in runs], spans_type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], spans, hits], names=[*batch.schema.names, "n_hit"])

    out = found.withColumns({"spans": F.lit(None).cast("array<struct<start:long,end:long>>"), "n_hit": F.lit(0).cast("long")})
    return found.mapInArrow(summed, out.schema)


def is_contaminated(share: float = 0.05):
    """At least ``share`` of the document's words, and one at least, are benchmark text."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))


def remove_spans(found: DataFrame, text: str = "text") -> DataFrame:
    """Cut the marked spans out of the texts that :func:`find_benchmark` returned."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for t, spans in zip(batch[text].to_pylist(), batch["spans"].to_pylist(), strict=True):
                if spans:
                    raw = t.encode()
                    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(raw)]
                    t = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
                texts.append(t)
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(texts, pa.string()))

    return found.mapInArrow(cut, found.schema)


def decontamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, from which items, and whether that contaminates it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
