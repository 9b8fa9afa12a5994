"""Remove passages that documents with smaller ids also hold, found with suffix arrays over the text that may repeat.

Every window of ``length`` bytes has an anchor: the short string in it whose hash is smallest. Equal windows have equal anchors, so only
windows whose anchor occurs in several documents can repeat. Each such stretch of text is sent to the smallest document that holds its
anchor, and there a suffix array over all that arrived finds the equal windows exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.suffix_array import repeated_windows
from fxspark.llm.text import byte_grams, byte_slices, mix, utf8

#: Bytes of an anchor, bytes of text for each part in which anchors are compared, and bytes that one suffix array sorts.
ANCHOR, EXCHANGED_BYTES, SORTED_BYTES = 20, 16 << 20, 2 << 20


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the anchors of all windows that stay inside a row."""
    wide = length - ANCHOR + 1
    hashes = byte_grams(data, ANCHOR)
    if len(hashes) < wide:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = _sliding(hashes, wide, np.minimum)
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, offsets[1:-1], 1)
    rows = np.cumsum(edge)
    least[rows[: len(least)] != rows[length - 1 : length - 1 + len(least)]] = 0  # the window holds the end of a row
    pad = np.zeros(wide - 1, np.uint64)
    at = np.flatnonzero((_sliding(np.concatenate([pad, least, pad]), wide, np.maximum) == hashes) & (hashes > 0))
    return at, hashes[at]


def _shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """For each document with anchors that others hold too: their hashes, and the smallest id that holds each."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = 1 + size // EXCHANGED_BYTES

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", 8 << 20):
            found, rows, done = [], [], 0
            for part in byte_slices([batch], "text"):
                data, offsets = utf8(part["text"])
                at, hashes = anchors(data, offsets, length)
                row = np.searchsorted(offsets, at, side="right") - 1 + done
                done += part.num_rows
                found.append(hashes)
                rows.append(row.astype(np.uint32))
            hashes, rows = np.concatenate(found), np.concatenate(rows)
            slot = (hashes % np.uint64(slots)).astype(np.int64)
            order = np.argsort(slot, kind="stable")
            here, cuts = np.unique(slot[order], return_index=True)
            if len(here):
                blobs = []
                ids, keys = batch["id"].to_numpy(), batch["key"].to_numpy()
                for own in np.split(order, cuts[1:]):
                    held, at = np.unique(rows[own], return_inverse=True)
                    blobs.append(((hashes[own] >> np.uint64(32)).astype(np.uint32).tobytes(), at.astype(np.uint32).tobytes(), ids[held].tobytes(), keys[held].tobytes()))
                yield pa.record_batch([pa.array(here), *(pa.array(c, pa.binary()) for c in zip(*blobs, strict=True))], ["slot", "hashes", "rows", "ids", "keys"])

    def met(table: pa.Table) -> pa.Table:
        columns = {name: [np.frombuffer(b, kind) for b in table[name].to_pylist()] for name, kind in (("hashes", np.uint32), ("rows", np.uint32), ("ids", np.int64), ("keys", np.int64))}
        before = np.cumsum([0, *map(len, columns["ids"])])
        hashes, ids, keys = (np.concatenate(columns[name]) for name in ("hashes", "ids", "keys"))
        rows = np.concatenate([r + b for r, b in zip(columns["rows"], before, strict=False)])
        order = np.lexsort((ids[rows], hashes))
        hashes, rows = hashes[order], rows[order]
        start = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        size = np.diff(np.r_[start, len(hashes)])
        least, most = ids[rows[start]], ids[rows[start + size - 1]]
        shared = np.repeat(least < most, size)
        hashes, rows, home = hashes[shared], rows[shared], np.repeat(least, size)[shared]
        part = (mix(ids.astype(np.uint64)) % np.uint64(slots)).astype(np.int64)
        order = np.lexsort((rows, part[rows]))
        hashes, rows, home = hashes[order], rows[order], home[order]
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]][: len(rows)])
        own, held = rows[first], np.diff(np.r_[first, len(rows)])
        parts, cuts = np.unique(part[own], return_index=True)
        by_row = [[x.tobytes() for x in np.split(c, cuts[1:])][: len(parts)] for c in (ids[own], keys[own], held)]
        by_anchor = [[x.tobytes() for x in np.split(c, first[cuts[1:]])][: len(parts)] for c in (hashes, home)]
        return pa.table([pa.array(parts), *(pa.array(c, pa.binary()) for c in by_row + by_anchor)], ["part", "ids", "keys", "held", "hashes", "homes"])

    def gathered(table: pa.Table) -> pa.Table:
        kinds = {"ids": np.int64, "keys": np.int64, "held": np.int64, "hashes": np.uint32, "homes": np.int64}
        ids, keys, held, hashes, homes = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items())
        order = np.lexsort((keys, ids))
        new = np.r_[True, (ids[order[1:]] != ids[order[:-1]]) | (keys[order[1:]] != keys[order[:-1]])]
        row = np.empty(len(order), np.int64)
        row[order] = np.cumsum(new) - 1
        rows = np.repeat(row, held)
        own, order = order[new], np.lexsort((homes, hashes, rows))
        same = (rows[order[1:]] == rows[order[:-1]]) & (hashes[order[1:]] == hashes[order[:-1]]) & (homes[order[1:]] == homes[order[:-1]])
        order = order[np.r_[True, ~same]]
        cuts = np.searchsorted(rows[order], np.arange(1, len(own)))
        blobs = [pa.array([x.tobytes() for x in np.split(c[order], cuts)], pa.binary()) for c in (hashes, homes)]
        return pa.table([pa.array(ids[own]), pa.array(keys[own]), *blobs], ["id", "key", "hashes", "homes"])

    packed = texts.mapInArrow(dealt, "slot long, hashes binary, rows binary, ids binary, keys binary")
    found = packed.groupBy("slot").applyInArrow(met, "part long, ids binary, keys binary, held binary, hashes binary, homes binary")
    return found.groupBy("part").applyInArrow(gathered, "id long, key long, hashes binary, homes binary")


def _runs(starts: np.ndarray, length: int, joined: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The stretches that windows of this length from sorted starts cover, where starts up to ``joined`` apart (else: ``length``) make one."""
    new = np.flatnonzero(np.r_[True, starts[1:] > starts[:-1] + (joined or length)])
    return starts[new], starts[np.r_[new[1:], len(starts)] - 1] + length


class _Arrived:
    """Text that arrived so far, by home: what no smaller document holds is kept to compare with what comes later."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.home: int | None = None
        self.kept: list[tuple[int, np.ndarray]] = []
        self.new: list[tuple[int, int, int, int, np.ndarray]] = []
        self.copies: dict[bytes, int] = {}
        self.size = 0

    def add(self, home: int, id: int, key: int, start: int, piece: bytes) -> list[tuple[int, int, int, int]]:
        """Take a piece in; one that a smaller document sent before is covered as a whole."""
        # What is kept of a home is dropped when the next one begins, so its last pieces are compared before.
        out = self.covered() if self.size >= SORTED_BYTES or (home != self.home and self.kept and self.new) else []
        if home != self.home:  # equal windows have one home, so later pieces don't need what is kept of the last one
            self.home, self.kept = home, []
            if not self.new:
                self.copies = {}
        if self.copies.setdefault(piece, id) < id:
            return [*out, (id, key, start, start + len(piece))]
        self.new.append((home, id, key, start, np.frombuffer(piece, np.uint8)))
        self.size += len(piece)
        return out

    def covered(self) -> list[tuple[int, int, int, int]]:
        """Sort the suffixes of all homes at once, and return the spans of new pieces whose windows start in a smaller document."""
        texts = [*(k[1] for k in self.kept), *(n[4] for n in self.new)]
        starts, groups = repeated_windows(texts, self.length)
        edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
        text = np.searchsorted(edges, starts, side="right") - 1
        owners = np.array([*(k[0] for k in self.kept), *(n[1] for n in self.new)], np.int64)
        out, gone = [], starts[:0]
        if len(starts):
            new = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            first = np.repeat(np.minimum.reduceat(owners[text], new), np.diff(np.r_[new, len(groups)]))
            gone = np.sort(starts[(owners[text] > first)])
        cuts = np.searchsorted(gone, edges)
        for k, (home, id, key, start, piece) in enumerate(self.new, len(self.kept)):
            own = gone[cuts[k] : cuts[k + 1]] - edges[k]
            if len(own):
                out += [(id, key, start + a, start + b) for a, b in zip(*(x.tolist() for x in _runs(own, self.length)), strict=True)]
            if home == self.home:
                left = np.flatnonzero(np.bincount(own, minlength=len(piece) - self.length + 1) == 0)
                if len(left):
                    self.kept += [(id, piece[a:b]) for a, b in zip(*_runs(left, self.length, joined=1), strict=True)]
        self.new, self.size = [], 0
        return out


def _with_found(dealt: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """``dealt`` with what was found for each row. As a left join of all its columns this reads the same shuffled rows every time."""
    named = found.select(F.col("id").alias("__own_id"), F.col("key").alias("__own_key"), *(F.col(c).alias(f"__{c}") for c in columns))
    return dealt.join(named, (F.col("__id") == F.col("__own_id")) & (F.col("__key") == F.col("__own_key")), "left").drop("__own_id", "__own_key")


def repeated_spans(keyed: DataFrame, dealt: DataFrame, *, length: int, text: str) -> DataFrame:
    """``id``, ``key`` and ``spans``: byte ranges covered by windows that also start in a document with a smaller id.

    ``keyed`` has the columns ``__id`` and ``__key`` (hash of the text); ``dealt`` has the same rows, partitioned by these.
    """
    texts = keyed.where(F.col("__id").isNotNull() & (F.octet_length(text) >= length)).select(F.col("__id").alias("id"), F.col("__key").alias("key"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices((b.filter(b["__hashes"].is_valid()) for b in batches), text):
            data, offsets = utf8(batch[text])
            at, hashes = anchors(data, offsets, length)
            first, out = np.searchsorted(at, offsets), []
            hashes = (hashes >> np.uint64(32)).astype(np.uint32)
            for k, (own_id, key, shared, homes) in enumerate(zip(*(batch[c].to_pylist() for c in ("__id", "__key", "__hashes", "__homes")), strict=True)):
                shared, homes = np.frombuffer(shared, np.uint32), np.frombuffer(homes, np.int64)
                own, own_hashes = at[first[k] : first[k + 1]], hashes[first[k] : first[k + 1]]
                near = np.searchsorted(shared, own_hashes)
                found = np.searchsorted(shared, own_hashes, side="right") - near  # several where different anchors have one short hash
                own = np.repeat(own, found)
                home = homes[np.repeat(near - np.cumsum(found) + found, found) + np.arange(len(own))]
                for h in np.unique(home).tolist():
                    starts, ends = _runs(np.maximum(own[home == h] - (length - ANCHOR), offsets[k]), 2 * length - ANCHOR)
                    for a, b in zip(starts.tolist(), np.minimum(ends, offsets[k + 1]).tolist(), strict=True):
                        if b - a >= length:
                            out.append((h, own_id, key, a - int(offsets[k]), data[a:b].tobytes()))
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], ["home", "id", "key", "start", "piece"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrived = _Arrived(length)
        kind = pa.schema([(c, pa.int64()) for c in ("id", "key", "start", "end")])
        for batch in batches:
            out: list[tuple[int, int, int, int]] = []
            for piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out += arrived.add(*piece)
            if out:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=kind)
        if out := arrived.covered():
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=kind)

    pieces = _with_found(dealt, _shared_anchors(texts, length), "hashes", "homes").mapInArrow(cut, "home long, id long, key long, start long, piece binary")
    spans = pieces.repartition("home").sortWithinPartitions("home", "id").mapInArrow(compared, "id long, key long, start long, end long")
    return spans.groupBy("id", "key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, *, length: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Texts count as UTF-8; strings are judged on the input and never cross documents. Adds ``kept`` (binary: what is left may
    start or end inside a character), ``n_bytes``, ``n_removed`` and ``spans``, the maximal removed byte ranges; these replace columns of
    the same names. Ids are integers. A null text is empty. Rows that share an id don't cover each other; a row without one stays whole.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "spans")
    keyed = docs.withColumns({"__id": F.col(id).cast("long"), "__key": F.xxhash64(text)})
    dealt = keyed.repartition("__id", "__key")
    joined = _with_found(dealt, repeated_spans(keyed, dealt, length=length, text=text), "spans")
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            for t, spans in zip(batch[text].to_pylist(), batch["__spans"].to_pylist(), strict=True):
                raw, merged = (t or "").encode(), []
                for s in spans or ():
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(dict(s))
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                runs.append(merged)
            added = [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, span_type)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *added], names=[*batch.schema.names[:-3], "kept", "n_bytes", "n_removed", "spans"])

    added = {"kept": F.lit(b""), "n_bytes": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "spans": F.lit(None).cast("array<struct<start:long,end:long>>")}
    return joined.mapInArrow(cut, docs.withColumns(added).schema)


def repeat_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and spans removed from every document, with a digest of what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
