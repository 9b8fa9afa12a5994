"""Align the tokens that two tokenizers make of the same texts, and count which tokens of one match which of the other.

Equal texts are brought together by a shuffle of the full text, so that each distinct text is tokenised and aligned once and
its token pairs count as often as the text occurs. Two tokens are linked where they cover a common byte. The counted pairs
are a translation table between the vocabularies; measures of how well each text follows it are joined to all its copies.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.llm.classes import join_classes
from fxspark.llm.text import byte_slices
from fxspark.session import new_work_dir

#: Pairs of tokens whose counts are broadcast at once; more take several passes over the aligned texts.
BROADCAST_PAIRS = 8 << 20
#: Pairs that a counting task gathers before it adds them up.
GATHERED = 4 << 20
#: Characters after which a long text is cut at the next place where no token can reach across.
PART = 1 << 17
#: Between two words both tokenizers always start a new token.
GAP = re.compile("[A-Za-z] [A-Za-z]")
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class Vocabulary:
    """The bytes of every token, and its id as text with each mark that may follow it."""

    def __init__(self, spelled: list[bytes], inner: str, last: str) -> None:
        self.spelled = spelled
        self.length = np.array([len(s) for s in spelled], np.int64)
        self.written = np.array([f"{i}{mark}" for mark in (inner, last) for i in range(len(spelled))], object)


class ByteTokenizer(Vocabulary):
    """A byte-level BPE tokenizer read from its JSON file. Strings of special tokens are plain text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        # Bytes that print are written as themselves, the others as the characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        spelled = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            spelled[i] = token
        super().__init__(spelled, ",", "|")
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)


class PieceTokenizer(Vocabulary):
    """A sentencepiece model. It puts a space before every text."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        pieces = self.model.id_to_piece(list(ids))
        #: Whether no piece goes on after the start of a word, so that texts may be cut there.
        self.keeps_words = not any("▁" in p.lstrip("▁") for p in pieces)
        super().__init__([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces, strict=True)], ",", ";")

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(byte_path), PieceTokenizer(piece_path)


def _parts(text: str) -> Iterator[str]:
    """A space and the text, cut before words where it is long. Every part starts with a space."""
    text, start = " " + text, 0
    while len(text) - start > PART and (gap := GAP.search(text, start + PART)):
        yield text[start : gap.start() + 1]
        start = gap.start() + 1
    yield text[start:]


class Alignment:
    """Groups and links of the tokens of one text, added up part by part."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer, text: str) -> None:
        self.a, self.b = a, b
        self.sizes = np.zeros(len(MEASURES), np.int64)
        self.digest = sha256()
        self.pairs: list[np.ndarray] = []
        if not text or not all(map(self._add, _parts(text) if b.keeps_words else [" " + text])):
            self.sizes[:] = 0
            self.pairs = []

    def _add(self, part: str) -> bool:
        """Align one part; false if the tokens don't spell it exactly."""
        a, b, raw = self.a.encode(part), self.b.encode(part[1:]), part.encode()
        if b"".join(map(self.a.spelled.__getitem__, a)) != raw or b"".join(map(self.b.spelled.__getitem__, b)) != raw:
            return False
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        end_a, end_b = self.a.length[a].cumsum(), self.b.length[b].cumsum()
        ends = np.union1d(end_a, end_b)
        self.pairs.append(a[np.searchsorted(end_a, ends)] * len(self.b.spelled) + b[np.searchsorted(end_b, ends)])
        common = end_a[np.searchsorted(end_a, end_b).clip(max=len(a) - 1)] == end_b
        groups = end_b[common]
        of_a, of_b = np.searchsorted(groups, end_a), np.searchsorted(groups, end_b)
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = self.a.written[a + len(self.a.spelled) * (groups[of_a] == end_a)]
        written[np.arange(len(b)) + np.searchsorted(of_a, of_b, "right")] = self.b.written[b + len(self.b.spelled) * common]
        text = "".join(written.tolist())[:-1]
        self.digest.update((";" + text if self.sizes[0] else text).encode())
        self.sizes += len(a), len(b), len(groups), len(ends)
        return True

    def row(self) -> tuple:
        pairs, times = np.unique(np.concatenate(self.pairs or [np.empty(0, np.int64)]), return_counts=True)
        return *self.sizes.tolist(), self.digest.hexdigest() if self.pairs else "", pairs.astype("<u8").tobytes(), times.astype("<u4").tobytes()


def _text_key(text: str) -> F.Column:
    return F.unhex(F.sha2(text, 256))


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, *, text: str = "text") -> DataFrame:
    """Each distinct text of ``docs`` once: its ``key`` and number of ``copies``, MEASURES, ``groups_sha256``, and its token pairs.

    A text's ``pairs`` are numbers ``a * size of b's vocabulary + b`` of 8 bytes each, ``times`` the links of each pair, 4 bytes each.
    Texts that are missing or empty are left out, and those that a tokenizer can't spell exactly have no tokens.
    The tokenizers' files must lie under the same paths on all machines.
    """
    distinct = docs.where(F.length(text) > 0).groupBy(F.col(text).alias("text")).agg(F.count("*").alias("copies"))
    types = {"key": pa.binary(), "copies": pa.int64()} | dict.fromkeys(MEASURES, pa.int64()) | {"groups_sha256": pa.string(), "pairs": pa.binary(), "times": pa.binary()}

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(byte_path, piece_path)
        for batch in byte_slices(batches, "text"):
            rows = [Alignment(a, b, t.as_py()).row() for t in batch["text"]]
            columns = [batch["key"], batch["copies"], *zip(*rows, strict=True)]
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    schema = f"key binary, copies long, {' long, '.join(MEASURES)} long, groups_sha256 string, pairs binary, times binary"
    path = new_work_dir(docs.sparkSession, "aligned-texts")
    distinct.select(_text_key("text").alias("key"), "copies", "text").mapInArrow(aligned, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _numbers(column: pa.Array, kind: str) -> np.ndarray:
    """The values of all rows of a packed column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).astype(np.int64)


def _added(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)])
    return pairs[first], np.add.reduceat(links[order], first) if len(first) else links


def count_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """Every linked ``pair`` of tokens, ``a`` and ``b``, with its ``links`` in all texts and whether none of ``b`` has more (``best``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, waiting = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
        for batch in batches:
            sizes = [len(p) // 8 for p in batch["pairs"].to_pylist()]
            pairs.append(_numbers(batch["pairs"], "<u8"))
            links.append(_numbers(batch["times"], "<u4") * np.repeat(batch["copies"].to_numpy(), sizes))
            waiting += len(pairs[-1])
            if waiting > GATHERED:
                both = _added(np.concatenate(pairs), np.concatenate(links))
                if len(both[0]) > GATHERED:
                    yield pa.record_batch(list(both), ["pair", "links"])
                    both = np.empty(0, np.int64), np.empty(0, np.int64)
                pairs, links, waiting = [both[0]], [both[1]], 0
        yield pa.record_batch(list(_added(np.concatenate(pairs), np.concatenate(links))), ["pair", "links"])

    total = aligned.select("copies", "pairs", "times").mapInArrow(counted, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    total = total.select("pair", F.floor(F.col("pair") / size_b).alias("a"), (F.col("pair") % size_b).alias("b"), "links")
    return total.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def _measured(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The aligned texts with ``n_best`` and ``count_sum`` instead of their pairs."""
    spark = aligned.sparkSession
    kept = ["key", "copies", *MEASURES, "groups_sha256"]
    passes = 1 + counts.count() // BROADCAST_PAIRS
    found = []
    for part in range(passes):
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == part).select("pair", "links", "best").orderBy("pair").toArrow()
        shared = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in table.column_names))

        def measured(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known, links, best = shared.value
            for batch in batches:
                sizes = [len(p) // 8 for p in batch["pairs"].to_pylist()]
                row, pairs, times = np.repeat(np.arange(len(sizes)), sizes), _numbers(batch["pairs"], "<u8"), _numbers(batch["times"], "<u4")
                sums = np.zeros((2, len(sizes)), np.int64)
                if len(known):
                    at = np.searchsorted(known, pairs).clip(max=len(known) - 1)
                    times = times * (known[at] == pairs)
                    np.add.at(sums[0], row, times * best[at])
                    np.add.at(sums[1], row, times * links[at])
                yield pa.record_batch([*(batch[c] for c in kept), *sums], [*kept, "n_best", "count_sum"])

        schema = ", ".join(f"{c} {t}" for c, t in aligned.select(kept).dtypes) + ", n_best long, count_sum long"
        found.append(aligned.select(*kept, "pairs", "times").mapInArrow(measured, schema))
    if passes == 1:
        return found[0]
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionAll(more)
    return merged.groupBy(kept).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, *, id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Measures of every row of ``docs``, and the translation table of :func:`count_pairs`.

    The first result has the columns of ``docs`` and, replacing any of the same name: the tokens of each tokenizer (``n_a``,
    ``n_b``), the groups between byte offsets where both end a token (``n_groups``), linked token pairs (``n_links``), links to a
    token's most frequent partner (``n_best``), the sum of the links' corpus counts (``count_sum``) and a digest of the groups
    (``groups_sha256``). All are 0 or empty for a text that is missing, empty, or that a tokenizer can't spell exactly.
    """
    columns = [*MEASURES, "n_best", "count_sum", "groups_sha256"]
    aligned = align_texts(docs, byte_path, piece_path, text=text)
    size_b = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    path = new_work_dir(docs.sparkSession, "token-pairs")
    count_pairs(aligned, size_b).write.parquet(path)
    pairs = docs.sparkSession.read.parquet(path)
    measures = _measured(aligned, pairs).select(F.col("key").alias("__key"), F.col("copies").alias("__copies"), *columns)
    joined = join_classes(docs.drop(*columns).withColumn("__key", _text_key(text)), measures, "__key", id=id, copies="__copies")
    filled = [F.coalesce(c, F.lit("" if c == "groups_sha256" else 0)).alias(c) for c in columns]
    return joined.select(*(c for c in docs.columns if c not in columns), *filled), pairs


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document; ``TOKENIZER_DIR`` names the folder of their files."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return align_tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")[0].drop("text")
