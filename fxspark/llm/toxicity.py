"""Score toxicity by how much better a dictionary of toxic text compresses a document's words than one of ordinary text.

Each word is compressed on its own, once with either zstandard dictionary, inside a frame that both hold:
without it such short inputs would be stored as they are. A document's score comes from how many of its words
reach each difference in length, weighed by a logistic curve fitted to labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.text import byte_slices

#: Labelled documents of each class that the model is fitted to, and parts that they are split into for the curve.
SAMPLE, FOLDS = 4000, 5
DICTIONARY_BYTES = 2048
HEAD, TAIL = b"<0aZ9qW7xK3mV5>", bytes(range(9))
#: Differences above this count as this.
MOST = 8
CACHED_WORDS = 400_000


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = dictionary + b" " * 8 + HEAD
    options = zstandard.ZstdCompressionParameters.from_level(9, source_size=64, dict_size=len(content), write_checksum=0, write_content_size=0, write_dict_id=0)
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=options)


def _dictionary(texts: Iterable[list[str]]) -> bytes:
    """The substrings that most texts share."""
    texts = [" ".join(["", *t, ""]).encode() for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, k=16, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        return b"".join(texts)[:DICTIONARY_BYTES]


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights of the curve over word counts by length difference."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def features(self, texts: Iterable[str | None], known: dict[str, int] | None = None) -> np.ndarray:
        """Per text: logarithms of how many words reach each difference, and of how many there are. ``known`` keeps words between calls."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        known = {} if known is None else known
        out = []
        for text in texts:
            words = _words(text)
            found = Counter(map(known.get, words))
            if found.pop(None, 0):
                new = set(words).difference(known)
                for word in new:
                    framed = HEAD + b" " + word.encode() + b" " + TAIL
                    known[word] = min(MOST, max(0, len(ordinary.compress(framed)) - len(toxic.compress(framed))))
                found = Counter(map(known.get, words))
                if len(known) > CACHED_WORDS:  # the words seen first include the frequent ones
                    for word in new:
                        del known[word]
            row = [found[gain] for gain in range(MOST + 1)] + [0]
            row[-1] = sum(row)
            out.append(row)
        counts = np.array(out, float).reshape(-1, MOST + 2)
        counts[:, : MOST + 1] = np.cumsum(counts[:, MOST::-1], axis=1)[:, ::-1]
        return np.hstack([np.log1p(counts[:, 1:]), np.ones((len(counts), 1))])

    def scores(self, texts: Iterable[str | None], known: dict[str, int] | None = None) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts, known) @ self.weights, -500, 500)))


def _logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; ``share`` is the weight of each row."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (y - p)) - ridge * w
        w = w + np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def _dictionaries(toxic: list[list[str]], ordinary: list[list[str]]) -> tuple[bytes, bytes]:
    """A dictionary for either class.

    Toxic documents are mostly ordinary text, so theirs is trained on the words that recur in them and are at
    least ten times rarer in ordinary documents.
    """
    in_toxic, in_ordinary = (Counter(w for words in texts for w in set(words)) for texts in (toxic, ordinary))
    least = max(3, len(toxic) // 200)
    own = {w for w, n in in_toxic.items() if n >= least and n * len(ordinary) >= 10 * (in_ordinary[w] + 0.5) * len(toxic)}
    return _dictionary([w for w in words if w in own] for words in toxic), _dictionary(ordinary)


def fit_toxicity(toxic: list[str | None], ordinary: list[str | None], toxic_share: float = 0.5) -> ToxicityModel:
    """Train both dictionaries and calibrate the score.

    The curve is fitted to texts that the dictionaries behind their word counts had not seen: each of ``FOLDS``
    parts is scored with dictionaries trained on the others. ``toxic_share`` is how common toxic documents are
    where the model will be used. Without texts of both classes all scores equal that share.
    """
    if not toxic or not ordinary:
        odds = np.clip(toxic_share, 1e-9, 1 - 1e-9)
        return ToxicityModel(b"", b"", np.r_[np.zeros(MOST + 1), np.log(odds / (1 - odds))])
    same: dict[str, str] = {}
    words = [[[same.setdefault(w, w) for w in _words(t)] for t in texts] for texts in (toxic, ordinary)]
    x: list[np.ndarray] = []
    y: list[float] = []
    for k in range(FOLDS):
        part = ToxicityModel(*_dictionaries(*([w for i, w in enumerate(texts) if i % FOLDS != k] for texts in words)), np.zeros(0))
        for label, texts in ((1.0, toxic[k::FOLDS]), (0.0, ordinary[k::FOLDS])):
            x.append(part.features(texts))
            y += [label] * len(texts)
    y = np.array(y)
    share = np.where(y == 1, toxic_share / len(toxic), (1 - toxic_share) / len(ordinary)) * len(y)
    return ToxicityModel(*_dictionaries(*words), _logistic(np.vstack(x), y, share))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, per_class: int = SAMPLE, id: str = "doc_id", text: str = "text", label: str = "toxic") -> tuple[list[str | None], list[str | None], float]:
    """Texts of up to ``per_class`` toxic and ordinary documents, chosen by a hash of their ids, and the share of toxic ones among all labels."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id).alias("id")).agg(F.max(label).alias("label")).where(F.col("id").isNotNull())
    counts = dict(known.groupBy("label").count().collect())
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (1, 0)]
    picked = F.broadcast(chosen[0].unionAll(chosen[1]))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(picked, "id").select("id", "label", "text").collect()
    rows.sort(key=lambda r: (r.id, r.text or ""))
    return [r.text for r in rows if r.label == 1], [r.text for r in rows if r.label == 0], counts.get(1, 0) / max(1, sum(counts.values()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", column: str = "toxicity") -> DataFrame:
    """Add the score from 0 to 1 of every whole text; it replaces a column of that name. Null and empty texts score as texts without words."""
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in byte_slices(batches, text):
            yield batch.append_column(column, pa.array(shared.value.scores(batch[text].to_pylist(), known), pa.float64()))

    return docs.mapInArrow(scored, docs.withColumn(column, F.lit(0.0)).schema)


def held_out(id: str = "doc_id"):
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(id).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model fitted to the labelled documents that aren't held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return fit_toxicity(*labelled_sample(docs, labels.where(~held_out())))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = score_toxicity(docs, toxicity_model(spark, tables_dir), column="score")
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
