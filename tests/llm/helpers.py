"""Small tables that the tests of text operators build."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string"


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    ids = ids if ids is not None else list(range(len(texts)))
    return spark.createDataFrame([(i, t, f"s{k % 3}") for k, (i, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA)


def prose(seed: int, n: int, vocabulary: int = 4000) -> list[str]:
    """Made-up words; the same seed gives the same list."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def edited(words: list[str], every: int, seed: int) -> list[str]:
    """A copy with about one word in ``every`` replaced."""
    draw = random.Random(seed)
    return [f"x{draw.randrange(10**6)}" if draw.randrange(every) == 0 else w for w in words]
