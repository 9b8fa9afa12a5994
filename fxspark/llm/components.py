"""Connected components of a graph given as pairs of integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Every round points each id's larger neighbours, then its smaller ones,
    at the smallest id next to it, until each component is a star. Rounds grow with the logarithm of a component's
    width. No list of neighbours is gathered: a hub costs a minimum and a join.
    """
    checkpoint_root(links.sparkSession)

    def pointed(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both if larger else both.where("b < a")
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        kept = (near.where("b > a") if larger else near).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = kept if larger else kept.unionAll(least.select("a", F.col("least").alias("b")))
        return own.where("a <> b").distinct()

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        links = pointed(pointed(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
