"""Join rows to the classes of equal rows that they belong to, when one class may hold a large share of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A class with more than one in ``FREQUENT`` of all rows is spread over ``SPREAD`` keys; there are fewer than ``FREQUENT`` such classes.
FREQUENT, SPREAD = 1000, 64


def join_classes(rows: DataFrame, classes: DataFrame, key: str, *, id: str, copies: str = "copies") -> DataFrame:
    """``rows`` with the columns of ``classes`` whose ``key`` they share; those are null where there is none.

    ``classes`` has each key once, and in ``copies`` the number of rows that belong to it. ``id`` is what tells most rows
    of a class apart.
    """
    total = classes.agg(F.sum(copies)).first()[0] or 0
    frequent = F.col(copies) * FREQUENT > total
    hot = classes.where(frequent).select(key, F.lit(True).alias("__hot"))
    salts = F.when(frequent, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn("__salt", F.when(F.col("__hot"), F.pmod(F.hash(id), F.lit(SPREAD))).otherwise(0))
    return dealt.join(classes.withColumn("__salt", F.explode(salts)), [key, "__salt"], "left").drop("__hot", "__salt")
