"""Dimension lookups that stay balanced when one code holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows (a few tens of MB as a hash table) is broadcast.
MAX_BROADCAST_ROWS = 500_000
# Replicas of the dimension when it is too large to broadcast.
SALT_BUCKETS = 16


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``rows`` to a dimension on ``key`` (inner, left, left_semi or left_anti).

    The dimension's size is checked by counting it. Under the limit it is
    broadcast and no row moves. Beyond it, a plain shuffle join would send all
    rows of a hot key (a code polled all day) to one task, so each row gets a
    salt from a hash of its own columns and the dimension is replicated once
    per salt value: every row still meets exactly one copy of its match, and
    a hot key spreads over ``salt_buckets`` tasks.
    """
    if dimension.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(dimension), key, how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salt_buckets))
    salted = rows.withColumn("_salt", salt)
    replicated = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
