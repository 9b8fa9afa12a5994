"""Consecutive surrogate ids, numbered in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_ids(df: DataFrame, order: list[Column], start: Column | int, name: str = "id", partitions: int = 8) -> DataFrame:
    """Number the rows of ``df`` start, start + 1, ... in ``order``.

    Rows are range-partitioned on the order, each range is counted, and the
    counts (one row per range) give each range its offset; rows are then
    numbered within their range. No step gathers all rows in one task. The
    partitioned frame is checkpointed so a recomputed task sees the same
    ranges.
    """
    keyed = df.repartitionByRange(partitions, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    counts = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # The offsets frame has one row per range partition, a fixed small number.
    numbered = keyed.join(F.broadcast(offsets), "_range").withColumn(
        name, (start_col + F.coalesce(F.col("_before"), F.lit(0)) + within - 1).cast("long")
    )
    return numbered.drop("_range", "_before")
