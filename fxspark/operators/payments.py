"""Convert payments in many currencies with the daily rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.joins import lookup
from fxspark.functions.rates import nan_to_null
from fxspark.session import checkpoint_root


def convert_payments(payments: DataFrame, clean: DataFrame) -> DataFrame:
    """Every payment with its amount in the base currency, at the last rate known on its day.

    ``payments`` has event_id, currency_id, day and amount; ``clean`` is the
    clean series, in units per base currency. Null and zero rates don't count.
    No payment is dropped: what can't be known is null, and a NaN amount counts
    as null. The rate is looked up once per currency and day that has payments,
    so the ordering by date never touches the payments themselves.
    """
    checkpoint_root(payments.sparkSession)
    payments = payments.select("event_id", "currency_id", "day", nan_to_null(F.col("amount")).alias("amount"))
    quotes = clean.where(F.col("rate") != 0).select("currency_id", F.col("rate_date").alias("day"), F.struct("rate_date", "rate").alias("quote"))
    asked = payments.where(F.col("currency_id").isNotNull() & F.col("day").isNotNull()).select("currency_id", "day", F.lit(True).alias("asked")).distinct()
    so_far = Window.partitionBy("currency_id").orderBy("day")  # rows of the same day included
    known = (
        quotes.unionByName(asked, allowMissingColumns=True)
        .select(F.struct("currency_id", "day").alias("quoted"), F.max("quote").over(so_far).alias("quote"), "asked")
        .where(F.col("asked") & F.col("quote").isNotNull())
        .select("quoted", "quote")
        .checkpoint()  # the lookup counts these rows before it joins them
    )
    priced = lookup(payments.withColumn("quoted", F.struct("currency_id", "day")), known, "quoted", "left")
    return priced.select("event_id", "currency_id", "day", "amount", "quote.rate_date", "quote.rate", (F.col("amount") / F.col("quote.rate")).alias("amount_usd"))
