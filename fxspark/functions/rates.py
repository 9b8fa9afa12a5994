"""Rate value helpers: NaN handling and the latest-fetch-wins rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(rate: Column) -> Column:
    """A NaN rate counts as missing, as pandas would treat it."""
    return F.nanvl(rate, F.lit(None).cast("double"))


def latest_fetch(fetched_at: Column, rate: Column) -> Column:
    """Aggregate that keeps the winning quote of a (currency, date) group.

    The latest ``fetched_at`` wins, a null fetch time being older than any
    value; among equal fetch times the larger rate wins, null lowest. Struct
    comparison orders nulls first, which is exactly this rule. The aggregate is
    associative, so it runs partially on the map side and the same rule can
    merge a store with new candidates in any order.
    """
    return F.max(F.struct(fetched_at.alias("fetched_at"), rate.alias("rate")))
