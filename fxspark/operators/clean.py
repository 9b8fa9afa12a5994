"""The clean daily series and the simple scans over it.

``rate_history`` is dirty: retried loads repeat rows, corrections repeat a
(currency, date) with a later fetch time, the hot code stores every intraday
poll, and a few rows have null keys or ids missing from the dimension. The
clean series keeps exactly one row per (currency_id, rate_date): the latest
fetch wins, then the larger rate. Every later query starts from it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.functions.rates import latest_fetch, nan_to_null


def keyed_rates(rate_history: DataFrame, date_filter: Column | None = None) -> DataFrame:
    """Rows with both keys present, NaN rates as null, optionally date-filtered.

    The date filter is applied before deduplication: the winner of a
    (currency, date) group depends only on that group's rows, so filtering by
    date first gives the same result and lets the scan skip row groups.
    """
    rows = rate_history.where(F.col("rate_date").isNotNull() & F.col("currency_id").isNotNull())
    if date_filter is not None:
        rows = rows.where(date_filter)
    return rows.select("rate_date", "currency_id", nan_to_null(F.col("rate")).alias("rate"), "fetched_at")


def dedupe_latest(candidates: DataFrame) -> DataFrame:
    """One row per (currency_id, rate_date): latest fetch, then larger rate.

    ``candidates`` has columns rate_date, currency_id, rate, fetched_at. The
    grouping key includes the date, so a hot currency polled all day spreads
    over one group per day, and partial aggregation collapses the polls before
    the shuffle.
    """
    return (
        candidates.groupBy("currency_id", "rate_date")
        .agg(latest_fetch(F.col("fetched_at"), F.col("rate")).alias("w"))
        .select("rate_date", "currency_id", F.col("w.rate").alias("rate"), F.col("w.fetched_at").alias("fetched_at"))
    )


def clean_rates(rate_history: DataFrame, currencies: DataFrame, date_filter: Column | None = None) -> DataFrame:
    """The clean series: rate_date, currency_id, currency, rate, fetched_at.

    Deduplicate first, then attach the code: the join then sees one row per
    currency and day. The dimension join is left to the planner, which
    broadcasts it while its measured size is under the broadcast threshold and
    falls back to a shuffle join beyond it.
    """
    deduped = dedupe_latest(keyed_rates(rate_history, date_filter))
    return deduped.join(currencies.select("currency_id", "currency"), "currency_id").select(
        "rate_date", "currency_id", "currency", "rate", "fetched_at"
    )


def series_scan(clean: DataFrame, codes: Iterable[str] | None = None) -> DataFrame:
    """The clean series of the listed codes (exact text), or of all codes."""
    rows = clean if codes is None else clean.where(F.col("currency").isin(list(codes)))
    return rows.select("rate_date", "currency", "rate")


def currency_list(currencies: DataFrame) -> DataFrame:
    """All known codes, unchanged; the input of each run's request plan."""
    return currencies.select("currency")


def latest_rates(clean: DataFrame) -> DataFrame:
    """Each currency's most recent non-null rate."""
    return (
        clean.where(F.col("rate").isNotNull())
        .groupBy("currency_id", "currency")
        .agg(F.max(F.struct("rate_date", "rate")).alias("l"))
        .select("currency_id", "currency", F.col("l.rate_date").alias("rate_date"), F.col("l.rate").alias("rate"))
    )


CLEAN_RATES_SQL = """
WITH keyed AS (
    SELECT rate_date, currency_id,
           CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate, fetched_at
    FROM rate_history
    WHERE rate_date IS NOT NULL AND currency_id IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY currency_id, rate_date
                                 ORDER BY fetched_at DESC NULLS LAST, rate DESC NULLS LAST) AS rn
    FROM keyed
)
SELECT r.rate_date, r.currency_id, c.currency, r.rate, r.fetched_at
FROM ranked r JOIN currencies c USING (currency_id)
WHERE rn = 1
"""

SERIES_SCAN_SQL = f"SELECT rate_date, currency, rate FROM ({CLEAN_RATES_SQL}) clean"

CURRENCY_LIST_SQL = "SELECT currency FROM currencies"

LATEST_RATES_SQL = f"""
SELECT currency_id, currency, rate_date, rate FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_id ORDER BY rate_date DESC) AS rn
    FROM ({CLEAN_RATES_SQL}) clean WHERE rate IS NOT NULL
) WHERE rn = 1
"""
