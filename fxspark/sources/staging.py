"""The staging load: typing staged payload rows for the rate store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.functions.dates import strict_iso_date
from fxspark.functions.joins import lookup
from fxspark.functions.rates import nan_to_null


def _checked(staged_rates: DataFrame, currencies: DataFrame) -> DataFrame:
    known = currencies.select("currency", "currency_id")
    return lookup(staged_rates.withColumn("rate_date", strict_iso_date(F.col("date"))), known, "currency", "left")


def resolve_staged_rates(staged_rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Staged rows with an exact YYYY-MM-DD date and a known code, typed for loading."""
    ok = _checked(staged_rates, currencies).where(F.col("rate_date").isNotNull() & F.col("currency_id").isNotNull())
    return ok.select(
        "run_date", "rate_date", "currency_id", "currency", nan_to_null(F.col("rates")).alias("rate"), "fetched_at"
    )


def staged_rejects(staged_rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Staged rows a load leaves out: 'bad_date' first, else 'unknown_currency'."""
    checked = _checked(staged_rates, currencies)
    bad = checked.where(F.col("rate_date").isNull() | F.col("currency_id").isNull())
    return bad.select(
        "run_date",
        "currency",
        "date",
        "fetched_at",
        F.when(F.col("rate_date").isNull(), "bad_date").otherwise("unknown_currency").alias("reason"),
    )


_DATE_OK = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"

RESOLVE_STAGED_RATES_SQL = f"""
SELECT s.run_date, CAST(try_strptime(s.date, '%Y-%m-%d') AS DATE) AS rate_date, c.currency_id, c.currency,
       CASE WHEN isnan(s.rates) OR s.rates::VARCHAR = 'nan' THEN NULL ELSE s.rates END AS rate, s.fetched_at
FROM staged_rates s JOIN currencies c ON c.currency = s.currency
WHERE coalesce({_DATE_OK}, false)
"""

STAGED_REJECTS_SQL = f"""
SELECT run_date, currency, date, fetched_at,
       CASE WHEN NOT coalesce({_DATE_OK}, false) THEN 'bad_date' ELSE 'unknown_currency' END AS reason
FROM staged_rates
WHERE NOT coalesce({_DATE_OK}, false) OR currency NOT IN (SELECT currency FROM currencies)
"""
