"""Data-quality reports over the stored tables.

The source database enforced primary keys, unique codes and foreign keys; a
Parquet store does not, so these audits report what those constraints would
have rejected. Every report is a grouped aggregate whose key includes the
rate date where the hot code is involved, so partial aggregation collapses
its intraday polls before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import utc_date
from fxspark.functions.rates import nan_to_null

# Checked keys per table, as (table name, key columns).
CHECKED_KEYS = (
    ("currencies", ("currency_id",)),
    ("currencies", ("currency",)),
    ("rate_history", ("rate_id",)),
    ("rate_history", ("currency_id", "rate_date")),
    ("forecast_log", ("forecast_id",)),
    ("forecast_log", ("run_date", "currency_id")),
)


def audit_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and duplicate violations of each checked key.

    One grouped pass per key: grouping keeps rows with a null key column in
    groups of their own, so the same aggregate yields the duplicate groups
    and, summed over its null-keyed groups, the null count.
    """
    reports = []
    for table, cols in CHECKED_KEYS:
        grouped = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        any_null = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in cols])
        key_text = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        label = [F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns")]
        nulls = grouped.where(any_null).agg(F.sum("rows").alias("rows")).where(F.col("rows").isNotNull()).select(
            *label, F.lit("null").alias("rule"), F.lit(None).cast("string").alias("key_value"), "rows"
        )
        dups = grouped.where(~any_null & (F.col("rows") > 1)).select(
            *label, F.lit("duplicate").alias("rule"), key_text.alias("key_value"), "rows"
        )
        reports += [nulls, dups]
    return reduce(DataFrame.unionByName, reports)


def audit_orphans(currencies: DataFrame, rate_history: DataFrame, forecast_log: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Rows whose currency reference is missing from the dimension."""
    ids = currencies.select("currency_id")
    codes = currencies.select("currency")

    def missing(name: str, df: DataFrame, key: str, known: DataFrame) -> DataFrame:
        # Counted before the join, so a reference shared by many rows moves as one.
        counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        absent = counted.join(known, key, "left_anti")
        return absent.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("reference"), "rows")

    rates = missing("rate_history", rate_history, "currency_id", ids)
    forecasts = missing("forecast_log", forecast_log, "currency_id", ids)
    return rates.unionByName(forecasts).unionByName(missing("staged_rates", staged_rates, "currency", codes))


def duplicate_rates_report(rate_history: DataFrame) -> DataFrame:
    """Spread of each (currency, date) stored more than once.

    Two levels: grouping first by the whole (rate, fetched_at) pair collapses
    exact repeats on the map side and counts distinct pairs as groups (Spark
    groups NaN with NaN and null with null), leaving a single distinct count
    for the second level.
    """
    keyed = rate_history.where(F.col("currency_id").isNotNull() & F.col("rate_date").isNotNull())
    per_pair = keyed.groupBy("currency_id", "rate_date", "rate", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    rate = nan_to_null(F.col("rate"))
    return (
        per_pair.groupBy("currency_id", "rate_date")
        .agg(
            F.sum("n").alias("rows"),
            F.count_distinct(rate).alias("distinct_rates"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
            F.count(F.lit(1)).alias("distinct_pairs"),
        )
        .where("rows > 1")
        .select(
            "currency_id",
            "rate_date",
            "rows",
            "distinct_rates",
            "min_rate",
            "max_rate",
            (F.col("rows") - F.col("distinct_pairs")).alias("exact_repeats"),
        )
    )


def series_coverage(rate_history: DataFrame, currencies: DataFrame) -> DataFrame:
    """Span, rows, gaps and null rates of each dimension currency's history.

    Two-level aggregation: first per (currency, day), which collapses intraday
    polls of a hot code on the map side, then per currency.
    """
    rate = nan_to_null(F.col("rate"))
    per_day = (
        rate_history.where(F.col("currency_id").isNotNull() & F.col("rate_date").isNotNull())
        .groupBy("currency_id", "rate_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(rate.isNull(), 1)).alias("null_rates"))
    )
    per_currency = per_day.groupBy("currency_id").agg(
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        F.count(F.lit(1)).alias("days_with_rows"),
        F.sum("rows").alias("rows"),
        F.sum("null_rates").alias("null_rates"),
    )
    joined = currencies.select("currency_id", "currency").join(per_currency, "currency_id", "left")
    return joined.select(
        "currency_id",
        "currency",
        "first_date",
        "last_date",
        F.coalesce("days_with_rows", F.lit(0)).cast("long").alias("days_with_rows"),
        (F.datediff("last_date", "first_date") + 1 - F.col("days_with_rows")).cast("long").alias("missing_days"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("null_rates", F.lit(0)).cast("long").alias("null_rates"),
    )


def late_arrivals(rate_history: DataFrame, min_days: int = 2) -> DataFrame:
    """Rows fetched at least ``min_days`` UTC calendar days after their date (map-only)."""
    late = F.datediff(utc_date(F.col("fetched_at")), F.col("rate_date"))
    return (
        rate_history.where(F.col("rate_date").isNotNull() & F.col("fetched_at").isNotNull())
        .select("rate_id", "currency_id", "rate_date", "fetched_at", late.alias("days_late"))
        .where(F.col("days_late") >= min_days)
    )


def daily_poll_summary(rate_history: DataFrame) -> DataFrame:
    """Quotes per currency and day: count, first, last, least and greatest rate."""
    rate = nan_to_null(F.col("rate"))
    return (
        rate_history.where(F.col("currency_id").isNotNull() & F.col("rate_date").isNotNull())
        .groupBy("currency_id", "rate_date")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.min(F.struct(F.col("fetched_at"), F.col("rate_id"), rate.alias("rate"))).alias("first"),
            F.max(F.struct(F.col("fetched_at"), rate.alias("rate"))).alias("last"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
        )
        .select(
            "currency_id",
            "rate_date",
            "polls",
            F.col("first.rate").alias("first_rate"),
            F.col("last.rate").alias("last_rate"),
            "min_rate",
            "max_rate",
        )
    )


def approx_distinct_series_per_day(rate_history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the currencies stored per day (rsd 1%)."""
    return (
        rate_history.where(F.col("currency_id").isNotNull() & F.col("rate_date").isNotNull())
        .groupBy("rate_date")
        .agg(F.approx_count_distinct("currency_id", rsd).alias("series"))
    )


def approx_rate_median(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of each currency's non-null clean rates."""
    return (
        clean.where(F.col("rate").isNotNull())
        .groupBy("currency_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx("rate", 0.5, accuracy).alias("median_rate"))
    )


def stale_forecast_repeats(forecast_log: DataFrame) -> DataFrame:
    """Targets the forecast log holds more than once.

    Most targets are held once. They are dropped first, by a sort that can spill,
    so the costly distinct counts see only the repeats. The first level then
    groups whole (run_date, rate) pairs, and distinct pairs are counted as groups.
    """
    held = F.count(F.lit(1)).over(Window.partitionBy("currency_id", "date"))
    repeats = forecast_log.select("currency_id", "date", "run_date", "rate").withColumn("held", held).where("held > 1")
    per_pair = repeats.groupBy("currency_id", "date", "run_date", "rate").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("currency_id", "date")
        .agg(
            F.sum("n").alias("rows"),
            F.count_distinct("run_date").alias("runs"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            F.count_distinct("rate").alias("distinct_rates"),
            F.count(F.lit(1)).alias("distinct_pairs"),
        )
        .select(
            "currency_id",
            "date",
            "rows",
            "runs",
            "first_run",
            "last_run",
            "distinct_rates",
            (F.col("rows") - F.col("distinct_pairs")).alias("duplicate_appends"),
        )
    )


def latest_forecast_per_target(forecast_log: DataFrame) -> DataFrame:
    """Per (currency, target date), the forecast of the latest run."""
    return (
        forecast_log.groupBy("currency_id", "date")
        .agg(F.max(F.struct("run_date", "forecast_id", "rate")).alias("l"))
        .select("currency_id", "date", "l.run_date", "l.forecast_id", "l.rate")
    )


AUDIT_KEYS_SQL = """
SELECT 'currencies' AS table_name, 'currency_id' AS key_columns, 'null' AS rule, NULL::VARCHAR AS key_value, count(*) AS rows
FROM currencies WHERE currency_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'currencies', 'currency_id', 'duplicate', currency_id::VARCHAR, count(*) FROM currencies
WHERE currency_id IS NOT NULL GROUP BY currency_id HAVING count(*) > 1
UNION ALL SELECT 'currencies', 'currency', 'null', NULL, count(*) FROM currencies WHERE currency IS NULL HAVING count(*) > 0
UNION ALL SELECT 'currencies', 'currency', 'duplicate', currency, count(*) FROM currencies
WHERE currency IS NOT NULL GROUP BY currency HAVING count(*) > 1
UNION ALL SELECT 'rate_history', 'rate_id', 'null', NULL, count(*) FROM rate_history WHERE rate_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'rate_history', 'rate_id', 'duplicate', rate_id::VARCHAR, count(*) FROM rate_history
WHERE rate_id IS NOT NULL GROUP BY rate_id HAVING count(*) > 1
UNION ALL SELECT 'rate_history', 'currency_id,rate_date', 'null', NULL, count(*) FROM rate_history
WHERE currency_id IS NULL OR rate_date IS NULL HAVING count(*) > 0
UNION ALL SELECT 'rate_history', 'currency_id,rate_date', 'duplicate', currency_id::VARCHAR || '|' || strftime(rate_date, '%Y-%m-%d'), count(*)
FROM rate_history WHERE currency_id IS NOT NULL AND rate_date IS NOT NULL GROUP BY currency_id, rate_date HAVING count(*) > 1
UNION ALL SELECT 'forecast_log', 'forecast_id', 'null', NULL, count(*) FROM forecast_log WHERE forecast_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'forecast_log', 'forecast_id', 'duplicate', forecast_id::VARCHAR, count(*) FROM forecast_log
WHERE forecast_id IS NOT NULL GROUP BY forecast_id HAVING count(*) > 1
UNION ALL SELECT 'forecast_log', 'run_date,currency_id', 'null', NULL, count(*) FROM forecast_log
WHERE run_date IS NULL OR currency_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'forecast_log', 'run_date,currency_id', 'duplicate', strftime(run_date, '%Y-%m-%d') || '|' || currency_id::VARCHAR, count(*)
FROM forecast_log WHERE run_date IS NOT NULL AND currency_id IS NOT NULL GROUP BY run_date, currency_id HAVING count(*) > 1
"""

AUDIT_ORPHANS_SQL = """
SELECT 'rate_history' AS table_name, currency_id::VARCHAR AS reference, count(*) AS rows FROM rate_history
WHERE currency_id IS NOT NULL AND currency_id NOT IN (SELECT currency_id FROM currencies) GROUP BY currency_id
UNION ALL
SELECT 'forecast_log', currency_id::VARCHAR, count(*) FROM forecast_log
WHERE currency_id IS NOT NULL AND currency_id NOT IN (SELECT currency_id FROM currencies) GROUP BY currency_id
UNION ALL
SELECT 'staged_rates', currency, count(*) FROM staged_rates
WHERE currency NOT IN (SELECT currency FROM currencies) GROUP BY currency
"""

DUPLICATE_RATES_REPORT_SQL = """
SELECT currency_id, rate_date, count(*) AS rows,
       count(DISTINCT CASE WHEN NOT isnan(rate) THEN rate END) AS distinct_rates,
       min(CASE WHEN NOT isnan(rate) THEN rate END) AS min_rate,
       max(CASE WHEN NOT isnan(rate) THEN rate END) AS max_rate,
       count(*) - count(DISTINCT {'r': rate, 'f': fetched_at}) AS exact_repeats
FROM rate_history WHERE currency_id IS NOT NULL AND rate_date IS NOT NULL
GROUP BY currency_id, rate_date HAVING count(*) > 1
"""

SERIES_COVERAGE_SQL = """
WITH h AS (SELECT * FROM rate_history WHERE currency_id IS NOT NULL AND rate_date IS NOT NULL),
g AS (SELECT currency_id, min(rate_date) AS first_date, max(rate_date) AS last_date,
             count(DISTINCT rate_date) AS days_with_rows, count(*) AS rows,
             count(*) FILTER (WHERE rate IS NULL OR isnan(rate)) AS null_rates
      FROM h GROUP BY currency_id)
SELECT c.currency_id, c.currency, g.first_date, g.last_date, coalesce(g.days_with_rows, 0) AS days_with_rows,
       (g.last_date - g.first_date + 1 - g.days_with_rows)::BIGINT AS missing_days,
       coalesce(g.rows, 0) AS rows, coalesce(g.null_rates, 0) AS null_rates
FROM currencies c LEFT JOIN g USING (currency_id)
"""

LATE_ARRIVALS_SQL = """
SELECT rate_id, currency_id, rate_date, fetched_at,
       (CAST(timezone('UTC', fetched_at) AS DATE) - rate_date)::INTEGER AS days_late
FROM rate_history
WHERE rate_date IS NOT NULL AND fetched_at IS NOT NULL
  AND CAST(timezone('UTC', fetched_at) AS DATE) - rate_date >= 2
"""

DAILY_POLL_SUMMARY_SQL = """
WITH h AS (SELECT currency_id, rate_date, rate_id, fetched_at,
                  CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate
           FROM rate_history WHERE currency_id IS NOT NULL AND rate_date IS NOT NULL),
o AS (SELECT *,
        row_number() OVER (PARTITION BY currency_id, rate_date ORDER BY fetched_at ASC NULLS FIRST, rate_id ASC) AS fr,
        row_number() OVER (PARTITION BY currency_id, rate_date ORDER BY fetched_at DESC NULLS LAST, rate DESC NULLS LAST) AS lr
      FROM h)
SELECT currency_id, rate_date, count(*) AS polls,
       max(CASE WHEN fr = 1 THEN rate END) AS first_rate,
       max(CASE WHEN lr = 1 THEN rate END) AS last_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM o GROUP BY currency_id, rate_date
"""

STALE_FORECAST_REPEATS_SQL = """
SELECT currency_id, date, count(*) AS rows, count(DISTINCT run_date) AS runs,
       min(run_date) AS first_run, max(run_date) AS last_run,
       count(DISTINCT rate) AS distinct_rates,
       count(*) - count(DISTINCT {'d': run_date, 'r': rate}) AS duplicate_appends
FROM forecast_log GROUP BY currency_id, date HAVING count(*) > 1
"""

LATEST_FORECAST_PER_TARGET_SQL = """
SELECT currency_id, date, run_date, forecast_id, rate FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_id, date ORDER BY run_date DESC, forecast_id DESC) AS rn
    FROM forecast_log
) WHERE rn = 1
"""


def forecast_coverage(forecast_log: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per run date of the forecast log: rows written, currencies covered, stale
    rows (target other than the next day) and the share of the dimension covered.

    The dimension size is one scalar, so the per-run aggregate needs no join.
    """
    dimension = currencies.agg(F.count(F.lit(1))).scalar()
    per_run = forecast_log.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("currency_id").alias("currencies"),
        F.count(F.when(F.col("date") != F.date_add("run_date", 1), 1)).alias("stale_rows"),
    )
    return per_run.select(
        "run_date", "rows", "currencies", "stale_rows",
        F.when(dimension > 0, F.col("currencies") / dimension).alias("coverage"),
    )


FORECAST_COVERAGE_SQL = """
SELECT run_date, count(*) AS rows, count(DISTINCT currency_id) AS currencies,
       count(*) FILTER (WHERE date <> run_date + 1) AS stale_rows,
       CASE WHEN (SELECT count(*) FROM currencies) > 0
            THEN count(DISTINCT currency_id) / (SELECT count(*) FROM currencies) END AS coverage
FROM forecast_log GROUP BY run_date
"""
