"""Per-currency features of the clean daily series.

All windows partition by currency. After deduplication a currency holds at
most one row per calendar day, so a window partition is bounded by the length
of the calendar, not by how often the hot code was polled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import day_number


def _by_date(key: str = "currency_id"):
    return Window.partitionBy(key).orderBy("rate_date")


def moving_average_column(k: int):
    """Mean of a row-based window of width ``k`` with the feature job's centring.

    The window of row i holds rows i - k//2 .. i + (k-1)//2, so width 2 looks
    back over the previous stored row. The value is null unless all k rows
    exist and carry a rate.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    frame = _by_date().rowsBetween(-(k // 2), (k - 1) // 2)
    return F.when(F.count("rate").over(frame) == k, F.avg("rate").over(frame))


def expanding_average_column():
    """Mean of the non-null rates from the currency's first row to this one."""
    return F.avg("rate").over(_by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow))


def moving_average(clean: DataFrame) -> DataFrame:
    return clean.select("rate_date", "currency", "rate", moving_average_column(2).alias("moving_average"))


def moving_average_k(clean: DataFrame, k: int = 5) -> DataFrame:
    return clean.select(
        "rate_date", "currency", F.lit(k).cast("int").alias("k"), moving_average_column(k).alias("moving_average")
    )


def expanding_average(clean: DataFrame) -> DataFrame:
    return clean.select("rate_date", "currency", "rate", expanding_average_column().alias("expanding_average"))


def feature_table_name(code):
    """A currency's feature table: the code lower-cased, then ``_features``."""
    return F.concat(F.lower(code), F.lit("_features"))


def features(clean: DataFrame) -> DataFrame:
    """Rate, moving and expanding average and the feature table of every row.

    Both averages share one window specification, so the plan has one shuffle
    and one sort for all of them.
    """
    return clean.select(
        "rate_date",
        "currency",
        "rate",
        moving_average_column(2).alias("moving_average"),
        expanding_average_column().alias("expanding_average"),
        feature_table_name(F.col("currency")).alias("feature_table"),
    )


def daily_changes(clean: DataFrame) -> DataFrame:
    """Change of each rate from the currency's previous stored date."""
    w = _by_date()
    prev_date = F.lag("rate_date").over(w)
    prev_rate = F.lag("rate").over(w)
    return (
        clean.select("currency", "rate_date", "rate", prev_date.alias("prev_date"), prev_rate.alias("prev_rate"))
        .withColumn("gap_days", F.datediff("rate_date", "prev_date"))
        .withColumn("change", F.col("rate") - F.col("prev_rate"))
        .withColumn(
            "pct_change",
            F.when(F.col("prev_rate") != 0, F.try_divide(F.col("change"), F.col("prev_rate"))),
        )
    )


def monthly_average(clean: DataFrame) -> DataFrame:
    """Mean, least and greatest rate per currency and calendar month."""
    return clean.groupBy("currency", F.trunc("rate_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("rate").alias("mean_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )


def calendar_fill(clean: DataFrame) -> DataFrame:
    """Every calendar day of each currency's span, last known rate carried forward.

    The day grid is generated per currency from its first and last date and
    unioned with the clean rows; one window per currency then carries the last
    non-null rate forward. No join is needed.
    """
    spans = clean.groupBy("currency_id").agg(F.min("rate_date").alias("first"), F.max("rate_date").alias("last"))
    grid = spans.select(
        "currency_id",
        F.explode(F.sequence("first", "last")).alias("rate_date"),
        F.lit(None).cast("double").alias("rate"),
        F.lit(True).alias("is_day"),
    )
    known = clean.select("currency_id", "rate_date", "rate", F.lit(False).alias("is_day"))
    w = (
        Window.partitionBy("currency_id")
        .orderBy(day_number(F.col("rate_date")))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = grid.unionByName(known).select(
        "currency_id",
        "rate_date",
        "is_day",
        F.last("rate", ignorenulls=True).over(w).alias("rate"),
        F.last(F.when(F.col("rate").isNotNull(), F.col("rate_date")), ignorenulls=True).over(w).alias("source_date"),
    )
    return carried.where("is_day").select(
        "currency_id",
        F.col("rate_date").alias("day"),
        "rate",
        "source_date",
        (F.col("source_date").isNull() | (F.col("source_date") != F.col("rate_date"))).alias("filled"),
    )


def rebase_rates(clean: DataFrame, base: str = "QZX") -> DataFrame:
    """Rates re-expressed against ``base`` on the days both are known.

    The base side holds at most one row per calendar day, a size bounded by
    the calendar rather than by the data, so it is broadcast.
    """
    usable = clean.where(F.col("rate").isNotNull() & (F.col("rate") != 0))
    base_rates = usable.where(F.col("currency") == F.lit(base)).select(
        "rate_date", F.col("rate").alias("base_rate")
    )
    return usable.join(F.broadcast(base_rates), "rate_date").select(
        "currency", "rate_date", (F.col("rate") / F.col("base_rate")).alias("rate_vs_base")
    )


def trailing_mean_column(lookback_days: int = 30):
    """Mean of the currency's non-null rates on the ``lookback_days + 1`` days
    before this row, the trailing-mean forecast for this row's date."""
    w = Window.partitionBy("currency_id").orderBy(day_number(F.col("rate_date"))).rangeBetween(
        -(lookback_days + 1), -1
    )
    return F.avg("rate").over(w)


def rate_anomalies(clean: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Rates deviating from their trailing 31-day mean by more than ``threshold``."""
    scored = clean.select("currency_id", "rate_date", "rate", trailing_mean_column().alias("trailing_mean"))
    scored = scored.where(
        F.col("rate").isNotNull() & F.col("trailing_mean").isNotNull() & (F.col("trailing_mean") != 0)
    ).withColumn("deviation", F.try_divide(F.col("rate"), F.col("trailing_mean")) - 1)
    return scored.where(F.abs("deviation") > threshold)


def _clean(sql: str) -> str:
    from fxspark.operators.clean import CLEAN_RATES_SQL

    return sql.replace("{clean}", f"({CLEAN_RATES_SQL})")


MOVING_AVERAGE_SQL = _clean("""
SELECT rate_date, currency, rate,
       CASE WHEN count(rate) OVER w = 2 THEN avg(rate) OVER w END AS moving_average
FROM {clean} c
WINDOW w AS (PARTITION BY currency_id ORDER BY rate_date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
""")

MOVING_AVERAGE_K_SQL = _clean("""
SELECT rate_date, currency, 5 AS k,
       CASE WHEN count(rate) OVER w = 5 THEN avg(rate) OVER w END AS moving_average
FROM {clean} c
WINDOW w AS (PARTITION BY currency_id ORDER BY rate_date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
""")

EXPANDING_AVERAGE_SQL = _clean("""
SELECT rate_date, currency, rate,
       avg(rate) OVER (PARTITION BY currency_id ORDER BY rate_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS expanding_average
FROM {clean} c
""")

FEATURES_SQL = _clean("""
SELECT rate_date, currency, rate,
       CASE WHEN count(rate) OVER w2 = 2 THEN avg(rate) OVER w2 END AS moving_average,
       avg(rate) OVER (PARTITION BY currency_id ORDER BY rate_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS expanding_average,
       lower(currency) || '_features' AS feature_table
FROM {clean} c
WINDOW w2 AS (PARTITION BY currency_id ORDER BY rate_date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
""")

DAILY_CHANGES_SQL = _clean("""
SELECT currency, rate_date, rate, prev_date, prev_rate,
       (rate_date - prev_date)::INTEGER AS gap_days,
       rate - prev_rate AS change,
       CASE WHEN prev_rate <> 0 THEN (rate - prev_rate) / prev_rate END AS pct_change
FROM (
    SELECT currency, rate_date, rate,
           lag(rate_date) OVER w AS prev_date, lag(rate) OVER w AS prev_rate
    FROM {clean} c
    WINDOW w AS (PARTITION BY currency_id ORDER BY rate_date)
) t
""")

MONTHLY_AVERAGE_SQL = _clean("""
SELECT currency, date_trunc('month', rate_date)::DATE AS month, count(*) AS days,
       avg(rate) AS mean_rate, min(rate) AS min_rate, max(rate) AS max_rate
FROM {clean} c GROUP BY ALL
""")

CALENDAR_FILL_SQL = _clean("""
WITH c AS (SELECT * FROM {clean} x),
spans AS (SELECT currency_id, min(rate_date) AS f, max(rate_date) AS l FROM c GROUP BY currency_id),
days AS (
    SELECT currency_id, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS day FROM spans
)
SELECT d.currency_id, d.day, k.rate, k.rate_date AS source_date,
       (k.rate_date IS NULL OR k.rate_date <> d.day) AS filled
FROM days d
LEFT JOIN LATERAL (
    SELECT rate, rate_date FROM c
    WHERE c.currency_id = d.currency_id AND c.rate_date <= d.day AND c.rate IS NOT NULL
    ORDER BY rate_date DESC LIMIT 1
) k ON TRUE
""")

REBASE_RATES_SQL = _clean("""
WITH c AS (SELECT * FROM {clean} x WHERE rate IS NOT NULL AND rate <> 0)
SELECT c.currency, c.rate_date, c.rate / b.rate AS rate_vs_base
FROM c JOIN (SELECT rate_date, rate FROM c WHERE currency = 'QZX') b USING (rate_date)
""")

RATE_ANOMALIES_SQL = _clean("""
WITH c AS (SELECT * FROM {clean} x),
t AS (
    SELECT currency_id, rate_date, rate,
           avg(rate) OVER (PARTITION BY currency_id ORDER BY rate_date
                           RANGE BETWEEN INTERVAL 31 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS trailing_mean
    FROM c
)
SELECT currency_id, rate_date, rate, trailing_mean, rate / trailing_mean - 1 AS deviation
FROM t
WHERE rate IS NOT NULL AND trailing_mean IS NOT NULL AND trailing_mean <> 0
  AND abs(rate / trailing_mean - 1) > 0.05
""")
