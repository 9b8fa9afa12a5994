"""Scoring logged forecasts against the clean actuals.

Pairs join the forecast log to the clean series on (currency_id, date); every
log row pairs, so stale repeats and duplicate appends weigh their actual
several times, as the logged history counts them. Scores group by currency over all
pairs so far, in one aggregate instead of one scan per metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import day_number
from fxspark.functions.metrics import STAT_NAMES, finish_metrics, merged_stats, signed_stats, textbook_stats
from fxspark.operators.clean import CLEAN_RATES_SQL
from fxspark.schemas import METRIC_NAMES


def pairs(forecast_log: DataFrame, clean: DataFrame) -> DataFrame:
    """Forecast rows matched to the actual of their currency and target date.

    Columns: forecast_id, run_date, date, currency_id, currency, actual, predicted.
    """
    actuals = clean.select(
        "currency_id", F.col("rate_date").alias("date"), "currency", F.col("rate").alias("actual")
    )
    logged = forecast_log.select(
        "forecast_id", "run_date", "date", "currency_id", F.col("rate").alias("predicted")
    )
    return logged.join(actuals, ["currency_id", "date"]).select(
        "forecast_id", "run_date", "date", "currency_id", "currency", "actual", "predicted"
    )


def actual_vs_predicted(forecast_log: DataFrame, clean: DataFrame) -> DataFrame:
    """Pairs with a_avg, the mean of the currency's non-null actuals over its pairs."""
    p = pairs(forecast_log, clean)
    return p.select(
        "forecast_id",
        "run_date",
        "date",
        "currency_id",
        "actual",
        "predicted",
        F.avg("actual").over(Window.partitionBy("currency_id")).alias("a_avg"),
    )


def score(pairs_df: DataFrame, formulas: str = "signed", keys=("currency_id", "currency")) -> DataFrame:
    """The seven metrics per ``keys`` group over ``pairs_df``."""
    a, p, d = F.col("actual"), F.col("predicted"), F.col("date")
    if formulas == "textbook":
        pairs_df = pairs_df.where(a.isNotNull() & p.isNotNull())
        stats = textbook_stats(a, p, d)
    else:
        stats = signed_stats(a, p, d)
    grouped = pairs_df.groupBy(*keys).agg(*[c.alias(name) for name, c in stats.items()])
    return grouped.select(F.col("last_date").alias("date"), *keys, *finish_metrics(formulas))


def forecast_metrics(forecast_log: DataFrame, clean: DataFrame, formulas: str = "signed") -> DataFrame:
    return score(pairs(forecast_log, clean), formulas)


def recent_forecast_metrics(forecast_log: DataFrame, clean: DataFrame, anchor, days: int = 30) -> DataFrame:
    """Scores over pairs dated in the last ``days`` days up to ``anchor``."""
    p = pairs(forecast_log, clean).where(F.col("date").between(F.date_sub(anchor, days - 1), anchor))
    return score(p)


def metric_guards(forecast_log: DataFrame, clean: DataFrame) -> DataFrame:
    """Diagnostics behind the r2 and nrmse guards, per currency."""
    p = actual_vs_predicted(forecast_log, clean).where(F.col("actual").isNotNull())
    per = p.groupBy("currency_id").agg(
        (F.max("actual") - F.min("actual")).alias("range"),
        F.sum(F.col("actual") - F.col("a_avg")).alias("dev_sum"),
    )
    total = per.agg(F.sum("range")).scalar()
    return per.select(
        "currency_id", "range", (F.col("range") == 0).alias("flat"), "dev_sum", total.alias("global_range_sum")
    )


def worst_forecast_series(metrics: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` currencies with the greatest nrmse, ties by code.

    ``orderBy().limit(k)`` plans as a distributed top-k; only k rows are ranked.
    """
    top = (
        metrics.where(F.col("nrmse").isNotNull())
        .select("currency_id", "currency", "nrmse", "rmse")
        .orderBy(F.col("nrmse").desc(), F.col("currency").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("nrmse").desc(), F.col("currency").asc()))
    return top.select(rank.cast("int").alias("rank"), "currency_id", "currency", "nrmse", "rmse")


def approx_error_quantiles(forecast_log: DataFrame, clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of |a - p| per currency.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate
    is partial on the map side; with accuracy 10000 a value's rank is within
    n / 10000 of the exact one.
    """
    p = pairs(forecast_log, clean).where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    e = F.abs(F.col("actual") - F.col("predicted"))
    q = p.groupBy("currency_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.percentile_approx(e, [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("currency_id", "pairs", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def metric_states(forecast_log: DataFrame, clean: DataFrame, since=None, before: DataFrame | None = None) -> DataFrame:
    """The statistics behind the cumulative scores as of every run date of the forecast log.

    A pair joins run r once both its forecast was logged (run_date <= r) and
    its actual is stored (date <= r); call that its effective date e. Running
    aggregates per currency ordered by e give the statistics as of each e in
    one shuffle. Each statistic row then covers the run dates from its e up
    to the day before the currency's next e, so a currency without new pairs
    repeats its scores, as daily runs append them again.

    With ``since``, a date literal, and the states ``before`` it (those of the last earlier run,
    one row per currency), only runs from that date on are given, and only
    pairs that take effect from then on are read and added to these states.
    """
    effective = F.greatest("run_date", "date")
    if since is not None:
        forecast_log = forecast_log.where(effective >= since)
    p = pairs(forecast_log, clean).select("currency_id", "date", "actual", "predicted", effective.alias("effective"))
    if before is not None:
        # A currency without new pairs keeps its state: an empty pair stands for it.
        p = p.unionByName(before.select("currency_id", since.alias("effective")), allowMissingColumns=True)
    a, pr, d = F.col("actual"), F.col("predicted"), F.col("date")
    running = Window.partitionBy("currency_id").orderBy(day_number(F.col("effective"))).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stats = [c.over(running).alias(name) for name, c in signed_stats(a, pr, d).items()]
    by_row = Window.partitionBy("currency_id").orderBy(day_number(F.col("effective")))
    stepped = p.select("currency_id", "effective", *stats, F.lead("effective").over(by_row).alias("next_row"))
    # Rows sharing an effective date carry the same running values; keep the last.
    steps = stepped.where(F.col("next_row").isNull() | (F.col("next_row") != F.col("effective")))
    steps = steps.withColumn("next_effective", F.lead("effective").over(by_row))
    run_dates = forecast_log.select("run_date").distinct()
    if since is not None:
        run_dates = run_dates.where(F.col("run_date") >= since)
    last_run = run_dates.agg(F.max("run_date")).scalar()
    until = F.coalesce(F.date_sub("next_effective", 1), last_run)
    covered = steps.select(
        "*",
        F.explode(F.when(F.col("effective") <= until, F.sequence("effective", until)).otherwise(F.array())).alias(
            "run_date"
        ),
    ).join(
        # One row per logged run date: bounded by the calendar, not by the data.
        F.broadcast(run_dates),
        "run_date",
        "left_semi",
    )
    states = covered.select("run_date", "currency_id", *STAT_NAMES)
    if before is None:
        return states
    earlier = before.select("currency_id", *(F.col(name).alias(f"before_{name}") for name in STAT_NAMES))
    return states.join(earlier, "currency_id", "left").select("run_date", "currency_id", *merged_stats("before_"))


def metrics_of(states: DataFrame) -> DataFrame:
    """The seven metrics of each run date and currency from its statistics."""
    return states.select("run_date", F.col("last_date").alias("date"), "currency_id", *finish_metrics("signed"))


def backfill_metrics(forecast_log: DataFrame, clean: DataFrame) -> DataFrame:
    """Cumulative scores as of every run date of the forecast log."""
    return metrics_of(metric_states(forecast_log, clean))


def metrics_report(metrics: DataFrame, currencies: DataFrame) -> DataFrame:
    """The metrics log labelled with codes; ids without a code are dropped."""
    return metrics.join(currencies.select("currency_id", "currency"), "currency_id").select(
        "run_date", "date", "currency", *METRIC_NAMES
    )


_CLEAN = f"({CLEAN_RATES_SQL})"

ACTUAL_VS_PREDICTED_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} x),
p AS (
    SELECT f.forecast_id, f.run_date, f.date, f.currency_id, c.rate AS actual, f.rate AS predicted
    FROM forecast_log f JOIN c ON c.currency_id = f.currency_id AND c.rate_date = f.date
)
SELECT *, avg(actual) OVER (PARTITION BY currency_id) AS a_avg FROM p
"""


def _metrics_sql(pairs_sql: str, textbook: bool = False) -> str:
    if textbook:
        wmape = "CASE WHEN sum(abs(actual)) <> 0 THEN sum(abs(actual - predicted)) / sum(abs(actual)) END AS wmape"
        body = """
        sum(abs(actual - predicted)) / count(actual) AS mae,
        CASE WHEN count(*) FILTER (WHERE actual = 0) = 0
             THEN 100.0 * sum(abs((actual - predicted) / actual)) / count(actual) END AS mape,
"""
        where = "WHERE actual IS NOT NULL AND predicted IS NOT NULL"
    else:
        wmape = "CASE WHEN count(actual) > 0 AND sum(actual) <> 0 THEN sum(actual - predicted) / sum(actual) END AS wmape"
        body = """
        CASE WHEN count(actual) > 0 THEN sum(predicted - actual) / count(actual) END AS mae,
        CASE WHEN count(actual) > 0 AND count(*) FILTER (WHERE actual = 0) = 0
             THEN (100 // count(actual)) * sum((actual - predicted) / actual) END AS mape,
"""
        where = ""
    return f"""
    WITH p AS (SELECT * FROM ({pairs_sql}) q {where}),
    a AS (SELECT *, avg(actual) OVER (PARTITION BY currency_id) AS m FROM p)
    SELECT max(date) AS date, currency_id, any_value(currency) AS currency,
        CASE WHEN max(actual) > min(actual)
             THEN 1 - sum((actual - predicted) * (actual - predicted)) / sum((actual - m) * (actual - m)) END AS r2,
        {body}
        CASE WHEN count(actual) > 0 THEN sum((actual - predicted) * (actual - predicted)) / count(actual) END AS mse,
        CASE WHEN count(actual) > 0 THEN sqrt(sum((actual - predicted) * (actual - predicted)) / count(actual)) END AS rmse,
        CASE WHEN max(actual) > min(actual)
             THEN sqrt(sum((actual - predicted) * (actual - predicted)) / count(actual)) / (max(actual) - min(actual)) END AS nrmse,
        {wmape}
    FROM a GROUP BY currency_id
    """


PAIRS_WITH_CODE_SQL = f"""
SELECT f.forecast_id, f.run_date, f.date, f.currency_id, c.currency, c.rate AS actual, f.rate AS predicted
FROM forecast_log f JOIN {_CLEAN} c ON c.currency_id = f.currency_id AND c.rate_date = f.date
"""

FORECAST_METRICS_SQL = _metrics_sql(PAIRS_WITH_CODE_SQL)

FORECAST_METRICS_TEXTBOOK_SQL = _metrics_sql(PAIRS_WITH_CODE_SQL, textbook=True)

RECENT_FORECAST_METRICS_SQL = _metrics_sql(
    f"""SELECT * FROM ({PAIRS_WITH_CODE_SQL}) q
        WHERE date BETWEEN (SELECT max(rate_date) FROM {_CLEAN} y) - 29 AND (SELECT max(rate_date) FROM {_CLEAN} z)"""
)

METRIC_GUARDS_SQL = f"""
WITH p AS (SELECT * FROM ({ACTUAL_VS_PREDICTED_SQL}) q WHERE actual IS NOT NULL),
g AS (SELECT currency_id, max(actual) - min(actual) AS range, sum(actual - a_avg) AS dev_sum FROM p GROUP BY currency_id)
SELECT currency_id, range, range = 0 AS flat, dev_sum, sum(range) OVER () AS global_range_sum FROM g
"""

WORST_FORECAST_SERIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY nrmse DESC, currency))::INTEGER AS rank, currency_id, currency, nrmse, rmse
FROM ({FORECAST_METRICS_SQL}) m WHERE nrmse IS NOT NULL
ORDER BY nrmse DESC, currency LIMIT 20
"""

BACKFILL_METRICS_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} x),
runs AS (SELECT DISTINCT run_date AS r FROM forecast_log),
p AS (
    SELECT runs.r, f.date, f.currency_id, c.rate AS actual, f.rate AS predicted
    FROM forecast_log f JOIN c ON c.currency_id = f.currency_id AND c.rate_date = f.date
    JOIN runs ON f.run_date <= runs.r AND f.date <= runs.r
),
a AS (SELECT *, avg(actual) OVER (PARTITION BY r, currency_id) AS m FROM p)
SELECT r AS run_date, max(date) AS date, currency_id,
    CASE WHEN max(actual) > min(actual)
         THEN 1 - sum((actual - predicted) * (actual - predicted)) / sum((actual - m) * (actual - m)) END AS r2,
    CASE WHEN count(actual) > 0 THEN sum(predicted - actual) / count(actual) END AS mae,
    CASE WHEN count(actual) > 0 AND count(*) FILTER (WHERE actual = 0) = 0
         THEN (100 // count(actual)) * sum((actual - predicted) / actual) END AS mape,
    CASE WHEN count(actual) > 0 THEN sum((actual - predicted) * (actual - predicted)) / count(actual) END AS mse,
    CASE WHEN count(actual) > 0 THEN sqrt(sum((actual - predicted) * (actual - predicted)) / count(actual)) END AS rmse,
    CASE WHEN max(actual) > min(actual)
         THEN sqrt(sum((actual - predicted) * (actual - predicted)) / count(actual)) / (max(actual) - min(actual)) END AS nrmse,
    CASE WHEN count(actual) > 0 AND sum(actual) <> 0 THEN sum(actual - predicted) / sum(actual) END AS wmape
FROM a GROUP BY r, currency_id
"""

METRICS_REPORT_SQL = f"""
SELECT b.run_date, b.date, c.currency, b.r2, b.mae, b.mape, b.mse, b.rmse, b.nrmse, b.wmape
FROM ({BACKFILL_METRICS_SQL}) b JOIN currencies c USING (currency_id)
"""

METRIC_R2_SQL = f"SELECT date, currency_id, r2 FROM ({FORECAST_METRICS_SQL}) m"
METRIC_MAE_SQL = f"SELECT date, currency_id, mae FROM ({FORECAST_METRICS_SQL}) m"
METRIC_MAPE_SQL = f"SELECT date, currency_id, mape FROM ({FORECAST_METRICS_SQL}) m"
METRIC_MSE_SQL = f"SELECT date, currency_id, mse FROM ({FORECAST_METRICS_SQL}) m"
METRIC_RMSE_SQL = f"SELECT date, currency_id, rmse FROM ({FORECAST_METRICS_SQL}) m"
METRIC_NRMSE_SQL = f"SELECT date, currency_id, nrmse FROM ({FORECAST_METRICS_SQL}) m"
METRIC_WMAPE_SQL = f"SELECT date, currency_id, wmape FROM ({FORECAST_METRICS_SQL}) m"
