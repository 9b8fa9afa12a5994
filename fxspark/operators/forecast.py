"""Next-day forecasts from the trailing mean, and alternative forecasters.

The trailing-mean model forecasts each currency's next day as the mean of its
rates over the 31 calendar days ending at the anchor, the latest rate date of
any currency. A currency that lags is forecast for the day after its own last
row. The anchor is a scalar subquery, so the window filter reaches the scan
and Spark reads only the last month of the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import as_date, day_number
from fxspark.operators.clean import CLEAN_RATES_SQL, clean_rates, keyed_rates

LOOKBACK_DAYS = 30
TUNE_LOOKBACKS = (7, 14, 30, 60, 90)


def as_of_date(as_of) -> Column:
    return as_date(as_of)


def anchor_frame(rate_history: DataFrame, currencies: DataFrame, as_of=None) -> DataFrame:
    """One row: the greatest clean rate date, optionally on or before ``as_of``."""
    date_filter = None if as_of is None else F.col("rate_date") <= as_of_date(as_of)
    last = keyed_rates(rate_history, date_filter).groupBy("currency_id").agg(F.max("rate_date").alias("last_date"))
    return last.join(currencies.select("currency_id"), "currency_id", "left_semi").agg(F.max("last_date").alias("anchor_date"))


def anchor_column(rate_history: DataFrame, currencies: DataFrame, as_of=None) -> Column:
    """The anchor as a scalar subquery column, evaluated once per query."""
    return anchor_frame(rate_history, currencies, as_of).scalar()


def anchor_bounds(rate_history: DataFrame, currencies: DataFrame, lookback_days: int = LOOKBACK_DAYS, as_of=None):
    """(start, anchor) of the forecast window as date literals.

    The anchor is one aggregate value, read once; as literals both bounds
    reach the Parquet scan as pushed filters and as partition filters on a
    date-partitioned store, so only the window's month is read. (Two scalar
    subqueries over the same plan would be merged into one struct-valued
    subquery, which no longer pushes down.)
    """
    anchor = anchor_frame(rate_history, currencies, as_of).first()[0]
    if anchor is None:
        return F.lit(None).cast("date"), F.lit(None).cast("date")
    return F.date_sub(F.lit(anchor), lookback_days), F.lit(anchor)


def trailing_window(
    rate_history: DataFrame, currencies: DataFrame, lookback_days: int = LOOKBACK_DAYS, as_of=None
) -> DataFrame:
    """Clean rows within ``lookback_days`` calendar days up to the anchor."""
    start, anchor = anchor_bounds(rate_history, currencies, lookback_days, as_of)
    clean = clean_rates(rate_history, currencies, F.col("rate_date").between(start, anchor))
    return clean.select("rate_date", "currency_id", "currency", "rate")


def next_day_forecast(
    rate_history: DataFrame, currencies: DataFrame, lookback_days: int = LOOKBACK_DAYS, as_of=None
) -> DataFrame:
    """Per currency with a row in the window: the day after its last row, and
    the mean of its non-null rates in the window."""
    window_rows = trailing_window(rate_history, currencies, lookback_days, as_of)
    return window_rows.groupBy("currency_id", "currency").agg(
        F.date_add(F.max("rate_date"), 1).alias("forecast_date"), F.avg("rate").alias("rate")
    ).select("forecast_date", "currency_id", "currency", "rate")


def as_of_forecast(rate_history: DataFrame, currencies: DataFrame, as_of="2024-06-30") -> DataFrame:
    """The forecast a run on ``as_of`` would have made, blind to later dates."""
    return next_day_forecast(rate_history, currencies, as_of=as_of).select(
        as_of_date(as_of).alias("as_of"), "forecast_date", "currency_id", "currency", "rate"
    )


def backfill_forecasts(clean: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The forecast log of a daily run on every stored date, stale repeats included.

    For each currency a grid of run dates is generated from its first date to
    ``lookback_days`` past its last, kept where some currency has a row (the
    run dates). The grid is unioned with the clean rows and one range window
    per currency computes, for each run date r, the count, mean and last date
    of its rows in [r - lookback, r]. That is one shuffle by currency over about
    twice the clean series, instead of replicating every row 31 times.
    """
    run_dates = clean.select(F.col("rate_date").alias("run_date")).distinct()
    spans = clean.groupBy("currency_id", "currency").agg(
        F.min("rate_date").alias("first"), F.max("rate_date").alias("last")
    )
    grid = spans.select(
        "currency_id",
        "currency",
        F.explode(F.sequence("first", F.date_add("last", lookback_days))).alias("rate_date"),
    ).join(
        # One row per calendar day with data: bounded by the calendar, not the data.
        F.broadcast(run_dates.withColumnRenamed("run_date", "rate_date")),
        "rate_date",
        "left_semi",
    )
    rows = clean.select(
        "currency_id", "currency", "rate_date", "rate", F.lit(False).alias("is_run")
    ).unionByName(grid.select("currency_id", "currency", "rate_date", F.lit(None).cast("double").alias("rate"), F.lit(True).alias("is_run")))
    w = Window.partitionBy("currency_id").orderBy(day_number(F.col("rate_date"))).rangeBetween(-lookback_days, 0)
    stored = ~F.col("is_run")
    scored = rows.select(
        "currency_id",
        "currency",
        "rate_date",
        "is_run",
        F.count(F.when(stored, 1)).over(w).alias("rows_in_window"),
        F.max(F.when(stored, F.col("rate_date"))).over(w).alias("last_date"),
        F.avg("rate").over(w).alias("mean_rate"),
    )
    return scored.where(F.col("is_run") & (F.col("rows_in_window") > 0)).select(
        F.col("rate_date").alias("run_date"),
        F.date_add("last_date", 1).alias("date"),
        "currency_id",
        "currency",
        F.col("mean_rate").alias("rate"),
    )


def last_dates(rate_history: DataFrame, currencies: DataFrame) -> DataFrame:
    """Each dimension currency's greatest clean rate date (partial aggregation
    collapses intraday polls before the shuffle)."""
    per_id = keyed_rates(rate_history).groupBy("currency_id").agg(F.max("rate_date").alias("last_date"))
    return currencies.select("currency_id", "currency").join(per_id, "currency_id", "left")


def lagging_series(rate_history: DataFrame, currencies: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    anchor = anchor_column(rate_history, currencies)
    last = last_dates(rate_history, currencies)
    return last.where(
        (F.col("last_date") < anchor) & (F.col("last_date") >= F.date_sub(anchor, lookback_days))
    ).select("currency_id", "currency", "last_date", F.datediff(anchor, F.col("last_date")).alias("days_behind"))


def expired_series(rate_history: DataFrame, currencies: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    anchor = anchor_column(rate_history, currencies)
    last = last_dates(rate_history, currencies)
    return last.where(
        F.col("last_date").isNull() | (F.col("last_date") < F.date_sub(anchor, lookback_days))
    ).select("currency_id", "currency", "last_date")


def trend_forecast(rate_history: DataFrame, currencies: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Least-squares line through each currency's window rates, one day ahead."""
    start, anchor = anchor_bounds(rate_history, currencies, lookback_days)
    rows = clean_rates(rate_history, currencies, F.col("rate_date").between(start, anchor)).where(
        F.col("rate").isNotNull()
    )
    t = F.datediff("rate_date", anchor).cast("double")
    fit = rows.groupBy("currency_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(t).alias("mean_t"),
        F.avg("rate").alias("mean_x"),
        F.covar_pop(t, F.col("rate")).alias("cov_tx"),
        F.var_pop(t).alias("var_t"),
        F.date_add(F.max("rate_date"), 1).alias("forecast_date"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("var_t") > 0), F.col("cov_tx") / F.col("var_t")).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", F.col("mean_x") - F.col("slope") * F.col("mean_t"))
    return fit.select(
        "currency_id",
        "forecast_date",
        "slope",
        (F.col("intercept") + F.col("slope") * F.datediff("forecast_date", anchor)).alias("rate"),
    )


def exponential_smoothing_forecast(clean: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Simple exponential smoothing, written in closed form.

    s_n = (1-a)^(n-1) x_1 + sum_{i>=2} a (1-a)^(n-i) x_i, so each row's weight
    needs only its position and the series length: two window values on one
    shuffle, then a grouped sum, all inside the JVM.
    """
    rows = clean.where(F.col("rate").isNotNull())
    ordered = Window.partitionBy("currency_id").orderBy("rate_date")
    whole = Window.partitionBy("currency_id")
    i = F.row_number().over(ordered)
    n = F.count(F.lit(1)).over(whole)
    weighted = rows.select(
        "currency_id", "rate_date", "rate", i.alias("i"), n.alias("n")
    ).withColumn(
        "w",
        F.pow(F.lit(1.0 - alpha), (F.col("n") - F.col("i")).cast("double"))
        * F.when(F.col("i") == 1, F.lit(1.0)).otherwise(F.lit(alpha)),
    )
    return weighted.groupBy("currency_id").agg(
        F.date_add(F.max("rate_date"), 1).alias("forecast_date"), F.sum(F.col("w") * F.col("rate")).alias("rate")
    )


RULES = ("mean", "last", "smoothing", "trend")


def compare_forecasters(clean: DataFrame, lookback_days: int = LOOKBACK_DAYS + 1, alpha: float = 0.3) -> DataFrame:
    """Root mean squared one-day-ahead errors of four forecast rules over each currency's history, and the best rule.

    Every day with earlier rates in the ``lookback_days`` before it is forecast from earlier rates only: by their mean, the last
    rate, simple exponential smoothing of all earlier rates, and the least-squares line through the window. One sort by currency serves
    all of them. Smoothing carries a state from day to day, so it runs as one fold over the currency's days, at most one row per calendar day.
    """
    rows = clean.where(F.col("rate").isNotNull())
    day = day_number(F.col("rate_date"))
    by_day = Window.partitionBy("currency_id").orderBy(day)
    earlier = by_day.rangeBetween(-lookback_days, -1)
    t, x = day.cast("double"), F.col("rate")
    seen = rows.select(
        "currency_id",
        "rate_date",
        "rate",
        t.alias("t"),
        F.count("rate").over(earlier).alias("n"),
        F.avg("rate").over(earlier).alias("mean"),
        F.avg(t).over(earlier).alias("mean_t"),
        F.covar_pop(t, x).over(earlier).alias("cov"),
        F.var_pop(t).over(earlier).alias("var"),
        F.lag("rate").over(by_day).alias("last"),
    )
    slope = F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(F.lit(0.0))
    scored = F.col("n") > 0
    predicted = {"mean": F.col("mean"), "last": F.col("last"), "trend": F.col("mean") + slope * (F.col("t") - F.col("mean_t"))}
    days = F.sort_array(F.collect_list(F.struct("rate_date", "rate", scored.alias("scored"))))
    grouped = seen.groupBy("currency_id").agg(
        F.count(F.when(scored, 1)).alias("scored_rows"),
        F.avg(F.when(scored, F.abs("rate"))).alias("size"),
        *(F.sum(F.when(scored, F.pow(x - p, F.lit(2)))).alias(f"sse_{rule}") for rule, p in predicted.items()),
        days.alias("days"),
    )

    def step(state: Column, day: Column) -> Column:
        error = F.when(day["scored"], F.pow(day["rate"] - state["s"], F.lit(2))).otherwise(F.lit(0.0))
        smoothed = F.coalesce(alpha * day["rate"] + (1 - alpha) * state["s"], day["rate"])
        return F.struct(smoothed.alias("s"), (state["sse"] + error).alias("sse"))

    start = F.struct(F.lit(None).cast("double").alias("s"), F.lit(0.0).alias("sse"))
    folded = grouped.where("scored_rows > 0").withColumn("sse_smoothing", F.aggregate("days", start, step)["sse"])
    errors = {rule: F.sqrt(F.col(f"sse_{rule}") / F.col("scored_rows")) for rule in RULES}
    result = folded.select(
        "currency_id", "scored_rows", *(F.when(e < 1e-9 * F.col("size"), 0.0).otherwise(e).alias(f"rmse_{rule}") for rule, e in errors.items())
    )
    least = F.least(*(F.col(f"rmse_{rule}") for rule in RULES))
    best = F.coalesce(*(F.when(F.col(f"rmse_{rule}") <= 1.000001 * least, rule) for rule in RULES))
    return result.withColumn("best_rule", best)


def ar1_forecast(clean: DataFrame) -> DataFrame:
    """First-order autoregression on daily log changes, one day ahead."""
    rows = clean.where(F.col("rate") > 0)
    w = Window.partitionBy("currency_id").orderBy("rate_date")
    with_r = rows.select(
        "currency_id", "rate_date", "rate", F.log(F.col("rate") / F.lag("rate").over(w)).alias("r")
    )
    with_lag = with_r.withColumn("r_prev", F.lag("r").over(w))
    pair = F.col("r_prev").isNotNull() & F.col("r").isNotNull()
    fit = with_lag.groupBy("currency_id").agg(
        F.count("r").alias("returns"),
        F.covar_pop(F.when(pair, F.col("r_prev")), F.when(pair, F.col("r"))).alias("cov"),
        F.var_pop(F.when(pair, F.col("r_prev"))).alias("var"),
        F.avg(F.when(pair, F.col("r"))).alias("mean_r"),
        F.avg(F.when(pair, F.col("r_prev"))).alias("mean_prev"),
        F.max(F.struct("rate_date", "rate", "r")).alias("last"),
    ).where(F.col("returns") >= 3)
    phi = F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(F.lit(0.0))
    fit = fit.withColumn("phi", phi).withColumn("c", F.col("mean_r") - F.col("phi") * F.col("mean_prev"))
    fit = fit.withColumn("c", F.when(F.col("var") > 0, F.col("c")).otherwise(F.col("mean_r")))
    return fit.select(
        "currency_id",
        "phi",
        "c",
        F.date_add("last.rate_date", 1).alias("forecast_date"),
        (F.col("last.rate") * F.exp(F.col("c") + F.col("phi") * F.col("last.r"))).alias("rate"),
    )


def tune_lookback(clean: DataFrame, lookbacks=TUNE_LOOKBACKS) -> DataFrame:
    """Per currency, the trailing-mean lookback with the least one-day-ahead MSE.

    All candidate windows share one partitioning and sort, so the whole search
    is one shuffle and one pass.
    """
    order = Window.partitionBy("currency_id").orderBy(day_number(F.col("rate_date")))
    forecasts = [F.avg("rate").over(order.rangeBetween(-(lb + 1), -1)).alias(f"f{lb}") for lb in lookbacks]
    scored = clean.select("currency_id", "rate", *forecasts).where(F.col("rate").isNotNull())
    aggs = []
    for lb in lookbacks:
        err = F.pow(F.col("rate") - F.col(f"f{lb}"), 2)
        aggs += [F.avg(err).alias(f"mse{lb}"), F.count(f"f{lb}").alias(f"n{lb}")]
    per = scored.groupBy("currency_id").agg(*aggs)
    candidates = F.array(
        *[
            F.struct(F.col(f"mse{lb}").alias("mse"), F.lit(lb).alias("lookback"), F.col(f"n{lb}").alias("n"))
            for lb in lookbacks
        ]
    )
    best = F.array_min(F.filter(candidates, lambda c: c["n"] > 0))
    return per.select("currency_id", best.alias("b")).where(F.col("b").isNotNull()).select(
        "currency_id",
        F.col("b.lookback").cast("int").alias("best_lookback"),
        F.col("b.mse").alias("mse"),
        F.col("b.n").alias("scored_rows"),
    )


_CLEAN = f"({CLEAN_RATES_SQL})"

ANCHOR_DATE_SQL = f"SELECT max(rate_date) AS anchor_date FROM {_CLEAN} c"

TRAILING_WINDOW_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} x)
SELECT rate_date, currency_id, currency, rate FROM c
WHERE rate_date BETWEEN (SELECT max(rate_date) FROM c) - 30 AND (SELECT max(rate_date) FROM c)
"""

NEXT_DAY_FORECAST_SQL = f"""
SELECT max(rate_date) + 1 AS forecast_date, currency_id, currency, avg(rate) AS rate
FROM ({TRAILING_WINDOW_SQL}) w GROUP BY currency_id, currency
"""

AS_OF_FORECAST_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} x WHERE rate_date <= DATE '2024-06-30'),
a AS (SELECT max(rate_date) AS anchor FROM c)
SELECT DATE '2024-06-30' AS as_of, max(rate_date) + 1 AS forecast_date, currency_id, currency, avg(rate) AS rate
FROM c, a WHERE rate_date BETWEEN anchor - 30 AND anchor
GROUP BY currency_id, currency
"""

BACKFILL_FORECASTS_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} x),
runs AS (SELECT DISTINCT rate_date AS run_date FROM c)
SELECT r.run_date, max(c.rate_date) + 1 AS date, c.currency_id, c.currency, avg(c.rate) AS rate
FROM runs r JOIN c ON c.rate_date BETWEEN r.run_date - 30 AND r.run_date
GROUP BY r.run_date, c.currency_id, c.currency
"""

LAGGING_SERIES_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} x),
a AS (SELECT max(rate_date) AS anchor FROM c),
l AS (SELECT currency_id, currency, max(rate_date) AS last_date FROM c GROUP BY ALL)
SELECT currency_id, currency, last_date, (anchor - last_date)::INTEGER AS days_behind
FROM l, a WHERE last_date < anchor AND last_date >= anchor - 30
"""

EXPIRED_SERIES_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} x),
a AS (SELECT max(rate_date) AS anchor FROM c),
l AS (SELECT currency_id, max(rate_date) AS last_date FROM c GROUP BY ALL)
SELECT d.currency_id, d.currency, l.last_date
FROM currencies d LEFT JOIN l USING (currency_id), a
WHERE l.last_date IS NULL OR l.last_date < anchor - 30
"""

TREND_FORECAST_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} x),
a AS (SELECT max(rate_date) AS anchor FROM c),
w AS (SELECT currency_id, rate_date, rate, (rate_date - anchor)::DOUBLE AS t, anchor
      FROM c, a WHERE rate_date BETWEEN anchor - 30 AND anchor AND rate IS NOT NULL),
f AS (SELECT currency_id, count(*) AS n, avg(t) AS mt, avg(rate) AS mx,
             covar_pop(t, rate) AS cv, var_pop(t) AS vt, max(rate_date) + 1 AS forecast_date,
             any_value(anchor) AS anchor
      FROM w GROUP BY currency_id),
s AS (SELECT *, CASE WHEN n >= 2 AND vt > 0 THEN cv / vt ELSE 0.0 END AS slope FROM f)
SELECT currency_id, forecast_date, slope, (mx - slope * mt) + slope * (forecast_date - anchor) AS rate FROM s
"""

EXPONENTIAL_SMOOTHING_FORECAST_SQL = f"""
WITH RECURSIVE c AS (
    SELECT currency_id, rate_date, rate,
           row_number() OVER (PARTITION BY currency_id ORDER BY rate_date) AS i
    FROM {_CLEAN} x WHERE rate IS NOT NULL
), s AS (
    SELECT currency_id, i, rate_date, rate AS level FROM c WHERE i = 1
    UNION ALL
    SELECT c.currency_id, c.i, c.rate_date, 0.3 * c.rate + 0.7 * s.level
    FROM s JOIN c ON c.currency_id = s.currency_id AND c.i = s.i + 1
)
SELECT currency_id, rate_date + 1 AS forecast_date, level AS rate FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_id ORDER BY i DESC) AS rn FROM s
) WHERE rn = 1
"""

AR1_FORECAST_SQL = f"""
WITH c AS (SELECT currency_id, rate_date, rate FROM {_CLEAN} x WHERE rate > 0),
r AS (SELECT *, ln(rate / lag(rate) OVER w) AS r FROM c WINDOW w AS (PARTITION BY currency_id ORDER BY rate_date)),
p AS (SELECT *, lag(r) OVER w AS rp FROM r WINDOW w AS (PARTITION BY currency_id ORDER BY rate_date)),
f AS (SELECT currency_id, count(r) AS returns,
             covar_pop(rp, r) FILTER (WHERE rp IS NOT NULL AND r IS NOT NULL) AS cv,
             var_pop(rp) FILTER (WHERE rp IS NOT NULL AND r IS NOT NULL) AS vr,
             avg(r) FILTER (WHERE rp IS NOT NULL AND r IS NOT NULL) AS mr,
             avg(rp) FILTER (WHERE rp IS NOT NULL AND r IS NOT NULL) AS mp,
             arg_max(rate, rate_date) AS x_last, arg_max(r, rate_date) AS r_last, max(rate_date) AS last_date
      FROM p GROUP BY currency_id HAVING count(r) >= 3),
g AS (SELECT *, CASE WHEN vr > 0 THEN cv / vr ELSE 0.0 END AS phi FROM f)
SELECT currency_id, phi, CASE WHEN vr > 0 THEN mr - phi * mp ELSE mr END AS c,
       last_date + 1 AS forecast_date,
       x_last * exp(CASE WHEN vr > 0 THEN mr - phi * mp ELSE mr END + phi * r_last) AS rate
FROM g
"""

TUNE_LOOKBACK_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN} x),
f AS (
    SELECT currency_id, rate, lb,
           (SELECT avg(p.rate) FROM c p WHERE p.currency_id = c.currency_id
              AND p.rate_date BETWEEN c.rate_date - 1 - lb AND c.rate_date - 1) AS fc
    FROM c, (VALUES (7), (14), (30), (60), (90)) v(lb)
    WHERE c.rate IS NOT NULL
),
m AS (SELECT currency_id, lb, avg((rate - fc) * (rate - fc)) AS mse, count(fc) AS n
      FROM f WHERE fc IS NOT NULL GROUP BY ALL)
SELECT currency_id, lb::INTEGER AS best_lookback, mse, n AS scored_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_id ORDER BY mse, lb) AS rn FROM m
) WHERE rn = 1
"""
