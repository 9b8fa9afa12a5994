"""What late corrections change: values a rate has had, and past forecasts and scores that they would have made different.

Two versions of the rate store are compared day by day. Only the currencies and run dates that a differing day reaches are computed
again, for both versions in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import day_number
from fxspark.operators.forecast import LOOKBACK_DAYS
from fxspark.operators.scoring import backfill_metrics
from fxspark.schemas import METRIC_NAMES


def compare_stores(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every currency and date of either store, with both rates and whether they differ (null equals null)."""
    sides = [s.select("currency_id", "rate_date", F.col("rate").alias(f"{n}_rate"), F.lit(True).alias(f"in_{n}")) for s, n in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], ["currency_id", "rate_date"], "full_outer")
    changed = F.col("in_old").isNull() | F.col("in_new").isNull() | ~F.col("old_rate").eqNullSafe(F.col("new_rate"))
    return both.withColumn("changed", changed)


def restate_forecasts(old: DataFrame, new: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The next-day forecast of both stores for every past run whose window holds a day on which they differ.

    Runs are the dates of the old store. A differing day reaches the runs of the next ``lookback_days`` days; these are put among the rows
    of their currency, and one range window gives each its forecasts. Currencies without a difference are not sorted at all.
    """
    both = compare_stores(old, new).checkpoint(eager=True)
    changed = both.where("changed")
    run_dates = old.select("rate_date").distinct()  # bounded by the calendar
    reached = F.explode(F.sequence("rate_date", F.date_add("rate_date", lookback_days))).alias("rate_date")
    runs = changed.select("currency_id", reached).distinct().join(F.broadcast(run_dates), "rate_date", "left_semi")
    rows = both.join(changed.select("currency_id").distinct(), "currency_id", "left_semi")
    together = rows.withColumn("is_run", F.lit(False)).unionByName(runs.withColumn("is_run", F.lit(True)), allowMissingColumns=True)
    w = Window.partitionBy("currency_id").orderBy(day_number(F.col("rate_date"))).rangeBetween(-lookback_days, 0)
    columns = [F.count(F.when(F.col("changed"), 1)).over(w).alias("changed_days")]
    for side in ("old", "new"):
        columns += [
            F.date_add(F.max(F.when(F.col(f"in_{side}"), F.col("rate_date"))).over(w), 1).alias(f"{side}_date"),
            F.avg(f"{side}_rate").over(w).alias(f"{side}_rate"),
        ]
    found = together.select("is_run", F.col("rate_date").alias("run_date"), "currency_id", *columns)
    return found.where("is_run").drop("is_run")


def restate_metrics(forecast_log: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """The metrics of both stores for every past scoring run that a differing day has changed.

    A difference counts from the run by which its day had passed and was forecast. Scores are cumulative, so it reaches every later run too.
    Both stores need the columns of the clean series.
    """
    changed = compare_stores(old, new).where("changed").select("currency_id", F.col("rate_date").alias("date"))
    first = forecast_log.groupBy("currency_id", "date").agg(F.min("run_date").alias("run_date"))
    effective = changed.join(first, ["currency_id", "date"]).select("currency_id", F.greatest("run_date", "date").alias("since"))
    steps = effective.groupBy("currency_id", "since").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    run_dates = forecast_log.select(F.col("run_date").alias("since")).distinct()  # bounded by the calendar
    last = run_dates.agg(F.max("since")).scalar()
    reached = steps.groupBy("currency_id").agg(F.min("since").alias("from")).where(F.col("from") <= last)
    runs = reached.select("currency_id", F.explode(F.sequence("from", last)).alias("since")).join(F.broadcast(run_dates), "since", "left_semi")
    together = steps.withColumn("is_run", F.lit(False)).unionByName(runs.select("*", F.lit(0).cast("long").alias("n"), F.lit(True).alias("is_run")))
    w = Window.partitionBy("currency_id").orderBy(day_number(F.col("since"))).rangeBetween(Window.unboundedPreceding, 0)
    found = together.select("is_run", F.col("since").alias("run_date"), "currency_id", F.sum("n").over(w).alias("changed_days")).where("is_run")
    touched = steps.select("currency_id").distinct()
    log = forecast_log.join(touched, "currency_id", "left_semi")
    for side, store in (("old", old), ("new", new)):
        metrics = backfill_metrics(log, store).select("run_date", "currency_id", *(F.col(m).alias(f"{side}_{m}") for m in METRIC_NAMES))
        found = found.join(metrics, ["run_date", "currency_id"], "left")
    return found.drop("is_run")


def rate_versions(candidates: DataFrame) -> DataFrame:
    """Every value that a currency's rate for a date has had, and the time from ``known_from`` to ``known_to`` during which it was known.

    ``candidates`` has rate_date, currency_id, rate and fetched_at, one row for each time a rate was fetched. The latest fetch counts, then
    the larger rate; one without a fetch time was always there.
    """
    fetched = candidates.groupBy("currency_id", "rate_date", "fetched_at").agg(F.max("rate").alias("rate"))
    w = Window.partitionBy("currency_id", "rate_date").orderBy(F.col("fetched_at").asc_nulls_first())
    before = fetched.withColumn("n", F.row_number().over(w)).withColumn("before", F.lag("rate").over(w))
    changes = before.where((F.col("n") == 1) | ~F.col("rate").eqNullSafe(F.col("before")))
    return changes.select(
        "rate_date",
        "currency_id",
        F.row_number().over(w).alias("version"),
        "rate",
        F.col("fetched_at").alias("known_from"),
        F.lead("fetched_at").over(w).alias("known_to"),
    )


def _differing(new_sql: str, clean_sql: str) -> str:
    return f"""old AS (SELECT rate_date, currency_id, rate FROM ({clean_sql}) c),
new AS (SELECT rate_date, currency_id, rate FROM ({new_sql}) m),
changed AS (
    SELECT currency_id, rate_date FROM (SELECT *, true AS o FROM old) a FULL JOIN (SELECT *, true AS n FROM new) b USING (currency_id, rate_date)
    WHERE o IS NULL OR n IS NULL OR a.rate IS DISTINCT FROM b.rate
)"""


def statements(merged_sql: str, rebuilt_candidates_sql: str) -> dict[str, str]:
    """SQL of the three reports, given that of the store with all corrections and of all fetched rates."""
    from fxspark.operators.clean import CLEAN_RATES_SQL
    from fxspark.operators.scoring import BACKFILL_METRICS_SQL

    def forecast(side: str) -> str:
        return f"""SELECT r.run_date, r.currency_id, (max(s.rate_date) + INTERVAL 1 DAY)::DATE AS {side}_date, avg(s.rate) AS {side}_rate
            FROM reached r JOIN {side} s ON s.currency_id = r.currency_id AND s.rate_date BETWEEN r.run_date - 30 AND r.run_date GROUP BY ALL"""

    def metrics(side: str, store: str) -> str:
        names = ", ".join(f"{m} AS {side}_{m}" for m in METRIC_NAMES)
        return f"SELECT run_date, currency_id, {names} FROM ({BACKFILL_METRICS_SQL.replace(CLEAN_RATES_SQL, store)}) b"

    labelled = f"SELECT m.*, c.currency FROM ({merged_sql}) m JOIN currencies c USING (currency_id)"
    columns = ", ".join(f"{side}_{m}" for side in ("old", "new") for m in METRIC_NAMES)
    return {
        "RESTATE_FORECASTS_SQL": f"""
WITH {_differing(merged_sql, CLEAN_RATES_SQL)},
reached AS (
    SELECT r.run_date, c.currency_id, count(*) AS changed_days
    FROM changed c JOIN (SELECT DISTINCT rate_date AS run_date FROM old) r ON c.rate_date BETWEEN r.run_date - 30 AND r.run_date GROUP BY ALL
)
SELECT run_date, currency_id, changed_days, old_date, old_rate, new_date, new_rate
FROM reached LEFT JOIN ({forecast("old")}) o USING (run_date, currency_id) LEFT JOIN ({forecast("new")}) n USING (run_date, currency_id)
""",
        "RESTATE_METRICS_SQL": f"""
WITH {_differing(merged_sql, CLEAN_RATES_SQL)},
reached AS (
    SELECT r.run_date, c.currency_id, count(DISTINCT c.rate_date) AS changed_days
    FROM changed c JOIN forecast_log f ON f.currency_id = c.currency_id AND f.date = c.rate_date
    JOIN (SELECT DISTINCT run_date FROM forecast_log) r ON f.run_date <= r.run_date AND c.rate_date <= r.run_date GROUP BY ALL
)
SELECT run_date, currency_id, changed_days, {columns}
FROM reached LEFT JOIN ({metrics("old", CLEAN_RATES_SQL)}) o USING (run_date, currency_id) LEFT JOIN ({metrics("new", labelled)}) n USING (run_date, currency_id)
""",
        "RATE_VERSIONS_SQL": f"""
WITH k AS (SELECT rate_date, currency_id, fetched_at, max(rate) AS rate FROM ({rebuilt_candidates_sql}) c GROUP BY ALL),
s AS (
    SELECT *, row_number() OVER w AS n, lag(rate) OVER w AS before FROM k WINDOW w AS (PARTITION BY currency_id, rate_date ORDER BY fetched_at NULLS FIRST)
)
SELECT rate_date, currency_id, row_number() OVER w AS version, rate, fetched_at AS known_from, lead(fetched_at) OVER w AS known_to
FROM s WHERE n = 1 OR rate IS DISTINCT FROM before WINDOW w AS (PARTITION BY currency_id, rate_date ORDER BY fetched_at NULLS FIRST)
""",
    }
