"""From an empty store to forecasts: request, land, load and forecast all missing days.

The job keeps a ledger of its work in the store: ``responses`` holds every answer under the run date it was requested for, and
``runs`` the run dates that are loaded and forecast. Requests with an answer are never sent again, and a job that stopped anywhere goes on
with what is missing. Days are handled together, not one by one: each run date sees the store as its own run would have left it,
because every loaded rate keeps the run that brought it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.dates import as_date
from fxspark.functions.rates import nan_to_null
from fxspark.operators.forecast import LOOKBACK_DAYS
from fxspark.plans import jobs
from fxspark.plans.store import DATASETS, RateStore
from fxspark.sources import api

#: Requests after whose answers the landing is committed, so that a stop loses no more than these.
LANDED_AT_ONCE = 100_000

#: Sends the requests of a frame with ``run_date`` and ``endpoint``, and returns their answers as landed responses.
Fetch = Callable[[DataFrame], DataFrame]


def fetch_symbols(store: RateStore, fetch: Fetch, day) -> None:
    """Load the dimension from the service's listing, which is requested only while the store has no codes."""
    if not store.read("currencies").isEmpty():
        return
    request = store.spark.range(1).select(as_date(day).alias("run_date"), F.lit("symbols").alias("endpoint"))
    listing = F.col("endpoint") == "symbols"
    if store.read("responses").where(listing).isEmpty():
        store.append("responses", fetch(request))
    jobs.load_currencies(store, api.route_responses(store.read("responses").where(listing)))


def fetch_rates(store: RateStore, fetch: Fetch, start, end) -> None:
    """Send the requests of the range that have no answer yet, in date order, and land each answer."""
    currencies = store.read("currencies")
    codes = currencies.count()
    if not codes:
        return
    plan = api.request_plan(currencies, start, end)
    asked = plan.join(store.read("responses").select("run_date", "endpoint"), ["run_date", "endpoint"], "left_anti")
    days = [r[0] for r in asked.select("run_date").distinct().orderBy("run_date").collect()]
    step = max(1, LANDED_AT_ONCE // codes)
    for k in range(0, len(days), step):
        store.append("responses", fetch(asked.where(F.col("run_date").isin(days[k : k + step]))))


def latest_run(entries: DataFrame) -> DataFrame:
    """One row per currency and date: the latest run's rate, then the larger one."""
    best = entries.groupBy("currency_id", "rate_date").agg(F.max(F.struct("run_date", "rate", "fetched_at")).alias("w"))
    return best.select("rate_date", "currency_id", "w.rate", "w.fetched_at")


def forecasts_by_run(entries: DataFrame) -> DataFrame:
    """The forecasts of every run among ``entries``, each from the rates that it and earlier runs loaded.

    ``entries`` has run_date, rate_date, currency_id and rate. A run's rate for a date holds until a later run brings another, so each
    rate is matched to the at most 31 calendar dates' windows it lies in, and to the runs during which it held.
    """
    held = entries.groupBy("currency_id", "rate_date", "run_date").agg(F.max("rate").alias("rate"))
    later = Window.partitionBy("currency_id", "rate_date").orderBy("run_date")
    held = held.withColumn("replaced", F.lead("run_date").over(later)).withColumnRenamed("run_date", "since")
    # From here on one row for each run date: bounded by the calendar.
    newest = entries.groupBy("run_date").agg(F.max("rate_date").alias("newest"))
    anchor = F.max("newest").over(Window.orderBy("run_date"))
    windows = newest.select("run_date", anchor.alias("anchor")).select(
        "run_date", F.explode(F.sequence(F.date_sub("anchor", LOOKBACK_DAYS), "anchor")).alias("rate_date")
    )
    known = (F.col("since") <= F.col("run_date")) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("run_date")))
    return (
        held.join(F.broadcast(windows), "rate_date")
        .where(known)
        .groupBy("run_date", "currency_id")
        .agg(F.date_add(F.max("rate_date"), 1).alias("date"), F.avg("rate").alias("rate"))
    )


def load_runs(store: RateStore, days: list) -> None:
    """Load the landed answers of these run dates and write what the runs leave: rates, forecasts, scores, features, snapshots."""
    currencies = store.read("currencies")
    landed = store.read("responses").where(F.col("run_date").isin(days) & (F.col("endpoint") != "symbols"))
    flat = api.flatten_responses(api.route_responses(landed)).checkpoint(eager=True)
    store.replace_partitions("rejects", api.flattened_rejects(flat, currencies), values=days)
    entries = api.valid_entries(api.rate_entries(flat), currencies)
    entries = entries.select("run_date", "rate_date", "currency_id", nan_to_null(F.col("rate")).alias("rate"), "fetched_at")
    store.replace_partitions("loaded_rates", entries, values=days)
    loaded = store.read("loaded_rates")
    new = loaded.where(F.col("run_date").isin(days))
    dates = [r[0] for r in new.select("rate_date").distinct().collect()]
    if dates:
        store.replace_partitions("rates", latest_run(loaded.where(F.col("rate_date").isin(dates))))
        forecasts = forecasts_by_run(loaded).where(F.col("run_date").isin(days))
        store.replace_partitions("forecasts", forecasts.withColumn("forecast_id", F.lit(None).cast("long")), values=days)
        jobs.refresh_metrics(store, min(dates + days), days)
        jobs.write_features(store, new.select("currency_id"))
        jobs.refresh_snapshots(store)
    store.append("runs", store.spark.createDataFrame([(d,) for d in days], store.schema("runs")))


def fetch_to_forecast(store: RateStore, fetch: Fetch, start="2024-09-01", end="2024-12-31") -> DataFrame:
    """Fetch, load and forecast every day from ``start`` to ``end``; returns the forecast log with codes.

    A store without codes first takes those of the service's listing. A rerun sends only requests without an answer, whatever that
    answer was (:func:`~fxspark.sources.api.refetch_plan` lists the failed ones), and leaves runs that are complete as they are.
    """
    for name in DATASETS:
        store.create(name)
    fetch_symbols(store, fetch, start)
    fetch_rates(store, fetch, start, end)
    within = F.col("run_date").between(as_date(start), as_date(end)) & (F.col("endpoint") != "symbols")
    missing = store.read("responses").where(within).select("run_date").distinct().join(store.read("runs"), "run_date", "left_anti")
    days = sorted(r[0] for r in missing.collect())
    if days:
        load_runs(store, days)
    return store.read("forecasts").join(store.read("currencies"), "currency_id").select("run_date", "date", "currency_id", "currency", "rate")
