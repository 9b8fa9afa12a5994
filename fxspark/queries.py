"""Query entry points: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the store's starting tables as Parquet
(``currencies``, ``rate_history``, ``staged_rates``, ``api_responses``,
``forecast_log``). Queries that write datasets create a fresh store under the
session's shared checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.operators import audit, clean, features, feed, forecast, restate, scoring
from fxspark.plans import jobs
from fxspark.plans.store import RateStore
from fxspark.session import checkpoint_root, new_work_dir
from fxspark.sources import api, staging
from fxspark.sources.tables import Tables
from fxspark.streaming import responses as streams
from fxspark.streaming import scores


def _clean(t: Tables) -> DataFrame:
    return clean.clean_rates(t.rate_history, t.currencies)


# --- the clean series and scans -------------------------------------------

def clean_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(Tables(spark, tables_dir))


def series_scan(spark: SparkSession, tables_dir: str, codes=None) -> DataFrame:
    return clean.series_scan(_clean(Tables(spark, tables_dir)), codes)


def currency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.currency_list(Tables(spark, tables_dir).currencies)


def latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.latest_rates(_clean(Tables(spark, tables_dir)))


# --- features ----------------------------------------------------------------

def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.moving_average(_clean(Tables(spark, tables_dir)))


def moving_average_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return features.moving_average_k(_clean(Tables(spark, tables_dir)), k)


def expanding_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.expanding_average(_clean(Tables(spark, tables_dir)))


def monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.monthly_average(_clean(Tables(spark, tables_dir)))


def calendar_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.calendar_fill(_clean(Tables(spark, tables_dir)))


def rebase_rates(spark: SparkSession, tables_dir: str, base: str = "QZX") -> DataFrame:
    return features.rebase_rates(_clean(Tables(spark, tables_dir)), base)


def daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.daily_changes(_clean(Tables(spark, tables_dir)))


def rate_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 0.05) -> DataFrame:
    return features.rate_anomalies(_clean(Tables(spark, tables_dir)), threshold)


# --- forecasts ---------------------------------------------------------------

def anchor_date(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast.anchor_frame(t.rate_history, t.currencies, as_of)


def trailing_window(spark: SparkSession, tables_dir: str, lookback_days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast.trailing_window(t.rate_history, t.currencies, lookback_days)


def next_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast.next_day_forecast(t.rate_history, t.currencies)


def as_of_forecast(spark: SparkSession, tables_dir: str, as_of="2024-06-30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast.as_of_forecast(t.rate_history, t.currencies, as_of)


def lagging_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast.lagging_series(t.rate_history, t.currencies)


def expired_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast.expired_series(t.rate_history, t.currencies)


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast.trend_forecast(t.rate_history, t.currencies)


def exponential_smoothing_forecast(spark: SparkSession, tables_dir: str, alpha: float = 0.3) -> DataFrame:
    return forecast.exponential_smoothing_forecast(_clean(Tables(spark, tables_dir)), alpha)


def ar1_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.ar1_forecast(_clean(Tables(spark, tables_dir)))


def tune_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.tune_lookback(_clean(Tables(spark, tables_dir)))


def compare_forecasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.compare_forecasters(_clean(Tables(spark, tables_dir)))


def backfill_forecasts_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.backfill_forecasts(_clean(Tables(spark, tables_dir)))


# --- scoring -----------------------------------------------------------------

def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.actual_vs_predicted(t.forecast_log, _clean(t))


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.forecast_metrics(t.forecast_log, _clean(t))


def forecast_metrics_textbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.forecast_metrics(t.forecast_log, _clean(t), formulas="textbook")


def metric_guards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.metric_guards(t.forecast_log, _clean(t))


def recent_forecast_metrics(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    anchor = forecast.anchor_frame(t.rate_history, t.currencies).first()[0]
    return scoring.recent_forecast_metrics(t.forecast_log, _clean(t), F.lit(anchor).cast("date"), days)


def worst_forecast_series(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.worst_forecast_series(scoring.forecast_metrics(t.forecast_log, _clean(t)), k)


def approx_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.approx_error_quantiles(t.forecast_log, _clean(t))


def backfill_metrics_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.backfill_metrics(t.forecast_log, _clean(t))


def metrics_report_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.metrics_report(scoring.backfill_metrics(t.forecast_log, _clean(t)), t.currencies)


# --- audits and log reports --------------------------------------------------

def audit_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.audit_keys({"currencies": t.currencies, "rate_history": t.rate_history, "forecast_log": t.forecast_log})


def audit_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.audit_orphans(t.currencies, t.rate_history, t.forecast_log, t.staged_rates)


def duplicate_rates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_rates_report(Tables(spark, tables_dir).rate_history)


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.series_coverage(t.rate_history, t.currencies)


def late_arrivals(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    return audit.late_arrivals(Tables(spark, tables_dir).rate_history, min_days)


def daily_poll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.daily_poll_summary(Tables(spark, tables_dir).rate_history)


def approx_distinct_series_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.approx_distinct_series_per_day(Tables(spark, tables_dir).rate_history)


def approx_rate_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.approx_rate_median(_clean(Tables(spark, tables_dir)))


def stale_forecast_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.stale_forecast_repeats(Tables(spark, tables_dir).forecast_log)


def latest_forecast_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.latest_forecast_per_target(Tables(spark, tables_dir).forecast_log)


# --- responses and staging ---------------------------------------------------

def _routed(t: Tables) -> DataFrame:
    return api.route_responses(t.api_responses)


def request_plan(spark: SparkSession, tables_dir: str, start="2024-09-01", end="2024-12-31") -> DataFrame:
    return api.request_plan(Tables(spark, tables_dir).currencies, start, end)


def route_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routed(Tables(spark, tables_dir)).drop("body", "payload")


def ingest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.ingest_rates(_routed(Tables(spark, tables_dir)))


def ingest_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.ingest_symbols(_routed(Tables(spark, tables_dir)))


def response_rejects_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return api.response_rejects(_routed(t), t.currencies)


def date_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.date_mismatches(_routed(Tables(spark, tables_dir)))


def symbol_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.symbol_changes(_routed(Tables(spark, tables_dir)))


def correction_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return api.correction_diffs(_routed(t), t.currencies, _clean(t))


def refetch_plan(spark: SparkSession, tables_dir: str, start="2024-09-01", end="2024-12-31") -> DataFrame:
    t = Tables(spark, tables_dir)
    return api.refetch_plan(_routed(t), t.currencies, start, end)


def poll_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return feed.poll_sessions(_routed(Tables(spark, tables_dir)), gap_minutes)


def envelope_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.envelope_drift(_routed(Tables(spark, tables_dir)))


# --- late corrections --------------------------------------------------------

def restate_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    return restate.restate_forecasts(_clean(t), jobs.merged_rates(t.rate_history, t.api_responses, t.currencies))


def restate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    return restate.restate_metrics(t.forecast_log, _clean(t), jobs.merged_rates(t.rate_history, t.api_responses, t.currencies))


def rate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    routed = _routed(t)
    currencies = jobs.extended_currencies(t.currencies, routed)
    fetched = jobs.fetched_rates(t.rate_history, t.staged_rates, api.flatten_responses(routed), currencies)
    return restate.rate_versions(fetched.join(currencies.select("currency_id"), "currency_id", "left_semi"))


def resolve_staged_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return staging.resolve_staged_rates(t.staged_rates, t.currencies)


def staged_rejects_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return staging.staged_rejects(t.staged_rates, t.currencies)


# --- jobs that write a store ---------------------------------------------------
# Each builds a fresh store under the session's shared checkpoint folder,
# migrates the starting tables it needs, runs the job and reads back its output.



def _store(spark: SparkSession, tables_dir: str, label: str, datasets=("currencies", "rates")) -> tuple[RateStore, Tables]:
    t = Tables(spark, tables_dir)
    store = RateStore(spark, new_work_dir(spark, label))
    return jobs.seed_store(store, t, datasets), t


def write_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, t = _store(spark, tables_dir, "write-features", ())
    return jobs.write_features(store, clean=_clean(t))


def compact_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, t = _store(spark, tables_dir, "compact-rates", ("currencies",))
    store.append("rates", t.rate_history)
    return jobs.compact_rates(store)


def append_forecasts(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    store, t = _store(spark, tables_dir, "append-forecasts", ("forecasts",))
    return jobs.append_forecasts(store, run_date, t.rate_history, t.currencies).select("run_date", "date", "currency_id", "rate")


def append_metrics(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    store, t = _store(spark, tables_dir, "append-metrics", ())
    return jobs.append_metrics(store, run_date, t.forecast_log, _clean(t))


def backfill_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, t = _store(spark, tables_dir, "backfill-forecasts", ())
    jobs.backfill_forecasts(store, _clean(t))
    return jobs.store_forecast_log(store).join(t.currencies, "currency_id").select(
        "run_date", "date", "currency_id", "currency", "rate"
    )


def backfill_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, t = _store(spark, tables_dir, "backfill-metrics", ())
    return jobs.backfill_metrics(store, t.forecast_log, _clean(t))


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics_report_frame(spark, tables_dir)


def refresh_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, t = _store(spark, tables_dir, "refresh-snapshots", ())
    metrics = scoring.backfill_metrics(t.forecast_log, _clean(t))
    return jobs.refresh_snapshots(store, t.rate_history, t.currencies, metrics)


def response_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, t = _store(spark, tables_dir, "response-rejects", ("currencies",))
    jobs.write_rejects(store, api.flatten_responses(api.route_responses(t.api_responses)).checkpoint(eager=True))
    return store.read("rejects")


def staged_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, t = _store(spark, tables_dir, "staged-rejects", ("currencies",))
    store.replace_partitions("staged_rejects", staging.staged_rejects(t.staged_rates, t.currencies), materialize=False)
    return store.read("staged_rejects")


def load_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, t = _store(spark, tables_dir, "load-currencies", ("currencies",))
    routed = api.route_responses(t.api_responses)
    return jobs.load_currencies(store, routed)


def create_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = RateStore(spark, new_work_dir(spark, "create-store"))
    return jobs.create_store(store, t.api_responses)


def stage_rates(spark: SparkSession, tables_dir: str, run_dates=None) -> DataFrame:
    store, t = _store(spark, tables_dir, "stage-rates", ())
    return jobs.stage_rates(store, t.api_responses, run_dates)


def load_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, _ = _store(spark, tables_dir, "load-rates", ("currencies", "rates", "staging"))
    return jobs.load_rates(store)


def merge_landed_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, t = _store(spark, tables_dir, "merge-landed-rates")
    return jobs.merge_landed_rates(store, t.api_responses)


def rebuild_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = RateStore(spark, new_work_dir(spark, "rebuild-store"))
    return jobs.rebuild_store(store, t)


def daily_run(spark: SparkSession, tables_dir: str, run_date="2024-09-01") -> DataFrame:
    store, t = _store(spark, tables_dir, "daily-run", ("currencies", "rates", "forecasts"))
    return jobs.daily_run(store, t.api_responses, run_date)


# --- streaming jobs --------------------------------------------------------------



def _feed(tables_dir: str, table: str = "api_responses") -> str:
    """A landed table, the responses unless named, as a path pattern: a stream reads what it matches, be it one file or a folder of files."""
    return f"{tables_dir}/{table}.parque[t]"


def stream_ingest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-ingest-rates")
    t = Tables(spark, tables_dir)
    return streams.stream_ingest_rates(spark, _feed(tables_dir), f"{root}/out", f"{root}/checkpoint", t.currencies)


def stream_latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-latest-rates")
    t = Tables(spark, tables_dir)
    return streams.stream_latest_rates(spark, _feed(tables_dir), f"{root}/out", f"{root}/checkpoint", t.currencies)


def stream_response_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-response-counts")
    return streams.stream_response_counts(spark, _feed(tables_dir), f"{root}/out", f"{root}/checkpoint")


def stream_dedupe_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-dedupe-responses")
    return streams.stream_dedupe_responses(spark, _feed(tables_dir), f"{root}/out", f"{root}/checkpoint")


def stream_score_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-score-forecasts")
    feeds = _feed(tables_dir, "rate_history"), _feed(tables_dir, "forecast_log")
    return scores.stream_score_forecasts(spark, *feeds, f"{root}/out", f"{root}/checkpoint", Tables(spark, tables_dir).currencies)


def incremental_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, _ = _store(spark, tables_dir, "incremental-catchup")
    return streams.incremental_catchup(spark, _feed(tables_dir), store, f"{store.root}/_checkpoint")


# --- single metrics ----------------------------------------------------------------
# One query per metric, as the scoring job kept one table per metric. Each selects
# its column from the shared aggregate; Catalyst drops the sums it does not need.

def _one_metric(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return forecast_metrics(spark, tables_dir).select("date", "currency_id", name)


def metric_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_metric(spark, tables_dir, "r2")


def metric_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_metric(spark, tables_dir, "mae")


def metric_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_metric(spark, tables_dir, "mape")


def metric_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_metric(spark, tables_dir, "mse")


def metric_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_metric(spark, tables_dir, "rmse")


def metric_nrmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_metric(spark, tables_dir, "nrmse")


def metric_wmape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_metric(spark, tables_dir, "wmape")


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.forecast_coverage(t.forecast_log, t.currencies)
