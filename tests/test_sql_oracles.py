"""Every query with a SQL statement of its result agrees with DuckDB on the test tables."""

import pytest

from fxspark import queries as q
from fxspark.operators import audit, clean, features, feed, forecast, scoring
from fxspark.plans import jobs
from fxspark.sources import api, staging
from fxspark.streaming import responses as streams
from tests.oracle import differences, duck

FRAMES = {
    "clean_rates": (q.clean_rates, clean.CLEAN_RATES_SQL),
    "series_scan": (q.series_scan, clean.SERIES_SCAN_SQL),
    "currency_list": (q.currency_list, clean.CURRENCY_LIST_SQL),
    "latest_rates": (q.latest_rates, clean.LATEST_RATES_SQL),
    "moving_average": (q.moving_average, features.MOVING_AVERAGE_SQL),
    "moving_average_k": (q.moving_average_k, features.MOVING_AVERAGE_K_SQL),
    "expanding_average": (q.expanding_average, features.EXPANDING_AVERAGE_SQL),
    "monthly_average": (q.monthly_average, features.MONTHLY_AVERAGE_SQL),
    "calendar_fill": (q.calendar_fill, features.CALENDAR_FILL_SQL),
    "rebase_rates": (q.rebase_rates, features.REBASE_RATES_SQL),
    "daily_changes": (q.daily_changes, features.DAILY_CHANGES_SQL),
    "rate_anomalies": (q.rate_anomalies, features.RATE_ANOMALIES_SQL),
    "anchor_date": (q.anchor_date, forecast.ANCHOR_DATE_SQL),
    "trailing_window": (q.trailing_window, forecast.TRAILING_WINDOW_SQL),
    "next_day_forecast": (q.next_day_forecast, forecast.NEXT_DAY_FORECAST_SQL),
    "as_of_forecast": (q.as_of_forecast, forecast.AS_OF_FORECAST_SQL),
    "lagging_series": (q.lagging_series, forecast.LAGGING_SERIES_SQL),
    "expired_series": (q.expired_series, forecast.EXPIRED_SERIES_SQL),
    "trend_forecast": (q.trend_forecast, forecast.TREND_FORECAST_SQL),
    "exponential_smoothing_forecast": (q.exponential_smoothing_forecast, forecast.EXPONENTIAL_SMOOTHING_FORECAST_SQL),
    "ar1_forecast": (q.ar1_forecast, forecast.AR1_FORECAST_SQL),
    "tune_lookback": (q.tune_lookback, forecast.TUNE_LOOKBACK_SQL),
    "backfill_forecasts_frame": (q.backfill_forecasts_frame, forecast.BACKFILL_FORECASTS_SQL),
    "actual_vs_predicted": (q.actual_vs_predicted, scoring.ACTUAL_VS_PREDICTED_SQL),
    "forecast_metrics": (q.forecast_metrics, scoring.FORECAST_METRICS_SQL),
    "forecast_metrics_textbook": (q.forecast_metrics_textbook, scoring.FORECAST_METRICS_TEXTBOOK_SQL),
    "metric_guards": (q.metric_guards, scoring.METRIC_GUARDS_SQL),
    "metric_r2": (q.metric_r2, scoring.METRIC_R2_SQL),
    "metric_mae": (q.metric_mae, scoring.METRIC_MAE_SQL),
    "metric_mape": (q.metric_mape, scoring.METRIC_MAPE_SQL),
    "metric_mse": (q.metric_mse, scoring.METRIC_MSE_SQL),
    "metric_rmse": (q.metric_rmse, scoring.METRIC_RMSE_SQL),
    "metric_nrmse": (q.metric_nrmse, scoring.METRIC_NRMSE_SQL),
    "metric_wmape": (q.metric_wmape, scoring.METRIC_WMAPE_SQL),
    "recent_forecast_metrics": (q.recent_forecast_metrics, scoring.RECENT_FORECAST_METRICS_SQL),
    "worst_forecast_series": (q.worst_forecast_series, scoring.WORST_FORECAST_SERIES_SQL),
    "backfill_metrics_frame": (q.backfill_metrics_frame, scoring.BACKFILL_METRICS_SQL),
    "metrics_report": (q.metrics_report, scoring.METRICS_REPORT_SQL),
    "audit_keys": (q.audit_keys, audit.AUDIT_KEYS_SQL),
    "audit_orphans": (q.audit_orphans, audit.AUDIT_ORPHANS_SQL),
    "duplicate_rates_report": (q.duplicate_rates_report, audit.DUPLICATE_RATES_REPORT_SQL),
    "series_coverage": (q.series_coverage, audit.SERIES_COVERAGE_SQL),
    "forecast_coverage": (q.forecast_coverage, audit.FORECAST_COVERAGE_SQL),
    "late_arrivals": (q.late_arrivals, audit.LATE_ARRIVALS_SQL),
    "daily_poll_summary": (q.daily_poll_summary, audit.DAILY_POLL_SUMMARY_SQL),
    "stale_forecast_repeats": (q.stale_forecast_repeats, audit.STALE_FORECAST_REPEATS_SQL),
    "latest_forecast_per_target": (q.latest_forecast_per_target, audit.LATEST_FORECAST_PER_TARGET_SQL),
    "resolve_staged_rates": (q.resolve_staged_rates, staging.RESOLVE_STAGED_RATES_SQL),
    "staged_rejects_frame": (q.staged_rejects_frame, staging.STAGED_REJECTS_SQL),
    "request_plan": (q.request_plan, api.REQUEST_PLAN_SQL),
    "route_responses": (q.route_responses, api.ROUTE_RESPONSES_SQL),
    "ingest_rates": (q.ingest_rates, api.INGEST_RATES_SQL),
    "ingest_symbols": (q.ingest_symbols, api.INGEST_SYMBOLS_SQL),
    "response_rejects_frame": (q.response_rejects_frame, api.RESPONSE_REJECTS_SQL),
    "date_mismatches": (q.date_mismatches, api.DATE_MISMATCHES_SQL),
    "symbol_changes": (q.symbol_changes, api.SYMBOL_CHANGES_SQL),
    "correction_diffs": (q.correction_diffs, api.CORRECTION_DIFFS_SQL),
    "refetch_plan": (q.refetch_plan, api.REFETCH_PLAN_SQL),
    "poll_sessions": (q.poll_sessions, feed.POLL_SESSIONS_SQL),
    "envelope_drift": (q.envelope_drift, feed.ENVELOPE_DRIFT_SQL),
    "restate_forecasts": (q.restate_forecasts, jobs.RESTATE_FORECASTS_SQL),
    "restate_metrics": (q.restate_metrics, jobs.RESTATE_METRICS_SQL),
    "rate_versions": (q.rate_versions, jobs.RATE_VERSIONS_SQL),
}

WRITERS = {
    "compact_rates": (q.compact_rates, jobs.COMPACT_RATES_SQL),
    "load_rates": (q.load_rates, jobs.LOAD_RATES_SQL),
    "merge_landed_rates": (q.merge_landed_rates, jobs.MERGE_LANDED_RATES_SQL),
    "rebuild_store": (q.rebuild_store, jobs.REBUILD_STORE_SQL),
    "load_currencies": (q.load_currencies, jobs.LOAD_CURRENCIES_SQL),
    "create_store": (q.create_store, jobs.CREATE_STORE_SQL),
    "stage_rates": (q.stage_rates, jobs.STAGE_RATES_SQL),
    "append_forecasts": (q.append_forecasts, jobs.APPEND_FORECASTS_SQL),
    "append_metrics": (q.append_metrics, jobs.APPEND_METRICS_SQL),
    "write_features": (q.write_features, jobs.WRITE_FEATURES_SQL),
    "refresh_snapshots": (q.refresh_snapshots, jobs.REFRESH_SNAPSHOTS_SQL),
    "backfill_forecasts": (q.backfill_forecasts, jobs.BACKFILL_FORECASTS_SQL),
    "backfill_metrics": (q.backfill_metrics, jobs.BACKFILL_METRICS_SQL),
    "response_rejects": (q.response_rejects, jobs.RESPONSE_REJECTS_SQL),
    "staged_rejects": (q.staged_rejects, jobs.STAGED_REJECTS_SQL),
    "daily_run": (q.daily_run, jobs.DAILY_RUN_SQL),
    "stream_ingest_rates": (q.stream_ingest_rates, streams.STREAM_INGEST_RATES_SQL),
    "stream_latest_rates": (q.stream_latest_rates, streams.STREAM_LATEST_RATES_SQL),
    "stream_response_counts": (q.stream_response_counts, streams.STREAM_RESPONSE_COUNTS_SQL),
    "stream_dedupe_responses": (q.stream_dedupe_responses, streams.STREAM_DEDUPE_RESPONSES_SQL),
    "incremental_catchup": (q.incremental_catchup, streams.INCREMENTAL_CATCHUP_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(FRAMES))
def test_query_matches_sql(spark, tables, name):
    path, con = tables
    fn, sql = FRAMES[name]
    assert differences(fn(spark, path), con, sql) == []


@pytest.mark.parametrize("name", sorted(WRITERS))
def test_job_output_matches_sql(spark, data_dir, name):
    path = f"{data_dir}/sf0.001"
    fn, sql = WRITERS[name]
    assert differences(fn(spark, path), duck(path), sql) == []
