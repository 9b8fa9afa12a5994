"""Declared schemas of every dataset the engine reads or writes.

Stored datasets are always read with these schemas, so a dataset that was never
written reads as an empty frame with the right columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

CURRENCIES = T.StructType([
    T.StructField("currency_id", T.LongType()),
    T.StructField("currency", T.StringType()),
])

RATE_HISTORY = T.StructType([
    T.StructField("rate_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency_id", T.LongType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The rate store: one row per (currency_id, rate_date), partitioned by rate_date.
RATES = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency_id", T.LongType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Each loaded rate with the run that brought it, so that any run's view of the store can be told.
LOADED_RATES = T.StructType([T.StructField("run_date", T.DateType()), *RATES.fields])

# Run dates that are loaded and forecast.
RUNS = T.StructType([T.StructField("run_date", T.DateType())])

STAGED_RATES = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("rates", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

RESPONSES = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FORECASTS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("date", T.DateType()),
    T.StructField("currency_id", T.LongType()),
    T.StructField("rate", T.DoubleType()),
])

FORECAST_LOG = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("date", T.DateType()),
    T.StructField("currency_id", T.LongType()),
    T.StructField("rate", T.DoubleType()),
])

METRIC_NAMES = ["r2", "mae", "mape", "mse", "rmse", "nrmse", "wmape"]

METRICS = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("date", T.DateType()),
        T.StructField("currency_id", T.LongType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in METRIC_NAMES]
)

# The statistics behind each run's scores, from which later runs go on.
METRIC_STATES = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("currency_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("s_err", T.DoubleType()),
    T.StructField("s_pct", T.DoubleType()),
    T.StructField("zeros", T.LongType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("s_a", T.DoubleType()),
    T.StructField("max_a", T.DoubleType()),
    T.StructField("min_a", T.DoubleType()),
    T.StructField("var_a", T.DoubleType()),
    T.StructField("last_date", T.DateType()),
])

# Dates from which stored statistics no longer hold, because rates or forecasts changed.
STALE_STATES = T.StructType([T.StructField("since", T.DateType())])

METRICS_REPORT = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("date", T.DateType()),
        T.StructField("currency", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in METRIC_NAMES]
)

LATEST_FORECAST = T.StructType([
    T.StructField("forecast_date", T.DateType()),
    T.StructField("currency_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

FEATURES = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("moving_average", T.DoubleType()),
    T.StructField("expanding_average", T.DoubleType()),
    T.StructField("feature_table", T.StringType()),
])

# Everything that could not be loaded, with the reason; partitioned by run_date.
REJECTS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("detail", T.StringType()),
])

# Payload fields read from a rate or symbols response body.
SYMBOLS_PAYLOAD = "symbols MAP<STRING, STRING>"
