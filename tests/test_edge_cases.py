"""Edge cases of the forecast window, metrics, features and loading rules."""

import datetime as dt

from pyspark.sql import functions as F

from fxspark import schemas
from fxspark.operators import clean, features, forecast, scoring
from fxspark.sources import api, staging
from tests.helpers import close, currencies_df, day, history_df, rows_by, ts


def test_window_edge_lagging_and_expired(spark):
    codes = ["EUR", "GBP", "JPY"]
    rows = [
        ("EUR", day(11, 4), 100.0), ("EUR", day(11, 5), 2.0), ("EUR", day(12, 5), 4.0),
        ("GBP", day(12, 2), 5.0), ("JPY", day(11, 4), 7.0),
    ]
    dims = currencies_df(spark, codes)
    history = history_df(spark, rows, codes)
    got = rows_by(forecast.next_day_forecast(history, dims), "currency")
    assert set(got) == {"EUR", "GBP"}
    assert got["EUR"]["forecast_date"] == day(12, 6) and close(got["EUR"]["rate"], 3.0)
    assert got["GBP"]["forecast_date"] == day(12, 3) and close(got["GBP"]["rate"], 5.0)
    lagging = rows_by(forecast.lagging_series(history, dims), "currency")
    assert set(lagging) == {"GBP"} and lagging["GBP"]["days_behind"] == 3
    expired = rows_by(forecast.expired_series(history, dims), "currency")
    assert set(expired) == {"JPY"} and expired["JPY"]["last_date"] == day(11, 4)


def _pairs_log(spark, pairs):
    """A clean series and forecast log holding the given (actual, predicted) pairs."""
    codes = ["EUR"]
    start = dt.date(2023, 1, 1)
    history_rows, log_rows = [], []
    for i, (a, p) in enumerate(pairs):
        d = start + dt.timedelta(days=i)
        history_rows.append(("EUR", d, a))
        log_rows.append((i + 1, d, d, 1, p))
    dims = currencies_df(spark, codes)
    series = clean.clean_rates(history_df(spark, history_rows, codes), dims)
    log = spark.createDataFrame(log_rows, schemas.FORECAST_LOG)
    return log, series


def test_integer_division_in_mape(spark):
    for repeats, expected in [(3, 49.5), (50, 50.0), (51, 25.5), (100, 50.0), (101, 0.0)]:
        log, series = _pairs_log(spark, [(2.0, 1.0)] * repeats)
        row = scoring.forecast_metrics(log, series).first()
        assert close(row["mape"], expected), repeats


def test_flat_inexact_zero_actual_and_null_pairs(spark):
    log, series = _pairs_log(spark, [(0.1, 0.2)] * 3)
    row = scoring.forecast_metrics(log, series).first()
    assert row["r2"] is None and row["nrmse"] is None
    log, series = _pairs_log(spark, [(0.0, 1.0), (2.0, 1.0)])
    row = scoring.forecast_metrics(log, series).first()
    assert row["mape"] is None and close(row["mse"], 1.0)
    log, series = _pairs_log(spark, [(2.0, None), (4.0, 2.0), (None, 3.0)])
    row = scoring.forecast_metrics(log, series).first()
    assert close(row["mae"], -1.0)


def test_null_and_nan_rates_in_features(spark):
    codes = ["EUR"]
    rows = [("EUR", day(11, 4), 1.0), ("EUR", day(11, 5), None), ("EUR", day(11, 6), 4.0), ("EUR", day(11, 7), 8.0)]
    series = clean.clean_rates(history_df(spark, rows, codes), currencies_df(spark, codes))
    got = features.features(series).orderBy("rate_date").collect()
    assert [r["moving_average"] for r in got] == [None, None, None, 6.0]
    assert [round(r["expanding_average"], 6) for r in got] == [1.0, 1.0, 2.5, 4.333333]
    rows[1] = ("EUR", day(11, 5), float("nan"))
    series = clean.clean_rates(history_df(spark, rows, codes), currencies_df(spark, codes))
    got = features.features(series).orderBy("rate_date").collect()
    assert [r["moving_average"] for r in got] == [None, None, None, 6.0]


def test_moving_average_k_three(spark):
    codes = ["EUR"]
    rows = [("EUR", day(11, d), v) for d, v in zip(range(4, 8), [1.0, 2.0, 4.0, 8.0])]
    series = clean.clean_rates(history_df(spark, rows, codes), currencies_df(spark, codes))
    got = [r["moving_average"] for r in features.moving_average_k(series, 3).orderBy("rate_date").collect()]
    assert got[0] is None and got[3] is None
    assert close(got[1], 7 / 3) and close(got[2], 14 / 3)


def test_corrected_rate_latest_fetch_wins(spark):
    codes = ["EUR"]
    d = day(11, 4)
    rows = [("EUR", d, 1.5, ts(d, 18)), ("EUR", d, 1.4, ts(d, 9)), ("EUR", d, 1.3, None), ("EUR", d, 1.5, ts(d, 18))]
    for order in (rows, list(reversed(rows))):
        got = clean.clean_rates(history_df(spark, order, codes), currencies_df(spark, codes)).collect()
        assert len(got) == 1 and got[0]["rate"] == 1.5
        assert got[0]["fetched_at"] == ts(d, 18).replace(tzinfo=None)


def _responses(spark, bodies):
    rows = [
        (day(11, 6), endpoint, status, body, dt.datetime(2022, 11, 6, 12, i, tzinfo=dt.timezone.utc))
        for i, (endpoint, status, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, schemas.RESPONSES)


# Payloads below are made up for the test, in the shapes the rate service sends.
SYMBOLS = '{"success": true, "symbols": {"USD": "US dollar", "EUR": "Euro", "GBP": "Pound (historical)", "JPY": "Yen"}}'
RATES = '{"success": true, "timestamp": 1667692799, "historical": true, "base": "USD", "date": "2022-11-05", "rates": {"EUR": 2.0}}'


def test_routing_reasons(spark):
    bodies = [
        ("symbols", 200, SYMBOLS),
        ("2022-11-06?symbols=EUR&base=USD", 200, RATES),
        ("2022-11-06?symbols=GBP&base=USD", 429, '{"message": "limit"}'),
        ("2022-11-06?symbols=JPY&base=USD", 200, '{"success": true, "rates": {"JPY": 1'),
        ("2022-11-06?symbols=ZZZ&base=USD", 200, '{"success": false, "error": {"code": 202}}'),
        ("2022-11-06?symbols=EUR&base=USD", 200, '{"success": true, "base": "USD"}'),
    ]
    routed = api.route_responses(_responses(spark, bodies)).orderBy("fetched_at").collect()
    assert [(r["kind"], r["reason"]) for r in routed] == [
        ("symbols", None), ("rates", None), ("reject", "http_status"), ("reject", "bad_json"),
        ("reject", "api_error"), ("reject", "api_error"),
    ]


def test_number_forms_dates_and_entry_rejects(spark):
    body = '{"rates": {"EUR": 1, "GBP": 4.7e-05, "USD": null, "ZZZ": 3}, "date": "2022-11-05", "success": true}'
    bad_date = '{"success": true, "date": "x", "rates": {"EUR": 1.0}}'
    responses = _responses(spark, [("2022-11-06?symbols=EUR&base=USD", 200, body), ("2022-11-06?symbols=EUR&base=USD", 200, bad_date)])
    routed = api.route_responses(responses)
    rates = {r["currency"]: r for r in api.ingest_rates(routed).where(F.col("date") == "2022-11-05").collect()}
    assert rates["EUR"]["rate"] == 1.0 and close(rates["GBP"]["rate"], 0.000047) and rates["USD"]["rate"] is None
    dims = currencies_df(spark, ["USD", "EUR", "GBP"])
    reasons = sorted(r["reason"] for r in api.response_rejects(routed, dims).collect())
    assert reasons == ["bad_date", "unknown_currency"]
    mismatch = api.date_mismatches(routed).collect()
    assert len(mismatch) == 4 and all(r["days_apart"] == 1 for r in mismatch)


def test_symbol_positions_and_new_ids(spark):
    from fxspark.plans.jobs import new_codes

    routed = api.route_responses(_responses(spark, [("symbols", 200, SYMBOLS), ("symbols", 200, SYMBOLS)]))
    symbols = api.ingest_symbols(routed)
    positions = {r["currency"]: r["position"] for r in symbols.collect()}
    assert positions == {"USD": 0, "EUR": 1, "GBP": 2, "JPY": 3}
    empty = spark.createDataFrame([], schemas.CURRENCIES)
    ids = {r["currency"]: r["currency_id"] for r in new_codes(symbols, empty, 1).collect()}
    assert ids == {"USD": 1, "EUR": 2, "GBP": 3, "JPY": 4}
    known = currencies_df(spark, ["EUR"])
    ids = {r["currency"]: r["currency_id"] for r in new_codes(symbols, known, 2).collect()}
    assert ids == {"USD": 2, "GBP": 3, "JPY": 4}


def test_staged_rows_strict_dates_and_exact_codes(spark):
    fetched = ts(day(8, 27, 2024))
    rows = [
        (day(8, 27, 2024), "EUR", "2024-08-27", 1.0, fetched),
        (day(8, 27, 2024), "EUR", "2024-8-27", 1.0, fetched),
        (day(8, 27, 2024), "EUR", "2024-02-30", 1.0, fetched),
        (day(8, 27, 2024), "EUR", "2024-08-27T00:00:00", 1.0, fetched),
        (day(8, 27, 2024), "EUR", None, 1.0, fetched),
        (day(8, 27, 2024), "eur", "2024-08-27", 1.0, fetched),
        (day(8, 27, 2024), " EUR", "2024-08-27", float("nan"), fetched),
        (day(8, 27, 2024), "EUR", "2024-08-28", float("nan"), fetched),
    ]
    staged = spark.createDataFrame(rows, schemas.STAGED_RATES)
    dims = currencies_df(spark, ["EUR"])
    ok = staging.resolve_staged_rates(staged, dims).orderBy("rate_date").collect()
    assert [(r["rate_date"], r["rate"]) for r in ok] == [(day(8, 27, 2024), 1.0), (day(8, 28, 2024), None)]
    reasons = sorted(r["reason"] for r in staging.staged_rejects(staged, dims).collect())
    assert reasons == ["bad_date"] * 4 + ["unknown_currency"] * 2
