"""The five-day worked example: EUR complete, GBP with a gap, USD flat, JPY without rates."""

import pytest

from fxspark.operators import clean, features, forecast, scoring
from tests.helpers import close, currencies_df, day, history_df, rows_by

CODES = ["EUR", "GBP", "USD", "JPY"]
SERIES = {
    "EUR": [1, 2, 6, 1, 5],
    "GBP": [2, 4, None, 6, 2],
    "USD": [1, 1, 1, 1, 1],
}
DAYS = [day(11, d) for d in range(4, 9)]


@pytest.fixture(scope="module")
def example(spark):
    rows = [
        (code, d, float(v)) for code, values in SERIES.items() for d, v in zip(DAYS, values) if v is not None
    ]
    dims = currencies_df(spark, CODES)
    history = history_df(spark, rows, CODES)
    return history, dims, clean.clean_rates(history, dims)


def test_features(example):
    _, _, series = example
    got = rows_by(features.features(series), "currency", "rate_date")
    expected = {
        "EUR": ([None, 1.5, 4, 3.5, 3], [1, 1.5, 3, 2.5, 3]),
        "GBP": ([None, 3, None, 5, 4], [2, 3, None, 4, 3.5]),
        "USD": ([None, 1, 1, 1, 1], [1, 1, 1, 1, 1]),
    }
    for code, (moving, expanding) in expected.items():
        for d, m, e in zip(DAYS, moving, expanding):
            if (code, d) not in got:
                assert code == "GBP" and d == day(11, 6)
                continue
            row = got[(code, d)]
            assert close(row["moving_average"], None if m is None else float(m))
            assert close(row["expanding_average"], float(e))
            assert row["feature_table"] == code.lower() + "_features"
    assert not any(k[0] == "JPY" for k in got)


def test_backfill_forecasts(example):
    _, _, series = example
    got = rows_by(forecast.backfill_forecasts(series), "run_date", "currency")
    expected = {
        4: {"EUR": (5, 1), "GBP": (5, 2), "USD": (5, 1)},
        5: {"EUR": (6, 1.5), "GBP": (6, 3), "USD": (6, 1)},
        6: {"EUR": (7, 3), "GBP": (6, 3), "USD": (7, 1)},
        7: {"EUR": (8, 2.5), "GBP": (8, 4), "USD": (8, 1)},
        8: {"EUR": (9, 3), "GBP": (9, 3.5), "USD": (9, 1)},
    }
    assert len(got) == 15
    for run, per in expected.items():
        for code, (target, rate) in per.items():
            row = got[(day(11, run), code)]
            assert row["date"] == day(11, target)
            assert close(row["rate"], float(rate))


METRIC_LOG = [
    (5, "EUR", 5, None, -1, 50, 1, 1, None, 0.5),
    (5, "GBP", 5, None, -2, 50, 4, 2, None, 0.5),
    (5, "USD", 5, None, 0, 0, 0, 0, None, 0),
    (6, "EUR", 6, -1.65625, -2.75, 62.5, 10.625, 3.259601, 0.8149, 0.6875),
    (6, "GBP", 5, None, -2, 50, 4, 2, None, 0.5),
    (6, "USD", 6, None, 0, 0, 0, 0, None, 0),
    (7, "EUR", 7, -0.803571, -1.166667, -24.75, 8.416667, 2.901149, 0.58023, 0.388889),
    (7, "GBP", 5, None, -2, 50, 4, 2, None, 0.5),
    (7, "USD", 7, None, 0, 0, 0, 0, None, 0),
    (8, "EUR", 8, -0.852941, -1.5, -6.25, 7.875, 2.806243, 0.561249, 0.428571),
    (8, "GBP", 8, -3, 0, -25, 4, 2, 1, 0),
    (8, "USD", 8, None, 0, 0, 0, 0, None, 0),
]


def _log(series):
    from pyspark.sql import functions as F

    return forecast.backfill_forecasts(series).select(
        F.monotonically_increasing_id().alias("forecast_id"), "run_date", "date", "currency_id", "rate"
    )


def test_backfill_metrics(example):
    _, dims, series = example
    metrics = scoring.metrics_report(scoring.backfill_metrics(_log(series), series), dims)
    got = rows_by(metrics, "run_date", "currency")
    assert len(got) == len(METRIC_LOG)
    names = ["date", "r2", "mae", "mape", "mse", "rmse", "nrmse", "wmape"]
    for run, code, target, *values in METRIC_LOG:
        row = got[(day(11, run), code)]
        assert row["date"] == day(11, target)
        for name, value in zip(names[1:], values):
            assert close(row[name], None if value is None else float(value), 1e-5), (run, code, name)


def test_textbook_metrics_on_last_run(example):
    _, _, series = example
    from pyspark.sql import functions as F

    log = _log(series)
    scores = rows_by(scoring.forecast_metrics(log, series, formulas="textbook"), "currency")
    expected = {"EUR": (2.5, 93.75, 0.714286), "GBP": (2, 75, 0.666667), "USD": (0, 0, 0)}
    for code, (mae, mape, wmape) in expected.items():
        row = scores[code]
        assert close(row["mae"], float(mae)) and close(row["mape"], float(mape)) and close(row["wmape"], float(wmape))
    assert log.where(F.col("run_date") > day(11, 8)).count() == 0


def test_next_day_forecast_and_as_of(example):
    history, dims, _ = example
    latest = rows_by(forecast.next_day_forecast(history, dims), "currency")
    assert set(latest) == {"EUR", "GBP", "USD"}
    assert latest["EUR"]["forecast_date"] == day(11, 9) and close(latest["EUR"]["rate"], 3.0)
    as_of = rows_by(forecast.as_of_forecast(history, dims, as_of=day(11, 6)), "currency")
    assert as_of["GBP"]["forecast_date"] == day(11, 6) and close(as_of["GBP"]["rate"], 3.0)
    assert as_of["EUR"]["forecast_date"] == day(11, 7) and close(as_of["EUR"]["rate"], 3.0)
