"""Randomized series checked against brute-force Python versions of the same rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxspark import schemas
from fxspark.operators import clean, features, forecast, scoring
from tests.helpers import currencies_df, history_df

START = dt.date(2023, 1, 1)
CODES = ["AAA", "BBB"]

series_strategy = st.lists(
    st.tuples(
        st.sampled_from(CODES),
        st.integers(min_value=0, max_value=70),
        st.one_of(st.none(), st.floats(min_value=0.5, max_value=50, allow_nan=False)),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _clean(spark, rows):
    """Unique (code, day) rows as the clean series, plus the Python view of it."""
    seen = {}
    for code, offset, rate in rows:
        seen[(code, offset)] = rate
    data = [(code, START + dt.timedelta(days=o), r) for (code, o), r in seen.items()]
    series = clean.clean_rates(history_df(spark, data, CODES), currencies_df(spark, CODES))
    return series, seen


def _mean(values):
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(rows=series_strategy)
def test_backfill_forecasts_match_brute_force(spark, rows):
    series, seen = _clean(spark, rows)
    got = {(r["run_date"], r["currency"]): (r["date"], r["rate"]) for r in forecast.backfill_forecasts(series).collect()}
    runs = sorted({o for (_, o) in seen})
    expected = {}
    for run in runs:
        for code in CODES:
            window = [(o, r) for (c, o), r in seen.items() if c == code and run - 30 <= o <= run]
            if window:
                last = max(o for o, _ in window)
                expected[(START + dt.timedelta(days=run), code)] = (
                    START + dt.timedelta(days=last + 1), _mean([r for _, r in window])
                )
    assert set(got) == set(expected)
    for key, (d, rate) in expected.items():
        assert got[key][0] == d and _close(got[key][1], rate)


@SETTINGS
@given(rows=series_strategy, k=st.integers(min_value=1, max_value=5))
def test_moving_average_k_matches_brute_force(spark, rows, k):
    series, seen = _clean(spark, rows)
    got = {(r["currency"], r["rate_date"]): r["moving_average"] for r in features.moving_average_k(series, k).collect()}
    for code in CODES:
        days = sorted(o for (c, o) in seen if c == code)
        for i, o in enumerate(days):
            lo, hi = i - k // 2, i + (k - 1) // 2
            window = [seen[(code, days[j])] for j in range(lo, hi + 1)] if lo >= 0 and hi < len(days) else None
            want = None if window is None or any(v is None for v in window) else sum(window) / k
            assert _close(got[(code, START + dt.timedelta(days=o))], want)


@SETTINGS
@given(rows=series_strategy, alpha=st.floats(min_value=0.05, max_value=0.95))
def test_exponential_smoothing_matches_recursion(spark, rows, alpha):
    series, seen = _clean(spark, rows)
    got = {r["currency_id"]: r["rate"] for r in forecast.exponential_smoothing_forecast(series, alpha).collect()}
    for idx, code in enumerate(CODES):
        values = [seen[(code, o)] for o in sorted(o for (c, o) in seen if c == code) if seen[(code, o)] is not None]
        if not values:
            assert idx + 1 not in got
            continue
        level = values[0]
        for x in values[1:]:
            level = alpha * x + (1 - alpha) * level
        assert math.isclose(got[idx + 1], level, rel_tol=1e-9)


@SETTINGS
@given(rows=series_strategy)
def test_backfill_metrics_equal_scoring_each_run(spark, rows):
    series, _ = _clean(spark, rows)
    logged = forecast.backfill_forecasts(series).collect()
    log = series.sparkSession.createDataFrame(
        [(i, r["run_date"], r["date"], r["currency_id"], r["rate"]) for i, r in enumerate(logged)], schemas.FORECAST_LOG
    )
    backfilled = {(r["run_date"], r["currency_id"]): r for r in scoring.backfill_metrics(log, series).collect()}
    runs = sorted({r["run_date"] for r in log.select("run_date").distinct().collect()})
    for run in runs[:: max(1, len(runs) // 4)]:
        scored = scoring.forecast_metrics(log.where(F.col("run_date") <= run), series.where(F.col("rate_date") <= run))
        for row in scored.collect():
            other = backfilled[(run, row["currency_id"])]
            assert other["date"] == row["date"]
            for m in schemas.METRIC_NAMES:
                assert _close(other[m], row[m]) or (
                    other[m] is not None and row[m] is not None and math.isclose(other[m], row[m], rel_tol=1e-6)
                ), (run, m)
        assert sum(1 for (r, _) in backfilled if r == run) == scored.count()
