"""The backtest of forecast rules against a plain loop over each currency's days."""

import datetime as dt
import math
import random

from fxspark.operators.forecast import RULES, compare_forecasters
from tests.helpers import close

START = dt.date(2024, 1, 1)


def expected(series):
    errors, smoothed = {rule: [] for rule in RULES}, None
    size = []
    for k, (day, rate) in enumerate(series):
        window = [((d - day).days, r) for d, r in series[:k] if (day - d).days <= 31]
        if window:
            mean, mean_t = sum(r for _, r in window) / len(window), sum(t for t, _ in window) / len(window)
            spread = sum((t - mean_t) ** 2 for t, _ in window)
            slope = sum((t - mean_t) * (r - mean) for t, r in window) / spread if spread else 0.0
            for rule, guess in zip(RULES, (mean, series[k - 1][1], smoothed, mean - slope * mean_t), strict=True):
                errors[rule].append((rate - guess) ** 2)
            size.append(abs(rate))
        smoothed = rate if smoothed is None else 0.3 * rate + 0.7 * smoothed
    if not size:
        return None
    rmse = [math.sqrt(sum(e) / len(e)) for e in errors.values()]
    rmse = [0.0 if e < 1e-9 * sum(size) / len(size) else e for e in rmse]
    return len(size), *rmse, next(rule for rule, e in zip(RULES, rmse, strict=True) if e <= 1.000001 * min(rmse))


def test_matches_a_plain_loop(spark):
    draw = random.Random(8)
    shapes = [
        lambda k: 5.0,  # pegged: every rule is right
        lambda k: 100 + 3.0 * k,
        lambda k: draw.gauss(50, 4),
        lambda k: 20 + 10 * math.sin(k / 9) + draw.gauss(0, 0.3),
        lambda k: 0.0,
    ]
    series = {}
    for n, shape in enumerate(shapes):
        days = sorted(draw.sample(range(400), 150))
        series[n] = [(START + dt.timedelta(d), float(shape(d))) for d in days]
    series[90] = [(START, 1.0)]
    series[91] = [(START, 1.0), (START + dt.timedelta(60), 2.0)]  # nothing in the window
    series[92] = [(START, 1.0), (START + dt.timedelta(31), 2.0)]
    rows = [(n, d, r) for n, days in series.items() for d, r in days] + [(0, START + dt.timedelta(900), None)]
    found = {r.currency_id: tuple(r)[1:] for r in compare_forecasters(spark.createDataFrame(rows, "currency_id long, rate_date date, rate double")).collect()}
    want = {n: e for n, days in series.items() if (e := expected(days))}
    assert found.keys() == want.keys()
    for n, values in want.items():
        assert all(close(a, b) for a, b in zip(found[n], values, strict=True)), (n, found[n], values)
