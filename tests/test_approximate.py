"""Approximate queries stay inside their stated error bounds against exact answers."""

import math

import pytest

from fxspark import queries as q
from fxspark.operators.clean import CLEAN_RATES_SQL
from fxspark.operators.scoring import PAIRS_WITH_CODE_SQL
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


def _rank_ok(value, values, q_frac):
    """True when ``value`` holds a rank within 0.01 n of ceil(q n) (ties hold every rank they span)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q_frac * n)
    lo = sum(1 for v in values if v < value) + 1
    hi = sum(1 for v in values if v <= value)
    return value in values and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_series_per_day_within_five_percent(spark, tables):
    path, con = tables
    exact = dict(con.execute(
        "SELECT rate_date, count(DISTINCT currency_id) FROM rate_history "
        "WHERE rate_date IS NOT NULL AND currency_id IS NOT NULL GROUP BY rate_date"
    ).fetchall())
    got = {r["rate_date"]: r["series"] for r in q.approx_distinct_series_per_day(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_rate_median_rank(spark, tables):
    path, con = tables
    rates = {}
    for cid, rate in con.execute(f"SELECT currency_id, rate FROM ({CLEAN_RATES_SQL}) c WHERE rate IS NOT NULL").fetchall():
        rates.setdefault(cid, []).append(rate)
    got = q.approx_rate_median(spark, path).collect()
    assert {r["currency_id"] for r in got} == set(rates)
    for r in got:
        assert r["rows"] == len(rates[r["currency_id"]])
        assert _rank_ok(r["median_rate"], rates[r["currency_id"]], 0.5)


def test_error_quantile_ranks(spark, tables):
    path, con = tables
    errors = {}
    sql = f"SELECT currency_id, abs(actual - predicted) FROM ({PAIRS_WITH_CODE_SQL}) p WHERE actual IS NOT NULL AND predicted IS NOT NULL"
    for cid, e in con.execute(sql).fetchall():
        errors.setdefault(cid, []).append(e)
    got = q.approx_error_quantiles(spark, path).collect()
    assert {r["currency_id"] for r in got} == set(errors)
    for r in got:
        values = errors[r["currency_id"]]
        assert r["pairs"] == len(values)
        for name, frac in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            assert _rank_ok(r[name], values, frac), (r["currency_id"], name)
