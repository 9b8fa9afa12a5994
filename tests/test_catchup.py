"""Catching up from an empty store equals running each day by itself, and a rerun asks for nothing again."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from fxspark.plans import catchup
from fxspark.plans.store import RateStore
from fxspark.session import new_work_dir
from tests.helpers import close

START, END = dt.date(2024, 1, 25), dt.date(2024, 3, 10)
CODES = ["USD", "EUR", "eur ", "GBP"]


def answer(endpoint):
    """A made-up service: failures, weekend rates that name the Friday, dates of last month, nulls and unlisted codes."""
    if endpoint == "symbols":
        return 200, json.dumps({"success": True, "symbols": {c: "made up" for c in CODES}})
    day, query = dt.date.fromisoformat(endpoint[:10]), endpoint[11:]
    draw = random.Random(endpoint)
    if day.day == 20 or draw.random() < 0.1:
        return 503, "busy"
    dated = day - dt.timedelta(max(0, day.weekday() - 4)) if draw.random() < 0.9 else day - dt.timedelta(draw.randrange(40))
    rates = {query[8:-9]: draw.choice([None, draw.randrange(1, 99) / 8, draw.randrange(1, 99) / 8]), "XXX": 1.0}
    return 200, json.dumps({"success": True, "date": dated.isoformat() if draw.random() < 0.95 else "soon", "rates": rates})


def expected(start=START, end=END):
    """Each run by itself: load the day, then forecast from everything loaded so far."""
    log, store, day = {}, {}, start
    while day <= end:
        loaded = {}
        for code in CODES:
            status, body = answer(f"{day}?symbols={code}&base=USD")
            if status == 200 and json.loads(body)["date"] != "soon":
                loaded[code, dt.date.fromisoformat(json.loads(body)["date"])] = json.loads(body)["rates"][code]
        store.update(loaded)
        if loaded:
            anchor = max(d for _, d in store)
            for code in CODES:
                window = {d: r for (c, d), r in store.items() if c == code and anchor - dt.timedelta(30) <= d}
                rates = [r for r in window.values() if r is not None]
                if window:
                    log[day, code] = max(window) + dt.timedelta(1), sum(rates) / len(rates) if rates else None
        day += dt.timedelta(1)
    return log


class Service:
    def __init__(self):
        self.asked = []

    def __call__(self, requests):
        sent = [(r.run_date, r.endpoint) for r in requests.collect()]
        self.asked += sent
        rows = [(day, endpoint, *answer(endpoint), dt.datetime.combine(day, dt.time(9))) for day, endpoint in sent]
        return requests.sparkSession.createDataFrame(rows, "run_date date, endpoint string, status int, body string, fetched_at timestamp")


def logged(df):
    return {(r.run_date, r.currency): (r.date, r.rate) for r in df.collect()}


def agree(got, want):
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and close(got[k][1], want[k][1]) for k in want)


@pytest.fixture
def store(spark):
    return RateStore(spark, new_work_dir(spark, "catch-up"))


def test_equals_single_runs_and_reruns_ask_nothing(spark, store, monkeypatch):
    monkeypatch.setattr(catchup, "LANDED_AT_ONCE", 60)
    service, want = Service(), expected()
    agree(logged(catchup.fetch_to_forecast(store, service, START, dt.date(2024, 2, 20))), {k: v for k, v in want.items() if k[0] <= dt.date(2024, 2, 20)})
    agree(logged(catchup.fetch_to_forecast(store, service, START, END)), want)
    assert len(service.asked) == len(set(service.asked)) == 1 + len(CODES) * ((END - START).days + 1)
    before = {name: sorted(map(str, store.read(name).collect())) for name in ("rates", "metrics", "features", "latest_forecast", "rejects", "runs")}
    assert all(before.values())
    agree(logged(catchup.fetch_to_forecast(store, service, START, END)), want)
    assert len(service.asked) == 1 + len(CODES) * ((END - START).days + 1)
    assert before == {name: sorted(map(str, store.read(name).collect())) for name in before}


def test_a_stop_after_landing_loses_nothing(spark, store, monkeypatch):
    service = Service()
    with monkeypatch.context() as stopped:
        stopped.setattr(catchup, "load_runs", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            catchup.fetch_to_forecast(store, service, START, END)
    sent = len(service.asked)
    agree(logged(catchup.fetch_to_forecast(store, service, START, END)), expected())
    assert len(service.asked) == sent


def test_no_listing_no_requests(spark, store):
    def refuses(requests):
        return requests.select("run_date", "endpoint", F.lit(401).alias("status"), F.lit("no key").alias("body"), F.current_timestamp().alias("fetched_at"))

    assert catchup.fetch_to_forecast(store, refuses, START, END).count() == 0
